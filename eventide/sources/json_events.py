"""App events delivered as JSON text lines.

A line is valid when it is one JSON object. Key names match exactly (a key
``Event`` is an unknown key, and unknown keys are ignored). ``nu`` and ``time``
may be JSON integers or strings of digits. Every other line - blank, ``null``,
truncated, an array, a wrongly typed field - goes to the quarantine together
with its id, file and text, so valid plus rejected always equals the input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import APP_EVENT_FIELDS, APP_EVENT_JSON

_END = "_end"


class Parsed(NamedTuple):
    """Rows that parsed, and the quarantined input rows that did not.

    Both are filters over ``flagged``; persist it to parse the input once when
    both outputs are written.
    """

    rows: DataFrame
    rejects: DataFrame
    flagged: DataFrame


def _int_field(text: Column, type_name: str) -> tuple[Column, Column]:
    """(value, ok) for an integer field that may be a number or a digit string."""
    ok = text.isNull() | text.rlike(r"^-?[0-9]+\z")
    value = F.when(ok, text.try_cast(type_name))
    ok = ok & (text.isNull() | value.isNotNull())
    return value, ok


def parse_event_json(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, keep_line: bool = False
) -> Parsed:
    """Parse JSON lines into typed app-event columns.

    ``keep`` lists input columns carried to both outputs (ids, file names);
    with ``keep_line`` the parsed rows also keep the raw line, so a later step
    can quarantine rows it rejects. The output has those columns followed by
    the app-event fields, with ``product`` as a struct of ``name`` and
    ``category``.
    """
    keep = list(keep or [])
    # As the first of two array elements, a line must be exactly one JSON value. The
    # product is read as text, since a struct would take a wrong type for null.
    schema = T.ArrayType(T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "product" else f.dataType) for f in APP_EVENT_JSON.fields]
        + [T.StructField(_END, T.BooleanType())]
    ))
    wrapped = F.concat(F.lit("["), F.col(line_col), F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(wrapped, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # explode() keeps the optimizer from parsing again in every filter.
    staged = lines.select(*keep, F.col(line_col).alias("_line"), F.explode(F.array(parsed)).alias("_all")).withColumn(
        "_j", F.get("_all", F.lit(0))
    )
    nu, nu_ok = _int_field(F.col("_j.nu"), "int")
    tm, tm_ok = _int_field(F.col("_j.time"), "bigint")
    whole = (F.size("_all") == 2) & F.get("_all", F.lit(1))[_END]
    product_ok = F.col("_j.product").isNull() | F.startswith(F.col("_j.product"), F.lit("{"))
    valid = F.col("_j").isNotNull() & whole & product_ok & nu_ok & tm_ok
    fields = []
    for name, _ in APP_EVENT_FIELDS:
        if name == "nu":
            fields.append(nu.alias("nu"))
        elif name == "time":
            fields.append(tm.alias("time"))
        elif name == "product":
            fields.append(F.from_json("_j.product", APP_EVENT_JSON["product"].dataType).alias("product"))
        else:
            fields.append(F.col(f"_j.{name}").alias(name))
    flagged = staged.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    raw = [F.col("_line").alias(line_col)] if keep_line else []
    rows = flagged.where("_valid").select(*keep, *raw, *fields)
    rejects = flagged.where(~F.col("_valid")).select(*keep, F.col("_line").alias(line_col))
    return Parsed(rows, rejects, flagged)


def parse_event_lines(event_lines: DataFrame, keep_line: bool = False) -> Parsed:
    """Parse an ``event_lines`` table (line_id, file, line_no, line)."""
    return parse_event_json(event_lines, "line", keep=["line_id", "file"], keep_line=keep_line)
