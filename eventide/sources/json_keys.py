"""Which keys JSON lines carry, and as which type."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.schemas import APP_EVENT

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_SCHEMA = "parent string, key string, type string, lines long, first_line_id long"


def _known_keys() -> set[tuple[str | None, str]]:
    nested = {(f.name, inner.name) for f in APP_EVENT.fields if hasattr(f.dataType, "fields") for inner in f.dataType.fields}
    return {(None, f.name) for f in APP_EVENT.fields} | nested


def _not_json(text: str):
    raise ValueError(text)


def keys_of(line: str | None) -> list[tuple[str | None, str, str]]:
    """(parent, key, type) of the keys of a JSON object and of the objects directly under it.

    Other lines have none. Of a repeated key the last value counts.
    """
    try:
        top = json.loads(line or "", parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return []
    if not isinstance(top, dict):
        return []
    found = [(None, key, _TYPES[type(value)]) for key, value in top.items()]
    for parent, inner in top.items():
        if isinstance(inner, dict):
            found += [(parent, key, _TYPES[type(value)]) for key, value in inner.items()]
    return found


def _text(key: str | None) -> str | None:
    """A key as valid Unicode: escapes of half a character become question marks."""
    return None if key is None else key.encode("utf-8", "replace").decode()


def key_report(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per parent, key and type: lines with it, the first of them, and whether the
    event schema has that key there. Tasks sum up each batch before anything is shuffled.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, list[int]] = {}
            for line_id, line in zip(batch[id_col].tolist(), batch[line_col].tolist(), strict=True):
                for found in keys_of(line):
                    entry = seen.setdefault(found, [0, line_id])
                    entry[0] += 1
                    entry[1] = min(entry[1], line_id)
            yield pd.DataFrame(
                [(_text(parent), _text(key), kind, *entry) for (parent, key, kind), entry in seen.items()],
                columns=["parent", "key", "type", "lines", "first_line_id"],
            )

    known = [F.col("parent").eqNullSafe(F.lit(parent)) & (F.col("key") == key) for parent, key in sorted(_known_keys(), key=str)]
    is_known = known[0]
    for condition in known[1:]:
        is_known = is_known | condition
    return (
        lines.select(id_col, line_col).mapInPandas(summed, _SCHEMA).groupBy("parent", "key", "type")
        .agg(F.sum("lines").alias("lines"), F.min("first_line_id").alias("first_line_id"))
        .withColumn("known", is_known)
    )
