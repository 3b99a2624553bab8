"""Text helpers with the semantics the line formats were written for.

The inputs were produced by JVM programs, so blank tests, trimming and
splitting follow ``java.lang.String`` rules rather than Spark's defaults:

* ``trim`` removes every character from U+0000 to U+0020 at both ends
  (Spark's ``trim`` only removes spaces).
* ``split`` drops trailing empty tokens, a line made only of separators has no
  tokens at all, and an empty line has one empty token.
* blank means empty or made only of ``Character.isWhitespace`` characters.

All helpers return Column expressions evaluated in the JVM, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set java.lang.String.trim() strips.
_TRIM_CHARS = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(c), rf"^{_TRIM_CHARS}+|{_TRIM_CHARS}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\p{javaWhitespace}*\z")


def lower_text(c: Column | str) -> Column:
    """Locale-independent lower case."""
    return F.lower(_col(c))


def java_split(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty tokens.

    A value made only of separators gives an empty array and an empty value
    gives one empty token; a null value gives null.
    """
    c = _col(c)
    q = re.escape(sep)
    only_seps = c.rlike(rf"^(?:{q})+\z")
    stripped = F.regexp_replace(c, rf"(?:{q})+\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(only_seps, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )
