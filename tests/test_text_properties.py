"""The text helpers against a plain-Python model of the JVM string rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.functions import is_blank, java_split, java_trim, parse_int32

# Characters for which java.lang.Character.isWhitespace is true.
JAVA_WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
}

ALPHABET = st.sampled_from(list("ab,, \t\n 　 x-+019") + ["\x01", " "])
TEXT = st.text(ALPHABET, max_size=12)


def model_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_trim(s: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s, flags=re.S) if s else s


def model_blank(s: str) -> bool:
    return all(ch in JAVA_WHITESPACE for ch in s)


def model_int32(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_text_helpers_match_java_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        "s",
        java_split("s", ",").alias("comma"),
        java_split("s", " ").alias("space"),
        java_trim("s").alias("trimmed"),
        is_blank("s").alias("blank"),
        parse_int32("s").alias("n"),
    ).collect()
    for r in got:
        assert r.comma == model_split(r.s, ","), r.s
        assert r.space == model_split(r.s, " "), r.s
        assert r.trimmed == model_trim(r.s), r.s
        assert r.blank == model_blank(r.s), r.s
        assert r.n == model_int32(r.s), r.s
