"""Column expressions shared by the operators (text, numbers, time)."""

from eventide.functions.text import (
    is_blank,
    java_split,
    java_trim,
    lower_text,
)
from eventide.functions.numbers import parse_int32, parse_int64

__all__ = [
    "is_blank",
    "java_split",
    "java_trim",
    "lower_text",
    "parse_int32",
    "parse_int64",
]
