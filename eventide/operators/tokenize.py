"""Tokenizers for comma-separated word lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import is_blank, java_split, java_trim, lower_text


def normalized_words(df: DataFrame, line_col: str = "line", keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """One row per non-blank token: lowercased and trimmed, with its 0-based
    position among the line's tokens (counted before blank tokens are removed).
    """
    keep = keep or []
    exploded = df.select(*keep, F.posexplode(java_split(F.col(line_col), sep)).alias("pos", "_tok"))
    words = exploded.select(*keep, "pos", java_trim(lower_text("_tok")).alias("word"))
    return words.where(~is_blank("word"))


def raw_tokens(df: DataFrame, text: Column, keep: list[str] | None = None, sep: str = ",", blank_token: str = "none") -> DataFrame:
    """One row per raw token of ``text`` with its 0-based position. A null text
    gives no rows; a blank one gives the single token ``blank_token``; tokens
    keep case and spaces, and empty inner tokens are kept.
    """
    keep = keep or []
    tokens = F.when(is_blank(text), F.array(F.lit(blank_token))).otherwise(java_split(text, sep))
    return df.where(text.isNotNull()).select(*keep, F.posexplode(tokens).alias("pos", "token"))


def split_tokens(df: DataFrame, text: Column, keep: list[str] | None = None, sep: str = " ") -> DataFrame:
    """One row per token of ``text`` split on ``sep`` (trailing empty tokens dropped)."""
    keep = keep or []
    return df.where(text.isNotNull()).select(*keep, F.posexplode(java_split(text, sep)).alias("pos", "token"))


def word_count(words: DataFrame, word_col: str = "word", count_col: str = "cnt") -> DataFrame:
    """Occurrences per word (combined map-side before the shuffle)."""
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col))


def trending_words(words: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each ``day`` whose use rose most against the day before, ties by word."""
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    earlier = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("cnt").over(earlier)).otherwise(0)
    rising = counts.withColumn("before", before).where("cnt > before")
    rank = F.row_number().over(Window.partitionBy("day").orderBy((F.col("cnt") - F.col("before")).desc(), "word"))
    return rising.withColumn("rnk", rank).where(F.col("rnk") <= top).select("day", "rnk", "word", "cnt", "before")
