"""Mix text sources by temperature, without losing a document.

A source with a share p of all tokens gets a weight in proportion to p ** alpha. An
alpha below 1 lifts small sources: their documents repeat while those of the largest
source appear once. The exponent is found by bisection, as the smallest one that keeps
repetition, or the mixture's entropy, within its limit.

The weights become rows by permutations of blocks: each source is dealt into blocks by
a hash, every pass over the source takes its blocks in another order, and the last pass
stops at the source's token budget. All of this is DataFrame operations; tables of
sources and blocks are joined, never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.token_counts import estimated_tokens
from eventide.operators.joins import materialize, null_safe_join

# A source has one block for so many tokens.
BLOCK_TOKENS = 1 << 16
_PARTS = 16


def find_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None = None) -> float:
    """The smallest alpha in [0, 1] with which no source is repeated more than
    ``max_repeats`` times and the weights' entropy (in nats) is at most ``max_entropy``.

    ``sources`` has a row with its token ``share`` for each source. Repetition and
    entropy both fall as alpha grows, so each pass tries evenly spaced exponents in one
    aggregation and narrows the interval to one step.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / _PARTS for i in range(_PARTS + 1)]
        measures = []
        for i, alpha in enumerate(tried):
            mass = F.sum(F.pow("share", F.lit(alpha)))
            lift = F.pow("share", F.lit(alpha - 1))
            log = F.sum(F.pow("share", F.lit(alpha)) * F.log("share"))
            measures += [(F.max(lift) / F.min(lift)).alias(f"repeats_{i}"), (F.log(mass) - alpha * log / mass).alias(f"entropy_{i}")]
        row = sources.agg(*measures).first()
        fits = [
            i for i in range(_PARTS + 1)
            if row["repeats_0"] is None
            or row[f"repeats_{i}"] <= max_repeats * (1 + 1e-9) and (max_entropy is None or row[f"entropy_{i}"] <= max_entropy)
        ]
        first = fits[0] if fits else _PARTS
        if first == 0:
            return low
        low, high = tried[first - 1], tried[first]
    return high


def mix_sources(
    documents: DataFrame,
    max_repeats: float = 2.0,
    max_entropy: float | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens_col: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """Rows of ``documents``, each as often as its source's weight asks for, with three more
    columns: ``mix_weight``, the source's share of the mixture's tokens; ``mix_pass``, from
    1, counting the passes over the source; and ``mix_position`` in [0, 1). Any stretch of
    the rows in order of position holds the sources by their weights.

    Every document appears at least once and at most ``ceil(max_repeats)`` times. Token
    counts come from ``tokens_col``, or are estimated from the text; each document counts
    for one token at least. A null source is a source of its own; an empty table stays empty.
    Existing columns named like the new ones are replaced.
    """
    columns = [c for c in documents.columns if c not in ("mix_weight", "mix_pass", "mix_position")]
    tokens = F.col(tokens_col) if tokens_col else estimated_tokens(F.col(text_col))
    rows = documents.select(
        F.struct(*columns).alias("_row"), F.col(source_col).alias("_source"), F.xxhash64(F.lit(seed), id_col, tokens).alias("_hash"),
        F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("_tokens"),
    )
    sources = materialize(rows.groupBy("_source").agg(F.sum("_tokens").alias("total")))
    everything = sources.agg(F.sum("total")).first()[0] or 1
    shares = sources.withColumn("share", F.col("total") / everything)
    alpha = find_exponent(shares, max_repeats, max_entropy)
    lifts = shares.agg(
        F.min(F.pow("share", F.lit(alpha - 1))).alias("least"), F.sum(F.pow("share", F.lit(alpha))).alias("mass")
    ).first()
    # The source with the smallest lift appears exactly once.
    planned = materialize(shares.select(
        "_source", "total",
        F.least(F.greatest(F.pow("share", F.lit(alpha - 1)) / (lifts["least"] or 1.0), F.lit(1.0)), F.lit(float(max_repeats))).alias("passes"),
        (F.pow("share", F.lit(alpha)) / (lifts["mass"] or 1.0)).alias("weight"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("n_blocks"),
    ))
    dealt = null_safe_join(rows, planned.select("_source", "n_blocks"), ["_source"], "inner").withColumn(
        "_block", F.pmod("_hash", "n_blocks")
    )
    # The order of a pass is by group, then by hash within the group, so no task sorts more
    # than about the square root of a source's blocks.
    earlier = Window.unboundedPreceding, -1
    in_group = Window.partitionBy("_source", "pass", "group").orderBy(F.xxhash64("_block", "pass"), "_block").rowsBetween(*earlier)
    ordered = materialize(
        null_safe_join(dealt.groupBy("_source", "_block").agg(F.sum("_tokens").alias("in_block")), planned, ["_source"], "inner")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
        .withColumn("group", F.pmod(F.xxhash64("pass", "_block"), F.ceil(F.sqrt("n_blocks"))))
        .withColumn("in_group", F.coalesce(F.sum("in_block").over(in_group), F.lit(0)))
    )
    before = Window.partitionBy("_source", "pass").orderBy("group").rowsBetween(*earlier)
    groups = ordered.groupBy("_source", "pass", "group").agg(F.sum("in_block").alias("size")).select(
        "_source", "pass", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before_group")
    )
    blocks = (
        null_safe_join(ordered, groups, ["_source", "pass", "group"], "inner")
        .withColumn("before", F.col("before_group") + F.col("in_group"))
        .where(F.col("before") < (F.col("passes") - F.col("pass") + 1) * F.col("total"))
        .select("_source", "_block", "pass", "before", "passes", "total", "weight")
    )
    within = Window.partitionBy("_source", "_block").orderBy("_hash", "_tokens").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("within", F.sum("_tokens").over(within) - F.col("_tokens"))
    begin = F.col("before") + F.col("within")
    return (
        null_safe_join(placed, blocks, ["_source", "_block"], "inner")
        .where((F.col("pass") == 1) | (begin < (F.col("passes") - F.col("pass") + 1) * F.col("total") - 1e-6 * F.col("total")))
        .select(
            "_row.*", F.col("weight").alias("mix_weight"), F.col("pass").alias("mix_pass"),
            ((F.col("pass") - 1 + begin / F.col("total")) / F.col("passes")).alias("mix_position"),
        )
    )


def entropy(weights: list[float]) -> float:
    """Entropy in nats of some weights, to state a limit for :func:`mix_sources`."""
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights if w)
