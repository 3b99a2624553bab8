"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links ``a``, ``b`` to one node of its component (columns ``node``, ``root``).

    In each pass, every node joins the first among itself and its neighbours, in an order
    that a hash draws anew; only links between different joined nodes remain. So the graph
    shrinks by a constant share on average, also where ids grow along a chain.
    """
    links = materialize(links.where("a <> b").distinct())
    roots, turn = None, 0
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        own, other = (F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("node")) for c in ("a", "b"))
        first = both.groupBy("a").agg(F.min(other).alias("first"))
        joined = materialize(first.select(F.col("a").alias("node"), F.least(own, "first")["node"].alias("root")))
        if roots is None:
            roots = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        of_a = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = materialize(
            links.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct()
        )
        turn += 1
    return roots
