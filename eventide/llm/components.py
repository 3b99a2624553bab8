"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to one node of its component (columns ``node``, ``root``).

    Each pass joins every node to its smallest neighbour and keeps only the links
    between different joined nodes, so the graph shrinks quickly, whatever its
    shape. Nothing but the number of links left comes to the driver.
    """
    links = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    roots = None
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
        if roots is None:
            roots = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        of_a = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = materialize(
            links.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct()
        )
    return roots
