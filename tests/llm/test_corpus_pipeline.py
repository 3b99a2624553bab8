"""All stages of the corpus pipeline on a small set of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.sources.tables import read_table
from tests.helpers import sf_dir

DATA = sf_dir("sf0.01")


def test_whole_pipeline(spark):
    packed = corpus_pipeline.run(spark, DATA)
    docs, labels = read_table(spark, DATA, "documents"), read_table(spark, DATA, "labels")
    bins = packed.groupBy("shard", "bin").agg(F.sum("n_tokens").alias("filled"), F.max("capacity").alias("capacity"))
    assert bins.where("filled > capacity").isEmpty()
    kept = docs.join(packed.select("doc_id").distinct(), "doc_id").persist()
    assert 0 < kept.count() == kept.select("text").distinct().count() < docs.count()
    toxic = labels.where("toxic = 1")
    missed, all_toxic = kept.join(toxic.select("doc_id"), "doc_id").count(), toxic.count()
    assert missed <= 0.1 * all_toxic
    kept.unpersist()
