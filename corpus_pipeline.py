"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and
the folder that holds the tables, of which the two scorers read ``labels``. Every stage
but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import near_duplicates, packing, quality, source_mixing, token_files, toxicity
from eventide.llm.batches import limit_batches
from eventide.operators.joins import materialize
from eventide.sources.tables import read_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.5
# How often a small source's documents may repeat in the mixture.
MAX_REPEATS = 2.0
TOKENIZER = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of TOXIC_FROM or more."""
    limit_batches(spark)
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(model, F.col("text")) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are of good quality with a probability below GOOD_FROM."""
    limit_batches(spark)
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(model, F.col("text")) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return source_mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in training sequences of a few permitted lengths."""
    limit_batches(spark)
    definition = token_files.load_tokenizer(TOKENIZER)
    counted = materialize(docs.select("doc_id", token_files.token_count(F.col("text"), definition).alias("n_tokens")))
    return packing.pack_documents(counted, "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
