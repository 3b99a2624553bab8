"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns a DataFrame over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bit_sliced_search,
    html_text,
    lexical_search,
    near_duplicates,
    packing,
    quality,
    source_mixing,
    token_files,
    toxicity,
    tree_search,
    web_archive,
)
from eventide.llm.labelled import held_out
from eventide.llm.token_counts import estimated_tokens
from eventide.operators.joins import materialize
from eventide.sources.tables import read_table
from eventide.storage import new_run_dir


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit(documents, read_table(spark, data_dir, "labels"))
    return _scored(documents, quality.score(model, F.col("text")), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels"))
    return _scored(documents, toxicity.score(model, F.col("text")), 0.7)


def _scored(documents: DataFrame, score, threshold: float) -> DataFrame:
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document; the smallest id of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents by source: which documents it holds, in which pass over
    their source, and where in the training order."""
    documents = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", estimated_tokens(F.col("text")).alias("n_tokens"))
    )
    return source_mixing.mix_sources(documents, tokens_col="n_tokens")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    definition = token_files.load_tokenizer(tokenizer)
    documents = read_table(spark, data_dir, "documents")
    counted = materialize(documents.select("doc_id", token_files.token_count(F.col("text"), definition).alias("n_tokens")))
    return packing.pack_documents(counted, "n_tokens")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents as token files and read back where each one starts, how many
    ids it has and their checksum."""
    path = new_run_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, token_files.load_tokenizer(tokenizer))
    return token_files.read_tokens(spark.read.orc(path)).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_checksum(F.col("ids")).alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    table = read_table(spark, data_dir, "embeddings")
    found = tree_search.nearest_neighbours(table, table.where("vec_id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest integer inner product for every fiftieth one."""
    table = read_table(spark, data_dir, "embeddings")
    found = bit_sliced_search.top_inner_products(table, table.where("vec_id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, look their URLs up in the capture index and read
    back how each page was stored."""
    pages, path = read_table(spark, data_dir, "pages"), new_run_dir(spark, "web_archive")
    web_archive.write_archive(pages, path)
    records = web_archive.read_records(path, web_archive.look_up(spark, path, pages.select("url")), payloads=False)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
