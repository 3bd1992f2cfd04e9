"""The operators applied to whole tables, each as a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.llm import exact_dedup, jaccard_join, language_id, line_dedup, main_text, mixing, neighbours, packing, quality, ranked_search, sharding

MAX_TOKENS = 1024
MIX_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3.0
SHARD_BYTES = 64 * 1024 * 1024
NEIGHBOURS = 10
VOCABULARY = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary() -> bytes:
    """The token ranks in the folder that ``TOKENIZER_DIR`` names; about a megabyte, sent to the executors by broadcast."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(docs, vocabulary(), MAX_TOKENS)
    spans = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(spans, MAX_TOKENS)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1024 tokens."""
    return packed_pieces(read(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1 in turn."""
    plan = mixing.mixing_plan(read(spark, sf_dir, "documents"), MIX_WEIGHTS, MAX_REPEATS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = read(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), NEIGHBOURS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest is marked held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return language_id.predict(docs, language_id.fit(docs.where(~held_out)), held_out)


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MiB of text."""
    return sharding.assign_shards(read(spark, sf_dir, "documents"), SHARD_BYTES)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, sf_dir, "pages"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the group of documents with nearly the same five-word shingles."""
    return jaccard_join.similar_documents(read(spark, sf_dir, "documents"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its lines that an earlier document or line already has, up to a few changed words."""
    return line_dedup.line_report(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones; the rest is marked held out."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return quality.score(docs, quality.fit(docs.where(~held_out), labels.where(~held_out)), held_out)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
