"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and works on all that the stage
before it kept. Between the stages the documents are written as Parquet and
read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.llm import jaccard_join, language_id, line_dedup, mixing, queries
from lexiband.sources.scratch import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: no letter, or no language more probable than the others together."""
    return language_id.keep_clear(docs, language_id.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the earliest of lines that are equal but for a few words."""
    return line_dedup.drop_repeated_lines(docs)


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column _key: the id where it names one row, else a hash of id and text."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1 or doc_id is null")
    repeated = materialize(repeated.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_repeated")), "repeated-ids")
    keyed = docs.join(repeated, docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    key = F.when(F.col("_repeated"), F.xxhash64(docs["doc_id"], docs["text"])).otherwise(docs["doc_id"])
    return keyed.select(*[docs[c] for c in docs.columns], key.alias("_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents keep one row, of those with the smallest id; null ids come last."""
    keyed = _with_keys(docs)
    groups = jaccard_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")).where("n_shingles > 0")
    groups = materialize(groups.select(F.col("doc_id").alias("_key"), "component_id"), "groups")
    several = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("component_id")
    members = groups.join(several, "component_id").distinct().join(keyed.select("_key", "doc_id").distinct(), "_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")
    first = members.groupBy("component_id").agg(F.min(order)["_key"].alias("first"))
    decided = members.join(first, "component_id").select(F.col("_key").alias("_member"), (F.col("_key") == F.col("first")).alias("_stays"))
    decided = materialize(decided, "decided")
    alone = keyed.join(decided, keyed["_key"] == F.col("_member"), "left_anti")
    # Equal rows have the same key, and one of them stays.
    stays = keyed.join(decided.where("_stays"), keyed["_key"] == F.col("_member"), "left_semi").dropDuplicates(["_key"])
    return alone.unionByName(stays).drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents until the sources have their weights."""
    return mixing.mix_documents(docs, queries.MIX_WEIGHTS, queries.MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences; a row per piece."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
