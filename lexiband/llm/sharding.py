"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It starts
as one bucket for everything. A bucket over the byte limit splits on its next
bit, others stay as they are, so shards differ in depth and each fits the
limit. Only sums per prefix are needed to decide the splits: a round sums the
bytes at ``ROUND_BITS`` further bits, settles every bucket that fits at some
depth in between, and leaves the documents of those that don't to the next
round. A thousand times the data takes one more round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiband.sources.scratch import materialize

ROUND_BITS = 12
HASH_BITS = 64


def _prefix(bits: Column, depth: Column, of: int) -> Column:
    """The first ``depth`` of ``of`` bits."""
    shifted = F.call_function("shiftrightunsigned", bits, (F.lit(of) - depth).cast("int"))
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(shifted)


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, shard, depth, shard_bytes.

    ``shard`` spells the hash bits that the shard's documents have in common
    (empty while one shard holds all). A document's size is its text in UTF-8,
    0 for null. No shard exceeds ``max_bytes``, but for a single document that
    does so alone; rows with the same id always share a shard.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    open_docs = materialize(docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.xxhash64(id_col).alias("hash")), "sizes")
    done, depth = [], 0
    while True:
        below = min(depth + ROUND_BITS, HASH_BITS)
        fine = open_docs.groupBy(_prefix(F.col("hash"), F.lit(below), HASH_BITS).alias("fine")).agg(
            F.sum("n_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        fine = materialize(fine, "prefixes")
        levels = fine.select("*", F.explode(F.sequence(F.lit(depth), F.lit(below))).alias("depth")).select(
            "*", _prefix(F.col("fine"), F.col("depth"), below).alias("prefix")
        )
        fits = (
            levels.groupBy("depth", "prefix")
            .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
            .select("depth", "prefix", "shard_bytes")
        )
        leaves = levels.join(fits, ["depth", "prefix"]).groupBy("fine").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf"))
        placed = open_docs.select("*", _prefix(F.col("hash"), F.lit(below), HASH_BITS).alias("fine")).join(leaves, "fine", "left")
        placed = materialize(placed, "shards")
        done.append(placed.where(F.col("leaf").isNotNull()))
        open_docs = placed.where(F.col("leaf").isNull()).select("id", "n_bytes", "hash")
        depth = below
        if depth == HASH_BITS or open_docs.isEmpty():
            break
    bits = F.when(F.col("leaf.depth") == 0, "").otherwise(F.lpad(F.bin("leaf.prefix"), F.col("leaf.depth"), F.lit("0")))
    return reduce(DataFrame.unionByName, done).select(
        F.col("id").alias(id_col), "n_bytes", bits.alias("shard"), F.col("leaf.depth").alias("depth"), F.col("leaf.shard_bytes").alias("shard_bytes")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as one Parquet folder ``shard=<bits>`` per shard ("root" while there is one)."""
    shards = assign_shards(docs, max_bytes, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.when(F.col("shard") == "", "root").otherwise(F.col("shard")).alias("shard")
    )
    joined = docs.drop("shard").join(shards.distinct(), docs[id_col].eqNullSafe(F.col("_id"))).drop("_id")
    joined.repartition("shard").write.partitionBy("shard").parquet(path)
