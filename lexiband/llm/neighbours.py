"""Exact nearest neighbours by a block matrix join with int8 products.

Vectors travel in tiles of a bounded size, stored with an int8 code per
component, a scale and the length of the rounding error per vector. Every
query tile meets every tile of candidates. One integer matrix product gives
all distances between the codes, and by the triangle inequality the true
distance differs from that by at most the two rounding errors. Only pairs
whose least possible distance can still be among the best k are computed from
the original vectors, so nothing is missed. Heaps keep the best k per query
from tile to tile, and one window merges what the tasks found.

The work is the number of queries times the number of candidates; the query
tiles are copied once per shuffle partition and the candidates move once. A query
tile meets all candidates of a partition in turn, so only its own heaps are held.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_BYTES = 512 * 1024


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with double components; null, empty, zero and non-finite vectors are left out.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    known = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & finite & some)
    return known.groupBy("id").agg(F.min("vector").alias("vector"))


def _tiles(vectors: DataFrame) -> DataFrame:
    """Rows of (dims, ids, data, codes, scales, errors), each a tile of up to ``TILE_BYTES`` of vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("vector")
            lengths = np.diff(column.offsets.to_numpy())
            for dims in np.unique(lengths):
                rows = np.flatnonzero(lengths == dims)
                step = max(1, TILE_BYTES // (8 * int(dims)))
                for at in range(0, len(rows), step):
                    part = rows[at : at + step]
                    data = column.take(pa.array(part)).flatten().to_numpy().reshape(len(part), dims)
                    scales = np.abs(data).max(1) / 127
                    scales[scales == 0] = 1.0  # the largest component is too small to be divided
                    codes = np.rint(data / scales[:, None]).clip(-127, 127).astype(np.int8)
                    errors = np.linalg.norm(data - scales[:, None] * codes, axis=1)
                    values = [int(dims), *(x.tobytes() for x in (ids[part], data, codes, scales, errors))]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["dims", "ids", "data", "codes", "scales", "errors"])

    return vectors.mapInArrow(pack, "dims long, ids binary, data binary, codes binary, scales binary, errors binary")


class _Tile:
    def __init__(self, dims: int, ids: bytes, data: bytes, codes: bytes, scales: bytes, errors: bytes):
        self.ids, self.scales, self.errors = np.frombuffer(ids, np.int64), np.frombuffer(scales), np.frombuffer(errors)
        self.data = np.frombuffer(data).reshape(-1, dims)
        # Products of int8 codes are whole numbers; these floats hold their sums exactly.
        exact = np.float32 if dims * 127 * 127 < 1 << 24 else np.float64
        self.codes = np.frombuffer(codes, np.int8).reshape(-1, dims).astype(exact)
        self.norms = (self.codes.astype(np.float64) ** 2).sum(1) * self.scales**2


def _search(queries: _Tile, others: _Tile, best: list[list[tuple[float, int]]], k: int) -> None:
    """Update ``best``, a heap of (-distance, -id) per query, with one tile of candidates."""
    product = (queries.codes @ others.codes.T) * (queries.scales[:, None] * others.scales)
    apart = np.sqrt(np.maximum(queries.norms[:, None] + others.norms - 2 * product, 0))
    # A little more than the rounding errors, for the arithmetic of this bound itself.
    slack = (queries.errors[:, None] + others.errors) * (1 + 1e-9) + 1e-7 * (np.sqrt(queries.norms)[:, None] + np.sqrt(others.norms))
    own = queries.ids[:, None] == others.ids
    most = np.where(own, np.inf, apart + slack)
    limit = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else np.full(len(most), np.inf)
    held = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in best])
    near = (apart - slack <= np.minimum(limit, held)[:, None]) & ~own
    for i in np.flatnonzero(near.any(1)):
        found = np.flatnonzero(near[i])
        exact = np.sqrt(((others.data[found] - queries.data[i]) ** 2).sum(1))
        for pair in zip((-exact).tolist(), (-others.ids[found]).tolist(), strict=True):
            if len(best[i]) < k:
                heapq.heappush(best[i], pair)
            elif pair > best[i][0]:
                heapq.heapreplace(best[i], pair)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query its k nearest vectors: query_id, rank (from 1), id, score.

    ``score`` is the Euclidean distance in double precision. Ties go to the
    smaller id, and a vector is never its own neighbour. Null, zero and
    non-finite vectors take no part, and vectors of different lengths never
    meet. With fewer than k candidates all are returned.
    """
    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")
    candidates = _tiles(usable_vectors(vectors, id_col, vector_col)).withColumn("lane", lane)
    asked = _tiles(usable_vectors(queries, id_col, vector_col))
    parts = ["ids", "data", "codes", "scales", "errors"]
    asked = asked.select("dims", *[F.col(c).alias(f"q_{c}") for c in parts], F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, tile, best = None, None, []

        def result(tile: _Tile, best: list) -> pa.RecordBatch:
            rows = [(q, -i, -s) for q, heap in zip(tile.ids.tolist(), best, strict=True) for s, i in heap]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            types = [pa.int64(), pa.int64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if key != (x["dims"], x["q_ids"]):
                    if tile is not None:
                        yield result(tile, best)
                    key, tile = (x["dims"], x["q_ids"]), _Tile(x["dims"], *(x[f"q_{c}"] for c in parts))
                    best = [[] for _ in tile.ids]
                _search(tile, _Tile(x["dims"], *(x[c] for c in parts)), best, k)
        if tile is not None:
            yield result(tile, best)

    # A merge join takes the rows of its left side one after another, each with all that match.
    found = asked.join(candidates.hint("merge"), ["lane", "dims"]).mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)
