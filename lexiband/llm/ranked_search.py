"""Ranked search for many queries at once, with the work that they share done once.

Queries that come in bulk, such as the items of a benchmark, have many terms in
common. So a document isn't scored query by query:

1. Every query is a set of terms. Sets are written with the most shared terms
   first, and neighbouring terms that two or more queries have in common become
   one node, as do neighbouring nodes, until nothing is shared any more. That is
   a directed graph from terms over shared sets to queries.
2. A document's terms are counted once, and only those that queries have are kept.
3. For a block of documents, the graph is evaluated level by level: each node's
   partial scores are the sum of its two parts', and are used by all queries above it.

Queries are taken in blocks of bounded size, each with one pass over the
documents, and only a block's graph and terms are sent to the tasks. A task passes
on the best documents of each query, so what is shuffled doesn't grow with the texts.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
A-Z in lower case. A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N
documents with terms, df of them with this one. It adds its weight times
``10^9 tf div (1000 tf + 8 m)`` if it occurs tf times, where m is 10 plus 90 times
the document's length over the mean length, rounded down. All sums are whole
numbers, so the order never depends on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiband.sources.scratch import materialize

QUERIES_PER_BLOCK, BYTES_PER_BLOCK = 2000, 1 << 24
# Partial scores held at a time.
CELLS = 1 << 22

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class SharedSets:
    """``levels`` has the two parts of each level's nodes; nodes are numbered on from the terms. ``parts`` are the nodes that make up each query."""

    terms: int
    levels: list[np.ndarray]
    parts: list[list[int]]

    @property
    def nodes(self) -> int:
        return self.terms + sum(map(len, self.levels))

    def scores(self, by_term: np.ndarray) -> np.ndarray:
        """The sums of all queries' terms, from an array with a row for each term."""
        sums = np.empty((self.nodes, by_term.shape[1]), by_term.dtype)
        sums[: self.terms] = by_term
        at = self.terms
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[at : at + len(pairs)])
            at += len(pairs)
        starts = np.cumsum([0, *map(len, self.parts)])[:-1]
        return np.add.reduceat(sums[np.concatenate(self.parts)], starts)


def share_sets(queries: list[set[int]], terms: int) -> SharedSets:
    """The graph of the sets that ``queries`` have in common; queries aren't empty, and terms are numbered from 0."""
    uses = Counter(t for query in queries for t in query)
    rows = [sorted(query, key=lambda t: (-uses[t], t)) for query in queries]
    levels, nodes = [], terms
    while True:
        shared = {pair for pair, n in Counter(pair for row in rows for pair in pairwise(row)).items() if n > 1}
        if not shared:
            return SharedSets(terms, levels, rows)
        names: dict[tuple[int, int], int] = {}
        for i, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair = tuple(row[at : at + 2])
                joined.append(names.setdefault(pair, nodes + len(names)) if pair in shared else row[at])
                at += 2 if pair in shared else 1
            rows[i] = joined
        levels.append(np.array(list(names)))
        nodes += len(names)


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): every document's number of terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                own = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
                lengths.append(len(words))
                found.append([t for t, _ in own])
                counts.append([n for _, n in own])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(counts, ints)], ["doc_id", "n", "terms", "counts"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, queries: dict, limit: int) -> DataFrame:
    """(item, doc_id, score): for each of ``queries`` (sets of terms in a list) at least its ``limit`` best documents."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for query in queries for t in query}))}
    counted = materialize(_counted(docs, vocabulary), "counted")
    documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the block's queries.
    holders = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders], np.int64)
    graph = share_sets([{vocabulary[t] for t in query} for query in queries], len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((graph, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = shared.value
        least = np.ones(len(graph.parts), np.int64)
        size = max(1, CELLS // graph.nodes)
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                # In the order of ids, the first of equal scores is the one to keep.
                batch = whole.slice(at, size)
                batch = batch.take(pc.sort_indices(batch.column("doc_id")))
                of, counts = batch.column("terms"), batch.column("counts")
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(of).to_numpy())
                term, tf = of.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                m = np.array([10 + 90 * n * documents // length for n in batch.column("n").to_pylist()] if length else [10] * batch.num_rows, np.int64)
                by_term = np.zeros((len(weights), batch.num_rows), np.int64)
                by_term[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                scores = graph.scores(by_term)
                order = np.argsort(-scores, 1, kind="stable")[:, :limit]
                top = np.take_along_axis(scores, order, 1)
                item, place = np.nonzero(top >= least[:, None])
                if top.shape[1] == limit:
                    least = np.maximum(least, top[:, -1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item.astype(np.int32)), batch.column("doc_id").take(pa.array(order[item, place])), pa.array(top[item, place])], ["item", "doc_id", "score"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(best, f"item int, doc_id {id_type}, score long")


def _blocks(items: DataFrame) -> Iterable[dict]:
    """The items' distinct terms by item_id, in blocks small enough for one machine's memory."""
    rows, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(math.ceil(rows / QUERIES_PER_BLOCK), math.ceil(size / BYTES_PER_BLOCK))
    for block in range(blocks):
        found: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator():
            found.setdefault(item_id, set()).update(terms(text))
        yield {item_id: own for item_id, own in found.items() if own}


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """For each item its ``limit`` best documents with a score above 0: item_id, rank, doc_id, score.

    Of equal scores the smaller doc_id comes first, null last. Null texts have no
    terms, and items without terms no rows. Rows that repeat an item_id are one item
    with the terms of all; rows that repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    schema = f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
    results = []
    for block in _blocks(items):
        if block:
            names = spark.createDataFrame(list(enumerate(block)), schema)
            results.append(_search_block(docs, list(block.values()), limit).join(F.broadcast(names), "item").drop("item"))
    if not results:
        return docs.where("false").join(items.where("false").select("item_id")).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
