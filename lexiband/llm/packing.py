"""Packing documents into training sequences of a fixed number of tokens.

A document's tokens are cut into full windows first; each is a sequence by
itself. What is left of every document, shorter than a window, is packed by
best-fit decreasing: longest piece first, each into the open sequence with
the least room that still takes it. A segment tree over the possible amounts
of room finds that sequence in a few steps.

Pieces are dealt out by hash and packed within each partition, so a partition
needs only its own pieces and its padding is that of thousands of them. A
task that runs again packs the same rows in the same order and gives the same
sequences.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
# A token that stands for itself in a text; it comes after all others in the vocabulary.
SPECIAL = "<|endoftext|>"
CACHED_WORDS = 200_000
ROWS_PER_BATCH = 4096


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The vocabulary never merges across a space that a visible character
    follows, so a text is looked up word by word, and each distinct word is
    encoded once (until ``CACHED_WORDS`` are held). Texts with other white
    space after a space are encoded in one go.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        lines = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.special = struct.pack("<I", len(vocabulary))
        self.irregular = re.compile(r" (?:\s|$)").search

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.encode(" " + word)
        return found

    def of(self, text: str) -> bytes:
        if SPECIAL in text:
            return self.special.join(self.of(part) for part in text.split(SPECIAL))
        if self.irregular(text):
            return self.encode(text)
        first, *others = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, others))


def token_pieces(docs: DataFrame, ranks: bytes, max_tokens: int = 1024) -> DataFrame:
    """Tokenise and cut: rows of (doc_id, start, length, tokens, doc_tokens).

    ``ranks`` is the content of a vocabulary file, one base64 token and its
    rank per line. Every document ends with token 0, so null or empty text
    gives one piece of one token. ``tokens`` holds the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TokenBytes(shared.value), struct.pack("<I", END_OF_DOCUMENT)
        window = 4 * max_tokens
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.of(text.as_py() or "") + end
                for at in range(0, len(ids), window):
                    piece = ids[at : at + window]
                    rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4))
                if len(rows) >= ROWS_PER_BATCH:
                    yield _batch(rows, batch.column(0).type)
                    rows = []
            yield _batch(rows, batch.column(0).type)

    schema = f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    names = ["doc_id", "start", "length", "tokens", "doc_tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class OpenSequences:
    """Sequences with room left, found by the least room that is enough.

    ``tree`` counts the open sequences below each node; its leaves are the
    amounts of room from 0 to ``most``.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``; None if there is none."""
        node, tree = self.leaves + need, self.tree
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit(max_tokens: int) -> Callable[[int], tuple[int, int]]:
    """A function from a piece's length to its (sequence, offset); lengths must not increase."""
    sequences, count = OpenSequences(max_tokens), 0

    def place(length: int) -> tuple[int, int]:
        nonlocal count
        room, sequence = sequences.take(length) or (max_tokens, count)
        count += sequence == count
        if room > length:
            sequences.put(room - length, sequence)
        return sequence, max_tokens - room

    return place


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, start and length (1 to ``max_tokens``).

    Other columns are carried along. Offsets in a sequence run from 0 without gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, first = best_fit(max_tokens), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [place(n) for n in batch.column("length").to_pylist()]
            sequences = pa.array([first + s for s, _ in placed], pa.int64())
            offsets = pa.array([o for _, o in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sequences, offsets], names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition("doc_id", "start").sortWithinPartitions(F.desc("length"), "doc_id", "start")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")
