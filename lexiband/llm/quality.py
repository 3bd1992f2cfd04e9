"""Text quality, scored by a small convolutional network over bytes.

A text is cut into chunks that overlap by what the widest filter needs, so the
chunks cover all of it. Learned filters of several widths run over the bytes of
a chunk, and each keeps its strongest response (max pooling). A document is
then described by the mean and the maximum of every filter over its chunks: the
mean tells what most of the text is like, the maximum finds a bad passage in a
good text. A logistic layer combines them into one probability.

The input is bytes, so a filter is a table with one weight per offset and byte
value, and its response is a sum of looked-up weights. Text that repeats its
words can't be told by their letters, so a byte at the start of a run that
stood shortly before counts as another value than the same byte elsewhere.

The network learns from a bounded sample: about ``PER_LABEL`` documents of each
label, and ``CHUNKS`` chunks spread over each. It is trained in numpy on the
Spark driver and sent to the tasks by broadcast (some hundred kilobytes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiband.llm.sampling import sample_per_label

WIDTHS = (2, 4, 6)
FILTERS = 8
STEP = 250
# A byte is marked if the RUN bytes from it on stood up to REACH bytes before.
RUN, REACH = 6, 40
PER_LABEL = 1200
CHUNKS = 8
EPOCHS = 12
BATCH = 32
CHUNKS_AT_ONCE = 256


@dataclass
class QualityNetwork:
    """``tables[w][k]`` has the weights of the filters of width ``WIDTHS[w]`` for the byte at offset k."""

    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every chunk of ``codes``, and the place where it is; ``ends`` are the last chunks of texts."""
        best, where = [], []
        for table in self.tables:
            response = table[0].take(codes, 0)
            for k in range(1, len(table)):
                response[:-k] += table[k].take(codes[k:], 0)
            chunks = response.reshape(-1, STEP, FILTERS)
            # Here a filter would read into the next text.
            chunks[ends, STEP - len(table) + 1 :] = -np.inf
            place = chunks.argmax(1)
            best.append(np.take_along_axis(chunks, place[:, None], 1)[:, 0])
            where.append(place + np.arange(len(chunks))[:, None] * STEP)
        return np.concatenate(best, 1), np.concatenate(where, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for every whole text."""
        filters = FILTERS * len(WIDTHS)
        total, top = np.zeros((len(texts), filters)), np.full((len(texts), filters), -np.inf)
        padded = [pad(text) for text in texts]
        sizes = np.array([len(p) // STEP for p in padded])
        owners = np.repeat(np.arange(len(texts)), sizes)
        data = np.concatenate(padded)
        for at in range(0, len(owners), CHUNKS_AT_ONCE):
            own = owners[at : at + CHUNKS_AT_ONCE]
            # A block is read with what the marks need before it and the widest filter after it.
            first, last = at * STEP, (at + len(own)) * STEP
            before = min(first, REACH)
            codes = mark_repeats(data[first - before : last + STEP])[before:]
            ends = np.flatnonzero(np.diff(owners[at : at + len(own) + 1], append=-1))
            best = self.pooled(np.pad(codes, (0, -len(codes) % STEP)), ends)[0][: len(own)]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[starts]] += np.add.reduceat(best, starts)
            top[own[starts]] = np.maximum(top[own[starts]], np.maximum.reduceat(best, starts))
        logit = np.concatenate([total / sizes[:, None], top], 1) @ self.dense + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def pad(text: bytes) -> np.ndarray:
    """The text's bytes in whole chunks, with zeros at the end, so that even a filter at the last byte reads on."""
    size = -(-(len(text) + max(WIDTHS) - 1) // STEP) * STEP
    padded = np.zeros(size, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return padded


def mark_repeats(data: np.ndarray) -> np.ndarray:
    """The bytes as codes: 256 is added to each that starts a run which stood shortly before."""
    codes = data.astype(np.int16)
    runs = np.zeros(max(len(data) - RUN + 1, 0), np.int64)
    for k in range(RUN):
        runs = runs << 8 | data[k : k + len(runs)]
    again = np.zeros(len(runs), bool)
    for back in range(1, min(REACH, len(runs) - 1) + 1):
        again[back:] |= runs[back:] == runs[:-back]
    codes[: len(runs)][again & (runs != 0)] += 256
    return codes


def train(documents: list[list[bytes]], labels: list[int], seed: int = 7) -> QualityNetwork:
    """Fit the network to documents, each a list of passages, by stochastic gradient descent (Adam)."""
    rng = np.random.default_rng(seed)
    filters = FILTERS * len(WIDTHS)
    net = QualityNetwork(
        [rng.normal(0, 0.1, (w, 512, FILTERS)).astype(np.float32) for w in WIDTHS], rng.normal(0, 0.1, 2 * filters), np.zeros(1)
    )
    inputs = [[mark_repeats(pad(passage)) for passage in passages] for passages in documents]
    targets = np.array(labels, float)
    weights = [*net.tables, net.dense, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    rounds = [chosen for _ in range(EPOCHS) for chosen in np.array_split(rng.permutation(len(inputs)), -(-len(inputs) // BATCH))]
    for step, chosen in enumerate(rounds, 1):
        codes = np.concatenate([c for i in chosen for c in inputs[i]])
        sizes = np.array([sum(map(len, inputs[i])) // STEP for i in chosen])
        ends = np.cumsum([len(c) // STEP for i in chosen for c in inputs[i]]) - 1
        best, where = net.pooled(codes, ends)
        starts = np.cumsum(sizes) - sizes
        mean, top = np.add.reduceat(best, starts) / sizes[:, None], np.maximum.reduceat(best, starts)
        features = np.concatenate([mean, top], 1)
        error = (1 / (1 + np.exp(-features @ net.dense - net.bias)) - targets[chosen]) / len(chosen)
        # The mean passes its gradient on to every chunk, the maximum to the chunk that it came from.
        back = np.outer(error, net.dense)
        to_best = np.repeat(back[:, :filters] / sizes[:, None], sizes, 0)
        to_best += (best == np.repeat(top, sizes, 0)) * np.repeat(back[:, filters:], sizes, 0)
        gradients = []
        for i, table in enumerate(net.tables):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            gradient = np.zeros_like(table)
            for k in range(len(table)):
                # Only the bytes under a filter's strongest response had a part in the result.
                np.add.at(gradient[k], (codes[np.minimum(where[:, own] + k, len(codes) - 1)], np.arange(FILTERS)), to_best[:, own])
            gradients.append(gradient)
        gradients += [features.T @ error, error.sum(keepdims=True)]
        for weight, gradient, (drift, square) in zip(weights, gradients, moments, strict=True):
            drift += 0.1 * (gradient - drift)
            square += 0.001 * (gradient**2 - square)
            weight -= 0.01 * (drift / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_passages(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """(doc_id, label, passages): passages spread over a sample of the labelled documents, a short text as one."""
    chosen = sample_per_label(labels.select("doc_id", F.col("quality").alias("label")), "doc_id", "label", per_label)
    long = F.octet_length("text") > CHUNKS * STEP
    step = F.floor(F.length("text") / CHUNKS).cast("int")
    spread = F.transform(F.sequence(F.lit(0), F.lit(CHUNKS - 1)), lambda i: F.substring(F.col("text"), i * step + 1, F.lit(STEP)))
    # The sample has a few times per_label rows at most.
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.when(long, spread).otherwise(F.array("text")).alias("passages")).distinct()


def fit(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityNetwork | None:
    """Learn from the texts of ``docs`` and the 0 or 1 in ``labels`` (doc_id, quality); None unless both labels occur.

    Null labels and texts are left out, and repeated rows count once.
    """
    known = labelled_passages(docs.where("text is not null"), labels.where("quality in (0, 1)"), per_label)
    sample = sorted((r.doc_id, r.label, r.passages) for r in known.collect())
    if len({label for _, label, _ in sample}) < 2:
        return None
    return train([[p.encode("utf-8", "replace") for p in passages] for _, _, passages in sample], [label for _, label, _ in sample])


def score(docs: DataFrame, net: QualityNetwork | None, held_out: Column | None = None, good: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score (probability of label 1), predicted (1 if the score is at least ``good``).

    The whole text counts. Null text is scored as empty. If no network could be
    learned, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    held_out = F.lit(False) if held_out is None else held_out
    texts = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if shared.value and batch.num_rows:
                scores = shared.value.scores(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= good).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(judge, f"doc_id {id_type}, held_out boolean, score double, predicted int")
