"""Language identification with a small convolutional network over bytes.

Filters of several widths run over the bytes of a window, each keeps its
strongest response (max pooling), and a softmax layer turns these into one
probability per language. As the input is bytes, a filter is a table with one
weight per offset and byte value, and its response is a sum of looked-up
weights.

The network learns from a bounded sample of labelled texts: of each language
``per_language`` documents, and of each document ``SLICES`` slices of
``SLICE_CHARS`` characters. It is small enough to train in seconds and is then
broadcast. Prediction covers the whole text: every window of every document
is scored, and a document's result is the mean of its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 128
PER_LANGUAGE = 600
SLICES = 4
SLICE_CHARS = 200
EPOCHS = 6
BATCH = 64
WINDOWS_AT_ONCE = 256
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``tables[w][k]`` has the weights of the filters of width ``WIDTHS[w]`` for the byte at offset k."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every window, and where it is."""
        best, where = [], []
        for table in self.tables:
            span = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :span], 0)
            for k in range(1, len(table)):
                response += table[k].take(windows[:, k : k + span], 0)
            where.append(response.argmax(1))
            best.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
        return np.concatenate(best, 1), np.concatenate(where, 1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(windows)[0] + self.bias, 0)
        scores = hidden @ self.dense + self.dense_bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def language(self, text: bytes) -> tuple[str, float]:
        """The most probable language of a whole text, and its probability."""
        windows = cut_windows(text)
        total = sum(
            self.log_probabilities(windows[at : at + WINDOWS_AT_ONCE]).sum(0, dtype=np.float64) for at in range(0, len(windows), WINDOWS_AT_ONCE)
        )
        return self.languages[int(total.argmax())], float(1 / np.exp((total - total.max()) / len(windows)).sum())


def cut_windows(text: bytes) -> np.ndarray:
    """All of the text as rows of ``WINDOW`` bytes, overlapping by what the widest filter needs; zeros at the end."""
    step = WINDOW - max(WIDTHS) + 1
    count = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    padded = np.zeros(step * count + max(WIDTHS) - 1, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def train(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network by stochastic gradient descent (Adam) on short texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(filters, np.float32),
        rng.normal(0, 0.3, (filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    rows, owners = [], []
    for text, label in zip(texts, labels, strict=True):
        data = text.encode("utf-8", "replace")
        # Some windows are cut short, since short texts occur too.
        for window in cut_windows(data)[:2]:
            short = window.copy()
            short[rng.integers(8, WINDOW) :] = 0
            rows += [window, short]
            owners += [languages.index(label)] * 2
    inputs, targets = np.stack(rows), np.array(owners)
    weights = [*net.tables, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // BATCH)):
            step += 1
            windows, n = inputs[chosen], len(chosen)
            best, where = net.pooled(windows)
            hidden = np.maximum(best + net.bias, 0)
            scores = hidden @ net.dense + net.dense_bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(n), targets[chosen]] -= 1
            error /= n
            back = (error @ net.dense.T) * (hidden > 0)
            gradients = []
            for i, table in enumerate(net.tables):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                gradient = np.zeros_like(table)
                for k in range(len(table)):
                    # Only the bytes under a filter's strongest response had a part in the result.
                    hit = np.take_along_axis(windows, where[:, own] + k, 1)
                    np.add.at(gradient[k], (hit, np.arange(FILTERS)), back[:, own])
                gradients.append(gradient)
            gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
            for weight, gradient, (mean, square) in zip(weights, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_slices(docs: DataFrame, per_language: int) -> DataFrame:
    """(lang, slice) of up to ``per_language`` documents of each language, those with the smallest hashes of their ids.

    A language's number of documents tells below which hash these lie, so only
    a few more than ``per_language`` are sorted, however many a language has.
    """
    known = docs.where("lang is not null").select("doc_id", "lang")
    # Eight standard deviations more than needed.
    enough = per_language + 8 * math.sqrt(per_language) + 64
    shares = known.groupBy("lang").agg((F.lit(enough) / F.count(F.lit(1))).alias("share"))
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # One row for each language, of which the network has one output each.
    chosen = known.join(F.broadcast(shares), "lang").where(place <= F.col("share"))
    chosen = chosen.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    step = F.greatest(F.lit(SLICE_CHARS), F.floor(F.length("text") / SLICES)).cast("int")
    starts = F.transform(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda i: i * step + 1)
    slices = F.filter(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(SLICE_CHARS))), lambda s: s.rlike(r"\p{L}"))
    # The chosen ids are at most ``per_language`` for each language.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    return texts.select("lang", F.explode(slices).alias("slice"))


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``; None if there is nothing to learn from."""
    sample = sorted(tuple(r) for r in labelled_slices(docs, per_language).collect())
    return train([s for _, s in sample], [lang for lang, _ in sample]) if sample else None


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def keep_clear(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """The rows of ``docs`` whose text has a letter and a language that is more probable than all others together.

    Each row is judged by itself. If no network could be learned, all rows with letters stay.
    """
    lettered = docs.where(_has_letter())
    if net is None:
        return lettered
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            yield batch.filter(pa.array([shared.value.language(t.as_py())[1] > 0.5 for t in texts], pa.bool_()))

    return lettered.mapInArrow(clear, docs.schema)


def predict(docs: DataFrame, net: ByteNetwork | None, held_out: Column | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    ``score`` is the probability of the predicted language. Text that is null
    or has no letter gives ``und`` with score 0, and so does any text if no
    network could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    held_out = F.lit(False) if held_out is None else held_out
    has_letter = _has_letter()
    texts = docs.select("doc_id", held_out.alias("held_out"), F.when(has_letter, F.col("text").cast("binary")).alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            languages, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                if network and text.is_valid:
                    languages[i], scores[i] = network.language(text.as_py())
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(label, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
