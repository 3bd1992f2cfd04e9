"""k-means and language prediction checked against direct computations."""

import numpy as np

from lexiband.plans import models
from lexiband.plans.vocabulary import ALPHABET
from lexiband.sources.tables import read_table
from tests.conftest import data_dir


def numpy_kmeans(ids, x, k=4, rounds=100):
    order = np.argsort(ids)
    centres = x[order[:k]].copy()

    def assign(c):
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return d2.argmin(axis=1), d2

    labels, _ = assign(centres)
    for _ in range(rounds):
        new = centres.copy()
        for j in range(k):
            if (labels == j).any():
                new[j] = x[labels == j].mean(axis=0)
        centres = new
        relabel, _ = assign(centres)
        if (relabel == labels).all():
            break
        labels = relabel
    labels, d2 = assign(centres)
    return labels, np.sqrt(d2[np.arange(len(x)), labels])


def test_kmeans_matches_numpy_lloyd(spark):
    base = data_dir("sf0.01")
    points = models.letter_profiles(read_table(spark, base, "text_lines"), read_table(spark, base, "corpus_files"), 100)
    rows = points.collect()
    ids = np.array([r.file_id for r in rows])
    x = np.array([[r[f"s_{c}"] for c in ALPHABET] for r in rows])
    exp_labels, exp_dist = numpy_kmeans(ids, x)
    got = {r.file_id: (r.cluster, r.distance) for r in models.kmeans_letter_profiles(spark, base).collect()}
    assert len(got) == len(ids)
    for i, fid in enumerate(ids):
        assert got[fid][0] == exp_labels[i]
        assert abs(got[fid][1] - exp_dist[i]) < 1e-9


def test_language_prediction_held_out_accuracy(spark):
    base = data_dir("sf0.01")
    files = {r.file_id: r.lang for r in read_table(spark, base, "corpus_files").collect()}
    pred = models.predict_file_language(spark, base).collect()
    assert pred and all(r.lang in models.LANGUAGES for r in pred)
    held = [(r.lang, files[r.file_id]) for r in pred if r.file_id % 5 == 0 and files[r.file_id] is not None]
    assert held
    assert sum(p == t for p, t in held) >= 0.9 * len(held)
