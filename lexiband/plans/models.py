"""Models over letter and character profiles: k-means clusters, language guesses.

Both models are small and fixed in size (4 centres of 26 shares; one weight
per language and character pair), so they live on the driver as literals or
are broadcast, while every pass over the files runs as a Spark aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions.text import lowered
from lexiband.operators.counts import frequencies
from lexiband.operators.lines import current_lines
from lexiband.operators.tokens import tokens
from lexiband.plans.vocabulary import ALPHABET
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table

FILE = ["file_id"]


def letter_profiles(lines: DataFrame, files: DataFrame, min_letters: int = 1) -> DataFrame:
    """file_id, letters, s_a .. s_z: each registered file's 26 letter shares."""
    freq = frequencies(tokens(current_lines(lines), "letter", keep=FILE), "letter", FILE)
    freq = freq.join(files.select("file_id"), "file_id", "left_semi")
    counts = freq.groupBy("file_id").agg(
        F.sum("frequency").alias("letters"),
        *[F.sum(F.when(F.col("letter") == c, F.col("frequency")).otherwise(0)).alias(f"c_{c}") for c in ALPHABET],
    )
    return counts.where(F.col("letters") >= min_letters).select(
        "file_id", "letters", *[(F.col(f"c_{c}") / F.col("letters")).alias(f"s_{c}") for c in ALPHABET]
    )


def _squared_distance(centre: list[float]) -> F.Column:
    return sum(((F.col(f"s_{c}") - F.lit(v)) ** 2 for c, v in zip(ALPHABET, centre)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> F.Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower cluster."""
    options = [F.struct(_squared_distance(c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return options[0] if len(options) == 1 else F.least(*options)


def kmeans(points: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """file_id, cluster, distance after Lloyd iterations from the k smallest file ids.

    Each round is one aggregate over the (materialised) points: it assigns
    every point to the nearest current centre, computes the new means and
    counts the points whose assignment differs from the previous round's.
    Only k centres reach the driver. Rounds stop when no assignment changes;
    the final centres are the means of the final assignment, also when
    ``max_rounds`` ends the search first.
    """
    share_cols = [f"s_{c}" for c in ALPHABET]
    start = points.orderBy("file_id").limit(k).collect()
    if not start:
        return points.sparkSession.createDataFrame([], "file_id long, cluster int, distance double")
    centres = [[float(r[c]) for c in share_cols] for r in start]
    previous = None
    for _ in range(max_rounds):
        now = _nearest(centres)["cluster"]
        moved = F.lit(0) if previous is None else (now != _nearest(previous)["cluster"]).cast("int")
        stats = (
            points.select(now.alias("cluster"), moved.alias("moved"), *share_cols)
            .groupBy("cluster")
            .agg(F.sum("moved").alias("moved"), *[F.avg(c).alias(c) for c in share_cols])
            .collect()
        )
        if previous is not None and sum(r.moved for r in stats) == 0:
            break
        updated = [list(c) for c in centres]
        for row in stats:
            updated[row.cluster] = [float(row[c]) for c in share_cols]
        previous, centres = centres, updated
    cluster = _nearest(previous or centres)["cluster"]
    distances = F.array(*[_squared_distance(c) for c in centres])
    return points.select(
        "file_id", cluster.cast("int").alias("cluster"), F.sqrt(F.element_at(distances, cluster + 1)).alias("distance")
    )


def kmeans_letter_profiles(spark: SparkSession, base: str, k: int = 4, min_letters: int = 100) -> DataFrame:
    """file_id, cluster, distance: files with >= ``min_letters`` letters in k letter-profile clusters."""
    points = letter_profiles(read_table(spark, base, "text_lines"), read_table(spark, base, "corpus_files"), min_letters)
    return kmeans(materialize(points, "letter-profiles"), k)


# Characters kept for language features: a-z and the accented Latin letters
# of Western European languages (U+00E0 to U+00FF), everything else a space.
FEATURE_CHARS = "a-zà-ÿ"
LANGUAGES = ("en", "de", "fr", "es")


def char_pairs(lines: DataFrame, by: list[str]) -> DataFrame:
    """by, gram, count: character pairs of each corpus's words, word edges marked by a space."""
    clean = F.regexp_replace(lowered("text"), f"[^{FEATURE_CHARS}]+", " ")
    padded = lines.where(F.col("text").isNotNull()).select(*by, F.concat(F.lit(" "), F.trim(clean), F.lit(" ")).alias("_t"))
    # The cleaned line is a column here, so each pair is a cheap substring of it.
    grams = F.transform(F.sequence(F.lit(1), F.length("_t") - 1), lambda i: F.substring(F.col("_t"), i, 2))
    rows = padded.select(*by, F.explode(grams).alias("gram")).where(F.col("gram") != "  ")
    return rows.groupBy(*by, "gram").agg(F.count(F.lit(1)).alias("count"))


def train_language_model(pairs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A multinomial naive Bayes model with Laplace smoothing over character pairs.

    Returns (seen, vocabulary, languages): ``seen`` holds lang, gram and
    log(count + 1) for pairs seen with a language; ``vocabulary`` the pairs
    seen in training; ``languages`` lang, prior (log share of training files)
    and norm (log(total pairs + vocabulary size)). A pair unseen with a
    language weighs log(1) - norm, so scores need no languages x pairs grid.
    All three are bounded by the fixed alphabet and language set.
    """
    counts = pairs.join(labels, "file_id").groupBy("lang", "gram").agg(F.sum("count").alias("c"))
    seen = counts.select("lang", "gram", F.log(F.col("c") + 1).alias("log_count"))
    vocabulary = counts.select("gram").distinct()
    size = vocabulary.agg(F.count(F.lit(1))).scalar()
    files = labels.groupBy("lang").agg(F.count(F.lit(1)).alias("files"))
    all_files = labels.agg(F.count(F.lit(1))).scalar()
    totals = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    languages = totals.join(files, "lang").select(
        "lang",
        (F.log("files") - F.log(all_files)).alias("prior"),
        F.log(F.col("total") + size).alias("norm"),
    )
    return seen, vocabulary, languages


def predict_languages(pairs: DataFrame, seen: DataFrame, vocabulary: DataFrame, languages: DataFrame) -> DataFrame:
    """file_id, lang: the language with the highest naive Bayes score per file."""
    langs = [r.lang for r in languages.select("lang").collect()]  # at most one per known label
    in_vocab = pairs.join(F.broadcast(vocabulary), "gram", "left_semi")
    n = in_vocab.groupBy("file_id").agg(F.sum("count").alias("n"))
    known = in_vocab.join(F.broadcast(seen), "gram").groupBy("file_id", "lang").agg(
        F.sum(F.col("count") * F.col("log_count")).alias("part")
    )
    per_lang = n.select("file_id", "n", F.explode(F.array(*[F.lit(x) for x in langs])).alias("lang"))
    scored = (
        per_lang.join(known, ["file_id", "lang"], "left")
        .join(F.broadcast(languages), "lang")
        .select(
            "file_id",
            "lang",
            (F.col("prior") + F.coalesce("part", F.lit(0.0)) - F.col("n") * F.col("norm")).alias("score"),
        )
    )
    return scored.groupBy("file_id").agg(F.max_by("lang", F.struct("score", "lang")).alias("lang"))


def predict_file_language(spark: SparkSession, base: str, min_letters: int = 200) -> DataFrame:
    """file_id, lang for registered files with at least ``min_letters`` letter occurrences.

    Trained on labelled files whose file_id mod 5 is not 0; the rest are held out.
    """
    files = read_table(spark, base, "corpus_files")
    current = current_lines(read_table(spark, base, "text_lines")).join(files.select("file_id"), "file_id", "left_semi")
    pairs = materialize(char_pairs(current, FILE), "char-pairs")
    labels = files.where(F.col("lang").isin(*LANGUAGES) & (F.col("file_id") % 5 != 0)).select("file_id", "lang")
    seen, vocabulary, languages = (materialize(t, "language-model") for t in train_language_model(pairs, labels))
    letters = frequencies(tokens(current, "letter", keep=FILE), "letter", FILE).groupBy("file_id").agg(
        F.sum("frequency").alias("letters")
    )
    eligible = letters.where(F.col("letters") >= min_letters).select("file_id")
    return predict_languages(pairs.join(eligible, "file_id", "left_semi"), seen, vocabulary, languages)
