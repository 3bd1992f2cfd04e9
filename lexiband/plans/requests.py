"""Profiling requests: validation, per-request bands and reports, repeats.

A valid request asks for the report of one file, cut with its own band
widths. Requests that share a file and widths share one computation: the
work is keyed by (file_id, h, m, l) and only the final rows fan out to the
requests, so a file named by many requests is profiled once per width set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators.bands import band_rows, with_thresholds
from lexiband.operators.keys import join_on
from lexiband.operators.lines import current_lines
from lexiband.operators.profile import corpus_counts, frequency_tables, materialized_frequency_tables, summarize
from lexiband.operators.ranking import rank_items
from lexiband.operators.report import report_lines
from lexiband.operators.requests import duplicate_registrations, repeated, validate, widths
from lexiband.sources.scratch import materialize
from lexiband.sources.tables import read_table

COMBO = ["file_id", "h", "m", "l"]
WIDTH_COLS = {"popular_bp": "h", "common_bp": "m", "rare_bp": "l"}


def validated_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request with its own columns plus file_id, reason and valid."""
    return validate(read_table(spark, base, "profile_requests"), read_table(spark, base, "corpus_files"))


def validate_profile_requests(spark: SparkSession, base: str) -> DataFrame:
    """request_id, file_id, valid, reason for every request."""
    return validated_requests(spark, base).select("request_id", "file_id", "valid", "reason")


class RequestProfiles:
    """Band rows and reports of every distinct (file, widths) of valid requests."""

    def __init__(self, requests: DataFrame, lines: DataFrame, materialized: bool = True):
        self.materialized = materialized
        valid = requests.where("valid").select("request_id", "file_id", "file_name", *widths())
        self.requests = materialize(valid, "valid-requests") if materialized else valid
        self.combos = self.requests.select(*COMBO, "file_name").dropDuplicates(COMBO)
        wanted = self.combos.select("file_id").distinct()
        current = current_lines(lines).join(wanted, "file_id", "left_semi")
        if materialized:
            self.word_freq, self.letter_freq = materialized_frequency_tables(current, ["file_id"])
        else:
            self.word_freq, self.letter_freq = frequency_tables(current, ["file_id"])

    def summary(self) -> DataFrame:
        counts = corpus_counts(self.word_freq, self.letter_freq, ["file_id"])
        per_combo = join_on(self.combos, counts, ["file_id"], "left")
        return summarize(per_combo, COMBO, widths=WIDTH_COLS).join(self.combos, COMBO)

    def bands(self) -> DataFrame:
        parts = []
        for kind, freq in (("word", self.word_freq), ("letter", self.letter_freq)):
            ranked = rank_items(freq, kind, ["file_id"], materialized_input=self.materialized)
            cut = with_thresholds(join_on(ranked, self.combos.select(*COMBO), ["file_id"]), **WIDTH_COLS)
            rows = band_rows(cut, COMBO, thresholds_ready=True)
            parts.append(
                rows.select(*COMBO, F.lit(kind).alias("kind"), "band", "rank", F.col(kind).alias("item"), "frequency")
            )
        return parts[0].unionByName(parts[1])

    def report(self) -> DataFrame:
        bands = self.bands()
        if self.materialized:
            bands = materialize(bands, "request-band-rows")
        return report_lines(self.summary(), bands, COMBO, "file_name")

    def per_request(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.requests.select("request_id", *COMBO), COMBO)


def _profiles(spark: SparkSession, base: str) -> RequestProfiles:
    return RequestProfiles(validated_requests(spark, base), read_table(spark, base, "text_lines"))


def custom_width_bands(spark: SparkSession, base: str) -> DataFrame:
    """request_id, kind, band, rank, item, frequency, cut with each request's widths."""
    p = _profiles(spark, base)
    return p.per_request(p.bands()).select("request_id", "kind", "band", "rank", "item", "frequency")


def run_profile_requests(spark: SparkSession, base: str) -> DataFrame:
    """request_id, line_no, line: the report of every valid request."""
    p = _profiles(spark, base)
    return p.per_request(p.report()).select("request_id", "line_no", "line")


def repeated_requests(spark: SparkSession, base: str) -> DataFrame:
    """request_id, first_request_id, copies for requests with identical arguments."""
    return repeated(read_table(spark, base, "profile_requests"))


def duplicate_file_registrations(spark: SparkSession, base: str) -> DataFrame:
    """file_id, bucket, input_dir, file_name, registrations, keeper."""
    return duplicate_registrations(read_table(spark, base, "corpus_files"))
