"""Profiling requests: argument checks, file resolution and repeats.

A request names a file by ``input_dir`` and ``file_name`` (and, for EMR
jobs, by the storage root in ``master``). Matching is exact: case and white
space matter. A request resolves to the live file (``deleted_at`` null) with
the latest ``registered_at`` among the matches, ties going to the greatest
``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions.thresholds import DEFAULT_WIDTH_BP
from lexiband.operators.keys import join_on

# A standalone master URL: 'spark://', a host without '/', ':' or white
# space, then ':' and a port number.
STANDALONE_MASTER = r"(?U)^spark://[^/:\s]+:[0-9]+\z"
REASONS = ("no_file_name", "no_output_dir", "bad_master", "bad_widths", "no_such_file")
ARGUMENTS = ("mode", "master", "input_dir", "output_dir", "file_name", "popular_bp", "common_bp", "rare_bp")
PATH = ("bucket", "input_dir", "file_name")


def _keeper() -> F.Column:
    return F.max_by("file_id", F.struct("registered_at", "file_id"))


def widths(prefix: str = "") -> list[F.Column]:
    """h, m, l: the request's band widths in basis points, nulls as 500."""
    return [
        F.coalesce(F.col(prefix + c), F.lit(DEFAULT_WIDTH_BP)).cast("long").alias(a)
        for c, a in (("popular_bp", "h"), ("common_bp", "m"), ("rare_bp", "l"))
    ]


def report_path() -> F.Column:
    """Where a request's report goes: its output folder, under the storage root for EMR jobs, and ``output-<file_name>``."""

    def part(name: str) -> F.Column:
        ends = (F.col(name) == "") | F.col(name).endswith("/")
        return F.when(ends, F.col(name)).otherwise(F.concat(name, F.lit("/")))

    root = F.when(F.col("mode") == "emr", part("master")).otherwise("")
    return F.concat(root, part("output_dir"), F.lit("output-"), "file_name")


def resolve_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """requests plus ``file_id`` of the live file each one names (or null).

    The manifest is first reduced to one keeper per name, so the join with
    the requests is many-to-one even for a file that many requests name.
    """
    live = files.where(F.col("deleted_at").isNull())
    by_dir = live.groupBy("input_dir", "file_name").agg(_keeper().alias("_dir_file"))
    by_path = live.groupBy("bucket", "input_dir", "file_name").agg(_keeper().alias("_path_file"))
    out = requests.join(by_dir, ["input_dir", "file_name"], "left")
    out = out.join(
        by_path.withColumnRenamed("bucket", "master"),
        ["master", "input_dir", "file_name"],
        "left",
    )
    file_id = F.when(F.col("mode") == "emr", F.col("_path_file")).otherwise(F.col("_dir_file"))
    return out.withColumn("file_id", file_id).drop("_dir_file", "_path_file")


def first_failed_check() -> F.Column:
    """The first rule a resolved request breaks, or null."""
    h, m, low = (F.coalesce(F.col(c).cast("long"), F.lit(DEFAULT_WIDTH_BP)) for c in ("popular_bp", "common_bp", "rare_bp"))
    bad_width = (
        (h < 0) | (h > 10000) | (m < 0) | (m > 10000) | (low < 0) | (low > 10000) | (h + m + low > 10000)
    )
    bad_master = ((F.col("mode") == "standalone") & ~F.coalesce(F.col("master").rlike(STANDALONE_MASTER), F.lit(False))) | (
        (F.col("mode") == "emr") & (F.col("master") == "")
    )
    return (
        F.when(F.col("file_name").isNull(), "no_file_name")
        .when(F.col("output_dir").isNull(), "no_output_dir")
        .when(bad_master, "bad_master")
        .when(bad_width, "bad_widths")
        .when(F.col("file_id").isNull(), "no_such_file")
    )


def validate(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Every request with file_id, valid and reason (plus its own columns)."""
    resolved = resolve_files(requests, files)
    return resolved.select("*", first_failed_check().alias("reason")).select(
        "*", F.col("reason").isNull().alias("valid")
    )


def repeated(requests: DataFrame) -> DataFrame:
    """request_id, first_request_id, copies for requests repeating others.

    Groups are formed by an aggregate (nulls group together) and joined back,
    so an argument set submitted very often does not land in one window task.
    """
    groups = requests.groupBy(*ARGUMENTS).agg(
        F.min_by("request_id", F.struct("submitted_at", "request_id")).alias("first_request_id"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") >= 2)
    joined = join_on(requests.select("request_id", *ARGUMENTS), groups, ARGUMENTS, "inner")
    return joined.select("request_id", "first_request_id", F.col("copies").cast("long").alias("copies"))


def duplicate_registrations(files: DataFrame) -> DataFrame:
    """Manifest rows whose storage path is registered more than once."""
    groups = files.groupBy(*PATH).agg(
        F.count(F.lit(1)).cast("long").alias("registrations"),
        _keeper().alias("keeper"),
    ).where(F.col("registrations") >= 2)
    joined = join_on(files.select("file_id", *PATH), groups, PATH, "inner")
    return joined.select("file_id", *PATH, "registrations", "keeper")
