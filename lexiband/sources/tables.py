"""The profiler's input tables, read as Parquet.

``text_lines`` holds one row per line read from a text file, ``corpus_files``
the file manifest, ``profile_requests`` submitted profiling jobs and
``run_log`` their attempt events. Readers only select and type the columns;
filters and projections applied later reach the Parquet scan through
Catalyst's pushdown and pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "text_lines": "line_id BIGINT, file_id BIGINT, line_no BIGINT, text STRING, read_at TIMESTAMP_NTZ",
    "corpus_files": (
        "file_id BIGINT, bucket STRING, input_dir STRING, file_name STRING, collection STRING, "
        "lang STRING, encoding STRING, registered_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ"
    ),
    "profile_requests": (
        "request_id BIGINT, submitted_at TIMESTAMP_NTZ, mode STRING, master STRING, input_dir STRING, "
        "output_dir STRING, file_name STRING, popular_bp INT, common_bp INT, rare_bp INT"
    ),
    "run_log": (
        "log_id BIGINT, request_id BIGINT, attempt INT, status STRING, event_at TIMESTAMP_NTZ, "
        "message STRING"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    df = spark.read.parquet(table_path(base, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*cols)
