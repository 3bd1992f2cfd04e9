"""Intermediate tables in the cluster's shared checkpoint folder.

A result read by several later steps (a frequency table feeding totals,
ranks, band rows and report widths) is written once as Parquet under
``spark.checkpoint.dir`` and read back, instead of being recomputed from the
raw lines by every branch of the plan. The write also cuts the lineage, so a
lost executor costs a re-read, not a re-run from the raw lines. The folder
must be shared storage on a cluster; it is read from the session and never
chosen here.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class _Written(threading.local):
    """The scratch folders that this thread wrote and still has."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_written = _Written()


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/lexiband-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and read it back."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path)
    _written.paths.append(path)
    # The schema is given, so an empty result reads back as an empty table.
    return spark.read.schema(df.schema).parquet(path)


def materialize_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize what ``build`` returns, and remove the tables that it materialized on the way."""
    before = len(_written.paths)
    result = materialize(build(), label)
    context = result.sparkSession.sparkContext
    for path in _written.paths[before:-1]:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    del _written.paths[before:-1]
    return result
