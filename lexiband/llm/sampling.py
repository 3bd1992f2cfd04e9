"""Bounded samples of labelled rows, for models that are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares are cut in this many steps.
STEPS = 1 << 30


def sample_per_label(rows: DataFrame, id_col: str, label: str, per_label: int) -> DataFrame:
    """Distinct (id, label) of ``rows``, about ``per_label`` for each label, or all if it has fewer.

    Labels are counted with partial sums, and a row is chosen if a hash of its id
    lies below its label's share. So no label's rows meet in one task, and the
    same rows are chosen in every run. Rows without id or label are left out.
    """
    known = rows.select(id_col, label).where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    below = F.ceil(F.lit(per_label * STEPS) / F.count(F.lit(1)))
    # One row per label.
    shares = known.groupBy(label).agg(below.alias("_below"))
    chosen = known.join(shares, label).where(F.pmod(F.xxhash64(id_col), F.lit(STEPS)) < F.col("_below"))
    return chosen.select(id_col, label).distinct()
