"""Popular, common and rare bands of a ranking.

A band is an interval of ranks with both ends included: popular is
``1..popular_max``, common ``common_min..common_max`` and rare ``rare_min..N``.
Bands are independent filters, so for small N they overlap and an item can
belong to two of them; a band edge may cut through a tie in frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions.thresholds import BAND_NAMES, band_bounds, threshold_columns


def with_thresholds(
    ranked: DataFrame,
    popular_bp=500,
    common_bp=500,
    rare_bp=500,
) -> DataFrame:
    """Add the four cut-offs, computed from the ranked table's ``n`` column."""
    return ranked.select("*", *threshold_columns("n", popular_bp, common_bp, rare_bp))


def band(ranked: DataFrame, name: str, popular_bp=500, common_bp=500, rare_bp=500) -> DataFrame:
    """Rows of one band of a ranked table (columns of the ranked table kept)."""
    t = with_thresholds(ranked, popular_bp, common_bp, rare_bp)
    low, high = band_bounds()[name]
    return t.where(F.col("rank").between(low, high)).select(*ranked.columns)


def band_rows(ranked: DataFrame, by: Sequence[str] = (), thresholds_ready: bool = False, **widths) -> DataFrame:
    """One row per band membership: by, band, rank, item columns, frequency.

    ``ranked`` must hold rank and n (and the cut-offs if ``thresholds_ready``).
    Items in no band are filtered out before the membership array is built.
    """
    t = ranked if thresholds_ready else with_thresholds(ranked, **widths)
    bounds = band_bounds()
    inside = {name: F.col("rank").between(*bounds[name]) for name in BAND_NAMES}
    any_band = reduce(lambda a, b: a | b, inside.values())
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in inside.items()]))
    rest = [c for c in ranked.columns if c not in (*by, "rank", "n", "popular_max", "common_min", "common_max", "rare_min")]
    return t.where(any_band).select(*by, F.explode(names).alias("band"), "rank", *rest)
