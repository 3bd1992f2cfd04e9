"""Rank cut-offs of the popular, common and rare bands.

The widths of the three bands are given in basis points of the number of
distinct items N (500 each by default, i.e. 5%). With ``w = 10000 - h - m - l``
the four cut-offs are::

    popular_max = ceil(N * h / 10000)
    common_min  = floor(N * (2h + w) / 20000)
    common_max  = ceil(N * (20000 - 2l - w) / 20000)
    rare_min    = floor(N * (10000 - l) / 10000)

They are computed exactly with integer division on longs (no floating point),
and are not clamped, so a cut-off can be 0 although ranks start at 1. For the
default widths they reduce to ``(N+19) div 20``, ``19N div 40``,
``(21N+39) div 40`` and ``19N div 20``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH_BP = 500
THRESHOLD_NAMES = ("popular_max", "common_min", "common_max", "rare_min")
BAND_NAMES = ("popular", "common", "rare")


def _width_sql(width: int | str | None) -> str:
    if width is None:
        return str(DEFAULT_WIDTH_BP)
    if isinstance(width, int):
        return str(width)
    # A column name; null means the default width.
    return f"coalesce(cast(`{width}` AS BIGINT), {DEFAULT_WIDTH_BP})"


def threshold_columns(
    n: str = "n",
    popular_bp: int | str | None = DEFAULT_WIDTH_BP,
    common_bp: int | str | None = DEFAULT_WIDTH_BP,
    rare_bp: int | str | None = DEFAULT_WIDTH_BP,
    prefix: str = "",
) -> list[Column]:
    """The four cut-offs for the count column ``n``, as long columns.

    Widths are ints or names of integer columns (null there means 500).
    Integer ``div`` keeps the arithmetic exact for any N below 10^14.
    """
    n_sql = f"cast(`{n}` AS BIGINT)"
    h, m, low = _width_sql(popular_bp), _width_sql(common_bp), _width_sql(rare_bp)
    rest = f"(10000 - {h} - {m} - {low})"
    exprs = {
        "popular_max": f"({n_sql} * {h} + 9999) div 10000",
        "common_min": f"({n_sql} * (2 * {h} + {rest})) div 20000",
        "common_max": f"({n_sql} * (20000 - 2 * {low} - {rest}) + 19999) div 20000",
        "rare_min": f"({n_sql} * (10000 - {low})) div 10000",
    }
    return [F.expr(f"cast({e} AS BIGINT)").alias(prefix + name) for name, e in exprs.items()]


def band_bounds(prefix: str = "", n: str = "n") -> dict[str, tuple[Column, Column]]:
    """(low, high) rank bounds of each band, both ends included.

    Expects the cut-off columns (optionally prefixed) and the count ``n``.
    """
    return {
        "popular": (F.lit(1).cast("long"), F.col(prefix + "popular_max")),
        "common": (F.col(prefix + "common_min"), F.col(prefix + "common_max")),
        "rare": (F.col(prefix + "rare_min"), F.col(n)),
    }


def band_size(low: Column, high: Column, n: Column) -> Column:
    """Number of ranks 1..n that lie in [low, high]."""
    size = F.least(high, n) - F.greatest(low, F.lit(1)) + 1
    return F.greatest(size, F.lit(0)).cast("long")
