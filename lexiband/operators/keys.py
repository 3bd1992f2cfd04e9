"""Joins on corpus keys that keep null keys (a null corpus is a corpus too)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEMI_ANTI = ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti")


def _q(side: str, name: str):
    return F.col(f"`{side}`.`{name}`")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key.

    Key values come from the left side (from the right for a right join, and
    from whichever side has them for a full join). Both sides may derive from
    the same table: they are aliased before the join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key column")
    a, b = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda x, y: x & y, [_q("_l", k).eqNullSafe(_q("_r", k)) for k in keys])
    joined = a.join(b, cond, how)
    if how in SEMI_ANTI:
        return joined
    if how in ("right", "right_outer"):
        key_cols = [_q("_r", k).alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer"):
        key_cols = [F.coalesce(_q("_l", k), _q("_r", k)).alias(k) for k in keys]
    else:
        key_cols = [_q("_l", k).alias(k) for k in keys]
    rest_l = [_q("_l", c).alias(c) for c in left.columns if c not in keys]
    rest_r = [_q("_r", c).alias(c) for c in right.columns if c not in keys and c not in left.columns]
    return joined.select(*key_cols, *rest_l, *rest_r)


def zero_if_null(*cols: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
