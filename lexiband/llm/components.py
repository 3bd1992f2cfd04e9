"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.sources.scratch import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); a component is named by its smallest node.

    Every round points each node's larger neighbours at its smallest one, then
    the node and its smaller neighbours at theirs ("large star, small star").
    Long chains halve, and after a logarithmic number of rounds every component
    is a star around its smallest node. Rounds are written out, and only their
    row count and checksum come back.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = materialize(links, "links")
    before = None
    while before != (now := _state(links)):
        before = now
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        others = large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialize(others.unionByName(least.toDF("high", "low")).distinct(), "links")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").unionByName(roots.select("node", F.col("node").alias("component")))
