"""Mixing sources to target weights by repeating or thinning their documents.

Sizes are summed per source, each source's target follows from its weight,
and target / size is the rate at which its documents are repeated: every
document is taken floor(rate) times, plus once more with a probability equal
to the fraction. That last draw is a Bernoulli trial on a hash of the id, so
reruns agree and no row needs to know of any other.

Independent draws can miss a small source's target by chance. The sums are
therefore taken for several hash seeds in the same pass, and each source uses
the seed that comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.text import WORD
from lexiband.sources.scratch import materialize

SEEDS = 16


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` (one row per source) plus ``weight``: the given weights in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("*", F.element_at(F.lit([float(w) for w in weights]), place % len(weights) + 1).alias("weight"))


def with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one row per source.

    Targets are proportional to the weights and sum to the total size. None
    exceeds ``max_repeats`` times its source's size; what is cut off is shared
    among the others by weight, until none is above. With sources in order of
    size per weight, the capped ones come first, so two running sums replace
    the repeated sharing out.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("_fill", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    cap, weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("weight")
    summed = sources.select("*", cap.alias("_cap"), (cap / weight).alias("_fill")).select(
        "*",
        F.sum("source_size").over(everything).alias("_total"),
        F.sum("weight").over(everything).alias("_weights"),
        F.coalesce(F.sum("_cap").over(before), F.lit(0.0)).alias("_cap_before"),
        F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("_weight_before"),
    )
    level = (F.col("_total") - F.col("_cap_before")) / (F.col("_weights") - F.col("_weight_before"))
    capped = summed.select("*", (F.col("_fill") <= level).alias("_capped"))
    left = F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("_capped"), 0.0).otherwise(weight)).over(everything)
    return capped.select(
        *sources.columns, F.when(F.col("_capped"), F.col("_cap")).otherwise(weight * F.try_divide(left, shared)).alias("target")
    )


def _draw(id_col: Column, seed: Column) -> Column:
    """A number in [0, 1) from the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(id_col, seed), 11) / F.lit(float(1 << 53))


def mixing_rates(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """(sizes, rates): (doc_id, source, size) per document, and per source its size, target, repeats, fraction and seed."""
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = with_targets(cycled_weights(per_source, weights), max_repeats).select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        F.floor(rate).cast("int").alias("repeats"),
        (rate - F.floor(rate)).alias("fraction"),
    )
    targets = materialize(targets, "targets")

    drawn = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source").agg(
        *[F.sum(F.when(_draw(F.col("doc_id"), F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(SEEDS)]
    )
    off = [F.abs(F.col(f"_{k}") - F.col("fraction") * F.col("source_size")) for k in range(SEEDS)]
    seed = F.array_min(F.array(*[F.struct(off[k].alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]))["seed"]
    chosen = drawn.withColumnRenamed("of_source", "_of").join(targets, F.col("_of").eqNullSafe(F.col("of_source")))
    return sizes, materialize(chosen.select(*targets.columns, seed.alias("seed")), "rates")


def _copies() -> Column:
    return F.col("repeats") + (_draw(F.col("doc_id"), F.col("seed")) < F.col("fraction")).cast("int")


def mixing_plan(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` is the number of words (0 for null text), ``copies`` how often the
    mix takes the document and ``taken`` the words that this adds up to. Null
    is a source like any other. Rows with the same id draw alike.
    """
    sizes, rates = mixing_rates(docs, weights, max_repeats)
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies"), (F.col("size") * _copies()).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Only the table of rates, one row per source, meets the texts; they aren't
    shuffled unless that table is too large to broadcast.
    """
    _, rates = mixing_rates(docs, weights, max_repeats)
    rates = rates.select(F.col("of_source").alias("_of"), F.struct("repeats", "fraction", "seed").alias("_rate"))
    extra = (_draw(docs["doc_id"], F.col("_rate.seed")) < F.col("_rate.fraction")).cast("int")
    joined = docs.join(rates, docs["source"].eqNullSafe(F.col("_of")))
    copies = F.array_repeat(F.lit(True), F.col("_rate.repeats") + extra)
    return joined.select(*[docs[c] for c in docs.columns], F.explode(copies).alias("_copy")).drop("_copy")
