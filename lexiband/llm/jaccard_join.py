"""Documents with nearly the same word n-grams, joined by PartEnum signatures.

A document is the set of its distinct n-word shingles, as 64-bit hashes. Two
documents are linked when their sets' Jaccard similarity is at least 3/4. A link
is missed with a chance below 1e-11 only, where samples decide; none is ever made up:

1. Equal sets are merged, so copies cost nothing further.
2. The smallest hashes of a set are a random sample of it. Of the ``FIRST``
   smallest, linked sets have at least ``FIRST_SHARED`` in common, but for a
   chance below 1e-12. A set that shares fewer with all others is left out.
   The rest is judged again by its ``SECOND`` smallest, so that a passage
   that many documents quote doesn't bring them all into the join.
3. PartEnum: sets are compared within bands of similar size, where similar
   sets differ in at most k shingles. The hashes are split into more than k / 2
   groups of three parts, so in some group at most one part differs, and one
   of the three subsets of two parts is the same. Every such subset is a
   signature, and similar sets have one in common. Large sets sign for the
   first ``GROUPS`` groups only, which is enough but for a chance as small.
4. In a bucket of sets with the same signature, all are compared with one
   pivot, the set whose items occur in most others. Comparing all pairs would
   take the square of the bucket's size. This gives most links, and a first
   version of the components.
5. What is left are links between sets of a bucket that are in different
   components. Each component has a hub, and a set is described by what it has
   beside the hub. Two sets that are linked share some of that, or are so much
   smaller than the hub that shingles from it are enough. Only such pairs are
   compared as well, so a passage that the hub has, too, makes none.
6. All links together give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.components import connected_components
from lexiband.llm.text import lower_ascii, words
from lexiband.sources.scratch import materialize, materialize_alone

SHINGLE_WORDS = 5
FIRST, FIRST_SHARED = 32, 5
# Larger samples, for sets that may be linked: the chance to miss a link is below 1e-13.
SECOND, SECOND_SHARED = 128, 57
SAMPLE, SHARED = 64, 18
# Of large sets so many groups sign. Linked sets agree in each with a chance above 0.55, so the chance to miss a link is below 1e-13.
GROUPS = 40
SETS_AT_ONCE = 1000
MOST_ITEMS = 2**31 - 1


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Sorted hashes of the distinct runs of ``size`` words; all words as one run if there are fewer, none if there are none."""

    def runs(found: Column) -> Column:
        count = F.greatest(F.size(found) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), count), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(size)]))

    # The one-element array binds the words to a name, so they are split once.
    each = F.transform(F.array(words(lower_ascii(text))), lambda w: F.when(F.size(w) > 0, runs(w)).otherwise(F.array().cast("array<long>")))
    return F.sort_array(F.array_distinct(F.get(each, 0)))


def linked(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b with ``shared`` common elements have a similarity of at least 3/4."""
    return 100 * shared >= 75 * (a + b - shared)


def _needed(n: Column, whole: float, shared: int = SHARED) -> Column:
    """How many sampled hashes a linked set shares: three quarters of all where both sets are sampled ``whole``."""
    return F.when(n <= whole, F.ceil(0.75 * n)).otherwise(shared)


def _sample(size: int) -> Column:
    """The smallest of a set's items, which are a random sample, as short hashes."""
    return F.transform(F.slice("items", 1, size), lambda item: F.xxhash64(item).bitwiseAND(0x7FFFFFFF).cast("int"))


def _may_be_linked(sets: DataFrame, size: int, shared: int) -> DataFrame:
    """(doc_id, weight) of the sets (doc_id, n, sample) of which ``shared`` of ``size`` sampled shingles occur in another set's sample.

    ``weight`` counts in how many sets they occur. It is highest for the middle one of a group of similar sets.
    """
    sampled = sets.select("doc_id", "n", F.explode("sample").alias("item"))
    repeated = materialize(sampled.groupBy("item").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "repeated")
    found = sampled.join(repeated, "item").groupBy("doc_id", "n").agg(F.count(F.lit(1)).alias("shared"), F.sum("sets").alias("weight"))
    # A linked set can be a third larger, and is still sampled whole up to this size.
    return found.where(F.col("shared") >= _needed(F.col("n"), 0.75 * size, shared)).groupBy("doc_id").agg(F.max("weight").alias("weight"))


def _sets_in_reach(docs: DataFrame, repeated_ids: bool) -> DataFrame:
    """The sets (doc_id, n, items, weight) of those documents that share enough with others to be linked."""
    texts = docs.select("doc_id", shingles(F.col("text")).alias("items"))
    if repeated_ids:
        texts = texts.groupBy("doc_id").agg(F.min("items").alias("items"))
    sets = materialize(texts.select("doc_id", F.size("items").alias("n"), "items"), "sets")
    sampled = sets.select("doc_id", "n", _sample(SECOND).alias("sample"))
    return sets.join(_may_be_linked(sampled, SECOND, SECOND_SHARED), "doc_id")


def _mixed(*values: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of whole numbers, one for each place of the arrays."""
    mixed = np.uint64(0)
    for value in values:
        mixed = (mixed ^ np.asarray(value, np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = mixed ^ (mixed >> np.uint64(29))
    return mixed.view(np.int64)


def set_signatures(sizes: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets, given their sizes and all their items in turn: (set, signature)."""
    # Linked sets' sizes differ by a factor of 4/3 at most, so they fall into the same band or neighbouring ones.
    # Each set therefore signs for its own band and for the next, whose largest size bounds the differences.
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(4 / 3) + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for band in (own, own + 1):
        largest = np.ceil((4 / 3) ** (band + 1) + 1e-6)
        halves = (2 * largest / 7 // 2).astype(np.int64)
        # More groups than needed, as the same empty subset in two sets would say nothing.
        groups = halves + 2 + halves // 10
        signing = np.minimum(groups, GROUPS)
        part = items % (3 * groups)[owner]
        used = part < (3 * signing)[owner]
        first = np.cumsum(signing) - signing
        cell = 3 * first[owner[used]] + part[used]
        total = int(signing.sum())
        content, count = np.zeros(3 * total, np.int64), np.bincount(cell, minlength=3 * total).reshape(-1, 3)
        np.bitwise_xor.at(content, cell, items[used])
        content = content.reshape(-1, 3)
        of = np.repeat(np.arange(len(sizes)), signing)
        group = np.arange(total) - first[of]
        pairs = [(1, 2), (0, 2), (0, 1)]
        full = np.stack([count[:, a] + count[:, b] > 0 for a, b in pairs], 1)
        # A set with so many empty subsets that a similar one may share nothing else signs with them, too.
        whole = np.bincount(of[full.all(1)], minlength=len(sizes))
        sparse = (whole <= halves)[of]
        for left_out, (a, b) in enumerate(pairs):
            kept = full[:, left_out] | sparse
            of_kept, group_kept = of[kept], group[kept]
            found.append((of_kept, _mixed(band[of_kept], group_kept, left_out, content[kept, a], content[kept, b])))
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def signatures(sets: DataFrame) -> DataFrame:
    """(doc_id, weight, signature) of sets (doc_id, weight, items): similar sets have a signature in common."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SETS_AT_ONCE):
                part = batch.slice(at, SETS_AT_ONCE)
                items = part.column("items")
                of, signature = set_signatures(pc.list_value_length(items).to_numpy().astype(np.int64), items.flatten().to_numpy())
                ids = [part.column(c).take(pa.array(of)) for c in ("doc_id", "weight")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(signature)], ["doc_id", "weight", "signature"])

    id_type = sets.schema["doc_id"].dataType.simpleString()
    return sets.select("doc_id", "weight", "items").mapInArrow(sign, f"doc_id {id_type}, weight long, signature long")


def _with_pivots(sets: DataFrame) -> DataFrame:
    """Every set with the pivots of its buckets, (pivot, doc_id, alike); ``alike`` tells how many of the sampled items they share."""
    signed = materialize(signatures(sets), "signatures")
    first = F.max(F.struct("weight", (-F.col("doc_id")).alias("_order"), F.col("doc_id").alias("pivot")))["pivot"]
    pivots = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("size"), first.alias("pivot")).where("size > 1")
    met = signed.join(pivots, "signature").where("doc_id <> pivot")
    pairs = met.select("pivot", "doc_id").distinct()
    samples = sets.select("doc_id", "n", _sample(SAMPLE).alias("sample"))
    both = pairs.join(samples, "doc_id").join(samples.toDF("pivot", "pivot_n", "pivot_sample"), "pivot")
    shared = F.size(F.array_intersect("sample", "pivot_sample"))
    # Of small sets the samples are whole and the measure is the same.
    alike = F.when(F.greatest("n", "pivot_n") <= SAMPLE, shared * SAMPLE / F.greatest("n", "pivot_n")).otherwise(shared)
    return both.select("pivot", "doc_id", alike.alias("alike"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their sizes, a_n and b_n, and the number of items that they share."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("items").alias("_a")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("n").alias("b_n"), F.col("items").alias("_b")), "b")
    return both.withColumn("shared", F.size(F.array_intersect("_a", "_b"))).drop("_a", "_b")


def _meeting(items: DataFrame, needed: Column) -> DataFrame:
    """Pairs (a, b) of different components at the same hub that may have ``needed`` items in common.

    ``items`` has (hub, item, doc_id, n, shared, component), and ``needed`` follows
    from n and shared. Items of one component only don't count. Items that the same
    sets have, such as those of a passage, are taken together. Of m items that
    count, two sets with r in common share one of their m - r + 1 rarest, so only
    those make pairs.
    """
    owners = F.bit_xor(F.xxhash64("doc_id"))
    mixed = items.groupBy("hub", "item").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("sets"), owners.alias("owners"))
    held = items.join(mixed.where("low <> high").select("hub", "item", "sets", "owners"), ["hub", "item"])
    held = held.groupBy("hub", "doc_id", "n", "shared", "component", "sets", "owners").agg(F.count(F.lit(1)).alias("items"))
    own = Window.partitionBy("hub", "doc_id")
    rarer = own.orderBy("sets", "owners").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("*", F.sum("items").over(own).alias("more"), F.coalesce(F.sum("items").over(rarer), F.lit(0)).alias("rarer"))
    held = materialize(held.where(F.col("rarer") <= F.col("more") - needed).select("hub", "owners", "doc_id", "n", "component"), "items")
    a, b = held.toDF("hub", "owners", "a", "a_n", "a_component"), held.toDF("hub", "owners", "b", "b_n", "b_component")
    met = a.join(b, ["hub", "owners"]).where("a < b and a_component <> b_component and 4 * a_n >= 3 * b_n and 4 * b_n >= 3 * a_n")
    return met.select("a", "b").distinct()


def _beside_hubs(met: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may be linked, though neither was the pivot where they met.

    Every component has a hub, its set with the highest weight. What two sets have
    in common is in the hub or beside it, and no more can be in the hub than each
    has in common with it. So passages that many sets share don't make pairs.
    """
    weights = groups.join(sets.select("doc_id", "weight"), "doc_id")
    hubs = weights.groupBy("component").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"))
    hubs = groups.join(hubs, "component").select(F.col("doc_id").alias("pivot"), "hub")
    rows = met.join(hubs, "pivot", "left").groupBy("doc_id", F.coalesce("hub", "pivot").alias("hub")).agg(F.max(F.col("alike") >= SHARED).alias("near"))
    rows = rows.where("doc_id <> hub").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = materialize(rows, "beside-hubs")

    def beside(rows: DataFrame, items: Column, all_items: Column) -> DataFrame:
        """(hub, doc_id, n, component, extra, shared): which of a set's ``items`` the hub lacks, and how many it has."""
        mixed = rows.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("hub")
        own = sets.select("doc_id", "n", items.alias("own"))
        both = rows.join(mixed, "hub").join(own, "doc_id").join(sets.select(F.col("doc_id").alias("hub"), all_items.alias("others")), "hub")
        both = both.select("hub", "doc_id", "n", "component", F.array_except("own", "others").alias("extra"), F.size("own").alias("size"))
        return materialize(both.withColumn("shared", F.col("size") - F.size("extra")).drop("size"), "extras")

    def meeting(both: DataFrame, needed: Column) -> DataFrame:
        items = both.select("hub", F.explode("extra").alias("item"), "doc_id", "n", "shared", "component")
        return _meeting(items, F.greatest(needed - F.col("shared"), F.lit(1)))

    near = beside(rows.where("near"), F.col("items"), F.col("items"))
    pairs = meeting(near, F.ceil(0.75 * F.col("n")))
    # If all that they have in common is in the hub, one of the two is small enough for what the other has of it.
    room, least = F.floor(7 * F.col("shared") / 3 - F.col("n")).cast("int"), F.ceil(0.75 * F.col("n")).cast("int")
    small = near.where(least <= F.least(room, F.col("n"))).select(
        "hub", F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("component").alias("a_component"), F.explode(F.sequence(least, F.least(room, F.col("n")))).alias("n")
    )
    inside = small.join(near.select("hub", "n", "shared", "component", F.col("doc_id").alias("b")), ["hub", "n"])
    inside = inside.where((F.col("a_component") != F.col("component")) & linked(F.col("shared"), F.col("a_n"), F.col("n")))
    # Sets that are far from the hub have most of what they share beside it, so samples are enough.
    sampled = meeting(beside(rows, _sample(SECOND), _sample(MOST_ITEMS)), _needed(F.col("n"), 0.75 * SECOND, SECOND_SHARED))
    hub_pairs = near.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    return pairs.unionByName(inside.select("a", "b")).unionByName(hub_pairs).unionByName(sampled)


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between sets (doc_id, n, items, weight) that connect all sets with a similarity of at least 3/4."""
    met = materialize_alone(lambda: _with_pivots(sets), "met")

    def links(pairs: DataFrame) -> DataFrame:
        return _compared(pairs, sets).where(linked(F.col("shared"), F.col("a_n"), F.col("b_n"))).select("a", "b")

    near = materialize(links(met.where(F.col("alike") >= SHARED).select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))), "links")
    groups = materialize_alone(lambda: connected_components(near), "groups").toDF("doc_id", "component")
    more = _beside_hubs(met, sets, groups)
    more = materialize(more.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    return near.unionByName(links(more))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that is reached over links, the
    document's own included. Documents without words have no shingles and no
    links. Rows with a null id are not compared, and their component is null.
    Rows that repeat an id count as one document, with the smaller of their sets.
    """
    items = F.get(F.transform(F.array(shingles(F.col("text"))), lambda s: F.struct(
        F.size(s).alias("n"), F.xxhash64(s).alias("h1"), F.xxhash64(F.lit(1), s).alias("h2"), F.slice(s, 1, FIRST).alias("sample")
    )), 0)
    read = materialize(docs.select("doc_id", items.alias("set")).select("doc_id", "set.*"), "documents")
    some = read.where("n > 0 and doc_id is not null")
    distinct = some.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.any_value("n").alias("n"), F.any_value("sample").alias("sample"))
    distinct = materialize(distinct, "distinct")

    # Texts are only shuffled by id where an id has several.
    repeated_ids = not read.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty()
    candidates = materialize_alone(lambda: _may_be_linked(distinct.withColumnRenamed("first", "doc_id"), FIRST, FIRST_SHARED), "candidates")
    sets = materialize_alone(lambda: _sets_in_reach(docs.join(candidates, "doc_id", "left_semi"), repeated_ids), "sets")
    groups = materialize_alone(lambda: connected_components(similar_links(sets)), "groups").toDF("first", "component")

    named = distinct.join(groups, "first", "left").select("h1", "h2", F.coalesce("component", "first").alias("component"))
    named = materialize(named, "components")
    joined = read.join(named, ["h1", "h2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")))
    return joined.select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))
