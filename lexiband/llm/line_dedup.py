"""Repeated lines across documents, exact or with a few words changed.

Lines are compared as sequences of words in lower case. A line goes
if an earlier one that stays (by document id, then line number) is equal or, for
lines of at least ``NEAR_WORDS`` words, within an edit distance of one word in
``WORDS_PER_EDIT`` of the longer line, and of one word in any case. An edit is a
word replaced, inserted or left out. So what is lost of a line is never more than
these edits, even where many lines each differ a little from the one before.

Where one edit is allowed, near lines are found by their deletion neighbourhood.
Leaving out each word in turn gives all variants within the edit bound; two lines
are within it exactly if they have the variant of the same place in common, or if
a variant of one is the other. Variants are hashed keys, and lines with equal keys
meet in groupings that keep only the earliest, so a popular variant never makes
pairs. What is found is then verified word by word. Only lines that share their
first or second half with another line can be near one, so others get no variants.

Longer lines have long runs of words in common between their edits. Of every
``SPAN`` neighbouring runs of ``GRAM`` words the one with the smallest hash is an
anchor, so near lines share anchors, wherever the edits are. How many they share
at least follows from their length, and so it is enough that lines meet on their
rarest anchors. The word distance of those that meet is then computed, first
from the first line with an anchor, which most near lines are near to. A passage
that many lines quote gives all of them the same anchors, so lines that aren't
near the first one only meet others on their rarest runs of words: an edit changes
``GRAM`` runs at most, so near lines have one of these in common.

Which lines stay is decided in rounds: a line near one that has no earlier near
line itself goes, and the others look again among the lines that are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.text import SPACE
from lexiband.sources.scratch import materialize, materialize_alone

NEAR_WORDS = 6
WORDS_PER_EDIT = 20
# From this length on more than one edit is allowed; the other line can be two words shorter.
LONG = 2 * WORDS_PER_EDIT
# Lines of LONG words with two edits have a run of GRAM + SPAN - 1 = 13 words in common, longer ones a longer run.
GRAM, SPAN = 4, 10


def _document_key(docs: DataFrame) -> Column:
    """Names a document by id and text, so that rows with the same id and different texts stay apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _document_key(docs).alias("doc"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _plain(line: Column) -> Column:
    """The line's words in lower case with single spaces between them."""
    uneven = line.contains("  ")
    for space in "\t\x0b\x0c\r":
        uneven = uneven | line.contains(space)
    return F.lower(F.trim(F.when(uneven, F.regexp_replace(line, SPACE, " ")).otherwise(line)))


def _word_count(plain: Column) -> Column:
    return F.when(plain == "", 0).otherwise(F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)


def _halves(plain: Column, count: Column) -> Column:
    """Hashes of a line's first and last words, about half of them, so that near lines have one in common."""

    def half(words: Column) -> list[Column]:
        first, last = F.call_function("substring_index", plain, F.lit(" "), words), F.call_function("substring_index", plain, F.lit(" "), -words)
        return [F.xxhash64(F.lit("first"), words, first), F.xxhash64(F.lit("last"), words, last)]

    shorter, longer = F.floor((count - 1) / 2).cast("int"), F.floor(count / 2).cast("int")
    even = F.when(count % 2 == 0, F.array(*half(shorter), *half(longer))).otherwise(F.array(*half(longer)))
    return F.when((count >= NEAR_WORDS) & (count < LONG), even).otherwise(F.array().cast("array<long>"))


def _anchors(plain: Column, count: Column) -> Column:
    """(hashes, needed): a long line's anchors, and how many of them a near line has at least; null for short lines."""

    def smallest(grams: Column) -> Column:
        spans = F.sequence(F.lit(0), F.size(grams) - SPAN)
        hashes = F.array_distinct(F.transform(spans, lambda i: F.least(*[F.get(grams, i + k) for k in range(SPAN)])))
        # Edits leave 19 words in 20, in one run more than there are edits. A run of n words has (n - GRAM - SPAN + 2) / SPAN anchors or more.
        left = count * (1 - (GRAM + SPAN - 1) / WORDS_PER_EDIT) - (GRAM + SPAN - 2)
        # Repeated passages have the same anchors, so that lines with such passages may share only one.
        needed = F.when(F.size(F.array_distinct(grams)) < F.size(grams), 1).otherwise(F.greatest(F.ceil(left / SPAN), F.lit(1)))
        return F.struct(hashes.alias("hashes"), needed.cast("int").alias("needed"))

    def grams(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - GRAM), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]))

    # The one-element arrays bind words and grams to names, so they are computed once.
    found = F.transform(F.transform(F.array(F.split(plain, " ")), grams), smallest)
    return F.when(count >= LONG - 2, F.get(found, 0))


def _word_codes(plain: Column, seed: int) -> Column:
    """The line with one character for each word, a hash of 20 bits, so that a distance in characters is one in words."""
    code = F.transform(F.split(plain, " "), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), w), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word replaced, inserted or left out."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest_a, rest_b = F.slice(a, same + 1, F.size(a)), F.slice(b, same + 1, F.size(b))
    from_a, from_b = F.slice(a, F.greatest(same, F.lit(1)), F.size(a)), F.slice(b, F.greatest(same, F.lit(1)), F.size(b))
    return (same == 0) | (rest_a == rest_b) | (rest_a == from_b) | (from_a == rest_b)


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, place, at): every line (at, words) without its word at ``place``, and whole at place 0.

    A sequence's hash is the exclusive or of its words' hashes with their
    positions, so the hashes of all variants come from running totals.
    """
    placed = lines.select("at", F.posexplode("words").alias("i", "word"))
    placed = placed.select("at", "i", F.xxhash64("word", "i").alias("own"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    line = Window.partitionBy("at")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select(
        "at",
        "i",
        "own",
        F.bit_xor("own").over(so_far).alias("before"),
        F.bit_xor("moved").over(so_far).alias("moved"),
        F.bit_xor("own").over(line).alias("whole"),
        F.bit_xor("moved").over(line).alias("all_moved"),
    )
    without = F.col("before").bitwiseXOR(F.col("own")).bitwiseXOR(F.col("moved")).bitwiseXOR(F.col("all_moved"))
    cut = F.struct(without.alias("variant"), (F.col("i") + 1).alias("place"))
    uncut = F.struct(F.col("whole").alias("variant"), F.lit(0).alias("place"))
    both = F.when(F.col("i") == 0, F.array(cut, uncut)).otherwise(F.array(cut))
    return summed.select("at", F.explode(both).alias("key")).select("key.variant", "key.place", "at")


def _read_again(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(at, plain): the lines at the distinct ``places`` (at)."""
    wanted = places.groupBy("at.doc").agg(F.collect_list("at").alias("wanted"))
    texts = docs.select(_document_key(docs).alias("doc"), "text").join(wanted, "doc")
    texts = texts.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
    # Equal rows are one document.
    return texts.select("at", _plain(F.get("lines", F.col("at.line_no"))).alias("plain")).dropDuplicates(["at"])


def _in_play(rows: DataFrame, key: str, dropped: DataFrame | None, open_lines: DataFrame | None) -> DataFrame:
    """Those of ``rows`` (key, at, ...) that the ``open_lines`` (at) can still meet; all of them in the first round."""
    if open_lines is None:
        return rows
    keys = rows.join(open_lines, "at", "left_semi").select(key).distinct()
    return rows.join(keys, key, "left_semi").join(dropped, "at", "left_anti")


def _one_word_apart(docs: DataFrame, distinct: DataFrame) -> Callable[..., DataFrame]:
    """A search for (at, origin): lines of fewer than LONG words with an earlier line within one word, and where the earliest such line is."""
    halves = distinct.select("line", "at", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line.a").alias("a"), F.max("line.a").alias("b")).where("a <> b").select("half")
    some = halves.join(materialize(shared, "halves"), "half").select("at").distinct()
    near = materialize(_read_again(docs, some).select("at", F.split("plain", " ").alias("words")), "lines")
    variants = materialize(_variants(near), "variants")

    def search(dropped: DataFrame | None = None, open_lines: DataFrame | None = None) -> DataFrame:
        rows = _in_play(variants, "variant", dropped, open_lines)
        # One row per variant and place, so a variant has no more rows than a line has words.
        earliest = rows.groupBy("variant", "place").agg(F.min("at").alias("origin"), F.max("at").alias("last"))
        same = Window.partitionBy("variant")
        whole = F.min(F.when(F.col("place") == 0, F.col("origin"))).over(same)
        origin = F.when(F.col("place") == 0, F.min("origin").over(same)).otherwise(F.least("origin", whole))
        origins = earliest.select("variant", "place", origin.alias("origin"), "last").where("origin < last").drop("last")
        found = rows.join(materialize(origins, "origins"), ["variant", "place"]).where("origin < at").groupBy("at").agg(F.min("origin").alias("origin"))
        first = near.select(F.col("at").alias("origin"), F.col("words").alias("origin_words"))
        verified = found.join(near, "at").join(first, "origin").where(_within_one_word(F.col("words"), F.col("origin_words")))
        return verified.select("at", "origin")

    return search


def _on_rare_runs(lines: DataFrame) -> DataFrame:
    """(run, at, count): lines (at, count, code0) with the rarest of their runs of ``GRAM`` words, of which near lines share one."""
    words = F.split("code0", "")
    runs = F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - GRAM), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(GRAM)])))
    held = materialize(lines.select("at", "count", F.explode(F.array_distinct(F.get(runs, 0))).alias("run")), "runs")
    uses = held.groupBy("run").agg(F.count(F.lit(1)).alias("uses"))
    rarity = F.row_number().over(Window.partitionBy("at").orderBy("uses", "run"))
    # The longer of two near lines has at most 20 words for 19 of the other, which bounds the edits between them.
    most = GRAM * F.floor(F.col("count") / (WORDS_PER_EDIT - 1)) + 1
    return held.join(uses, "run").withColumn("rarity", rarity).where((F.col("rarity") <= most) & (F.col("uses") > 1)).select("run", "at", "count")


def _on_rare_anchors(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(anchor, at, count): distinct long lines with the rarest anchors that they share with others, as many as near lines need to meet."""
    long = lines.where("anchors is not null").select(F.col("line.a").alias("a"), "anchors.needed", F.explode("anchors.hashes").alias("anchor"))
    uses = long.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), F.min("a").alias("low"), F.max("a").alias("high"))
    shared = materialize(uses.where("low <> high").select("anchor", "uses"), "anchors")
    met = long.join(shared, "anchor").distinct()
    own = Window.partitionBy("a")
    met = met.select("*", F.count(F.lit(1)).over(own).alias("all"), F.row_number().over(own.orderBy("uses", "anchor")).alias("rarity"))
    met = met.where(F.col("rarity") <= F.col("all") - F.col("needed") + 1).select("anchor", "a")
    return met.join(distinct.select(F.col("line.a").alias("a"), "at", "count"), "a").select("anchor", "at", "count")


def _some_words_apart(docs: DataFrame, lines: DataFrame, distinct: DataFrame) -> Callable[..., DataFrame]:
    """A search for (at, origin): long lines with an earlier line within the edit bound, and where one such line is."""
    members = materialize(_on_rare_anchors(lines, distinct), "members")
    plain = _read_again(docs, members.select("at").distinct())
    # Two hashes of a word, so that different words are never taken as equal but for a chance below 1e-12.
    codes = materialize(plain.select("at", *[_word_codes(F.col("plain"), i).alias(f"code{i}") for i in (0, 1)]), "codes")

    def edits(a: str, b: str) -> Column:
        return F.greatest(F.floor(F.greatest(a, b) / WORDS_PER_EDIT), F.lit(1)).cast("int")

    def near(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(F.abs(F.col("count") - F.col("other")) <= edits("count", "other")).select("at", "origin", edits("count", "other").alias("edits")).distinct()
        both = pairs.join(codes, "at").join(codes.toDF("origin", "origin0", "origin1"), "origin")
        close = [F.call_function("levenshtein", F.col(f"code{i}"), F.col(f"origin{i}"), F.col("edits")) >= 0 for i in (0, 1)]
        return both.where(close[0] & close[1]).groupBy("at").agg(F.min("origin").alias("origin"))

    def search(dropped: DataFrame | None = None, open_lines: DataFrame | None = None) -> DataFrame:
        rows = _in_play(members, "anchor", dropped, open_lines)
        firsts = rows.groupBy("anchor").agg(F.min(F.struct("at", "count")).alias("first"))
        later = rows.join(firsts, "anchor").where("first.at < at")
        if open_lines is not None:
            later = later.join(open_lines, "at", "left_semi")
        later = materialize(later, "later")
        found = materialize(near(later.select("at", "count", F.col("first.at").alias("origin"), F.col("first.count").alias("other"))), "found")
        # Lines that aren't near the first one may be near one in between.
        left = materialize(later.join(found, "at", "left_anti").select("anchor", "at"), "left")
        together = rows.join(left.select("anchor").distinct(), "anchor", "left_semi").select("at", "count").distinct()
        runs = materialize(_on_rare_runs(together.join(codes, "at")), "rare-runs")
        asking = runs.join(left.select("at").distinct(), "at", "left_semi")
        return found.unionByName(near(asking.join(runs.toDF("run", "origin", "other"), "run").where("origin < at")))

    return search


def _near_lines(docs: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(at, origin): distinct lines that go because of a near one, and where that one, which stays, stands."""
    searches = (_one_word_apart(docs, distinct), _some_words_apart(docs, lines, distinct))
    decided = open_lines = None
    while True:
        dropped = None if decided is None else decided.select("at")
        rows = searches[0](dropped, open_lines).unionByName(searches[1](dropped, open_lines))
        if open_lines is not None:
            rows = rows.join(open_lines, "at", "left_semi")
        found = materialize(rows.groupBy("at").agg(F.min("origin").alias("origin")), "near")
        going = found.select(F.col("at").alias("origin"))
        # A line that hasn't been found itself stays, and so decides those near it.
        now = found.join(going, "origin", "left_anti").select("at", "origin")
        decided = materialize(now if decided is None else decided.unionByName(now), "decided")
        open_lines = materialize(found.join(going, "origin", "left_semi").select("at"), "open")
        if open_lines.isEmpty():
            return decided


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, line_no, origin): every line that repeats an earlier one; line numbers start at 0.

    ``origin`` (doc_id, doc, line_no) is where an equal or near line stands that stays. Every line that isn't blank is compared, lines of one word too: a
    paragraph without spaces, an address or encoded data is one. Equal rows of
    ``docs`` are one document.
    """
    lines = _lines(docs).select(F.struct("doc_id", "doc", "line_no").alias("at"), _plain(F.col("line")).alias("plain"))
    lines = lines.select("at", "plain", _word_count(F.col("plain")).alias("count")).where("count > 0")
    line = F.struct(F.xxhash64("plain").alias("a"), F.xxhash64(F.lit(1), "plain").alias("b"))
    keys = [_halves(F.col("plain"), F.col("count")).alias("halves"), _anchors(F.col("plain"), F.col("count")).alias("anchors")]
    lines = materialize(lines.select("at", line.alias("line"), "count", *keys), "lines")
    first = [F.min("at").alias("at"), F.max("at").alias("last"), F.any_value("count").alias("count"), F.any_value("halves").alias("halves")]
    distinct = materialize(lines.groupBy("line").agg(*first), "distinct")

    near = materialize_alone(lambda: _near_lines(docs, lines, distinct), "near")
    decided = distinct.join(near, "at", "left").where("origin is not null or at <> last")
    decided = materialize(decided.select("line", F.coalesce("origin", "at").alias("origin")), "decided")
    return lines.join(decided, "line").where("at <> origin").select("at.*", "origin")


def _by_document(docs: DataFrame) -> DataFrame:
    """(doc, dropped, copied_from): the repeated lines of every document that has any."""
    return repeated_lines(docs).groupBy("doc").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped"), F.sort_array(F.collect_set("origin.doc_id")).alias("copied_from")
    )


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, dropped_lines (numbers from 0), copied_from (ids of the documents that had them first)."""
    sizes = docs.select("doc_id", _document_key(docs).alias("doc"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    joined = sizes.join(_by_document(docs), "doc", "left")
    return joined.select(
        "doc_id",
        F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"),
        F.coalesce("copied_from", F.array().cast(f"array<{docs.schema['doc_id'].dataType.simpleString()}>")).alias("copied_from"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with the columns of ``docs``.

    A document of which no word is left goes; one without repeated lines
    stays exactly as it is. A column ``n_chars`` is brought up to date.
    """
    changes = _by_document(docs).select(F.col("doc").alias("_doc"), F.col("dropped").alias("_dropped"))
    joined = docs.join(changes, _document_key(docs) == F.col("_doc"), "left")
    lines = F.split(docs["text"], "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(kept)
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    cleaned = joined.select(*columns, F.col("_dropped").isNotNull().alias("_changed"))
    cleaned = cleaned.where(~F.col("_changed") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        chars = F.when(F.col("_changed"), F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return cleaned.drop("_changed")
