"""The plain-text profile report, rendered as numbered lines.

Layout of one report (``R`` is a rule of 93 dashes)::

    R
    Output for file: <name>
    R
    six word scalars (totals and the four word cut-offs)
    R
    <blank>
    tables Popular Words, Common Words, Rare Words
    R
    five letter scalars (distinct letters and the four letter cut-offs)
    R
    <blank>
    tables Popular Letters, Common Letters, Rare Letters
    R

A table is its title, a border, the header ``|Rank|Word|Frequency|`` (or
``Letter``), a border, one line per band row in rank order, a border and a
blank line. Cells are right-aligned to the widest value of their column,
header included, and never truncated. A report has 56 fixed lines plus one
per band row.

Line numbers are pure arithmetic on the summary: the size of every band
follows from its cut-offs and N, so each band row's line number is its
table's start plus its offset in the band. Only the column widths need an
aggregate over the band rows. No step gathers a report in one place before
the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiband.functions.thresholds import band_size
from lexiband.operators.keys import join_on
from lexiband.sources.scratch import materialize

RULE = "-" * 93

# Report labels, in the order they are printed.
WORD_LABELS = (
    ("Total number of words: ", "total_words"),
    ("Total number of distinct words: ", "distinct_words"),
    ("Popular words threshold: ", "word_popular_max"),
    ("Common words left threshold: ", "word_common_min"),
    ("Common words right threshold: ", "word_common_max"),
    ("Rare words threshold: ", "word_rare_min"),
)
LETTER_LABELS = (
    ("Total number of distinct letters: ", "distinct_letters"),
    ("Popular letters threshold: ", "letter_popular_max"),
    ("Common letters left threshold: ", "letter_common_min"),
    ("Common letters right threshold: ", "letter_common_max"),
    ("Rare letters threshold: ", "letter_rare_min"),
)
TABLE_TITLES = (
    ("word", "popular", "Popular Words"),
    ("word", "common", "Common Words"),
    ("word", "rare", "Rare Words"),
    ("letter", "popular", "Popular Letters"),
    ("letter", "common", "Common Letters"),
    ("letter", "rare", "Rare Letters"),
)


def _bounds(kind: str, band: str) -> tuple[Column, Column, Column]:
    n = F.col(f"distinct_{kind}s")
    if band == "popular":
        return F.lit(1).cast("long"), F.col(f"{kind}_popular_max"), n
    if band == "common":
        return F.col(f"{kind}_common_min"), F.col(f"{kind}_common_max"), n
    return F.col(f"{kind}_rare_min"), n, n


def _line(no: Column, text: Column) -> Column:
    return F.struct(no.cast("long").alias("line_no"), text.alias("line"))


def table_layout(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, kind, band, title, start, size, first_rank: six rows per report."""
    sizes = {}
    for kind, band, _ in TABLE_TITLES:
        low, high, n = _bounds(kind, band)
        sizes[(kind, band)] = band_size(low, high, n)
    words_total = sizes[("word", "popular")] + sizes[("word", "common")] + sizes[("word", "rare")]
    entries = []
    for kind, base in (("word", F.lit(12)), ("letter", F.lit(38) + words_total)):
        before = F.lit(0)
        for t, (k, band, title) in enumerate(x for x in TABLE_TITLES if x[0] == kind):
            low, _, _ = _bounds(k, band)
            entries.append(
                F.struct(
                    F.lit(k).alias("kind"),
                    F.lit(band).alias("band"),
                    F.lit(title).alias("title"),
                    (base + 6 * t + before).cast("long").alias("start"),
                    sizes[(k, band)].alias("size"),
                    F.greatest(low, F.lit(1)).cast("long").alias("first_rank"),
                )
            )
            before = before + sizes[(k, band)]
    return summary.select(*keys, F.explode(F.array(*entries)).alias("t")).select(*keys, "t.*")


def _cell(value: Column, width: Column) -> Column:
    return F.lpad(value, width, " ")


def report_lines(summary: DataFrame, bands: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """keys, line_no, line for every report.

    ``summary`` holds the keys, the ``name`` column shown after
    'Output for file: ' and the eleven profile scalars; ``bands`` the rows of
    ``all_band_rows`` (keys, kind, band, rank, item, frequency).
    """
    keys = list(keys)
    layout = table_layout(summary, keys)
    widths = bands.groupBy(*keys, "kind", "band").agg(
        F.max(F.length(F.col("rank").cast("string"))).alias("_rank_w"),
        F.max(F.length("item")).alias("_item_w"),
        F.max(F.length(F.col("frequency").cast("string"))).alias("_freq_w"),
    )
    tables = join_on(layout, widths, [*keys, "kind", "band"], "left").select(
        *keys,
        "kind",
        "band",
        "title",
        "start",
        "size",
        "first_rank",
        F.greatest(F.lit(4), F.coalesce("_rank_w", F.lit(0))).alias("rw"),
        F.greatest(
            F.when(F.col("kind") == "word", F.lit(4)).otherwise(F.lit(6)),
            F.coalesce("_item_w", F.lit(0)),
        ).alias("iw"),
        F.greatest(F.lit(9), F.coalesce("_freq_w", F.lit(0))).alias("fw"),
    )
    # Written once: both the frames and the rows need it, and it is small beside the bands.
    tables = materialize(tables, "report-tables")

    border = F.concat(
        F.lit("+"),
        F.repeat(F.lit("-"), F.col("rw")),
        F.lit("+"),
        F.repeat(F.lit("-"), F.col("iw")),
        F.lit("+"),
        F.repeat(F.lit("-"), F.col("fw")),
        F.lit("+"),
    )
    header = F.concat(
        F.lit("|"),
        _cell(F.lit("Rank"), F.col("rw")),
        F.lit("|"),
        _cell(F.when(F.col("kind") == "word", F.lit("Word")).otherwise(F.lit("Letter")), F.col("iw")),
        F.lit("|"),
        _cell(F.lit("Frequency"), F.col("fw")),
        F.lit("|"),
    )
    framed = tables.select(*keys, "title", "start", "size", border.alias("_border"), header.alias("_header"))
    start, size = F.col("start"), F.col("size")
    border, header = F.col("_border"), F.col("_header")
    # Columns of their own, so that each is computed once per table and not once per line.
    table_fixed = framed.select(
        *keys,
        F.explode(
            F.array(
                _line(start, F.col("title")),
                _line(start + 1, border),
                _line(start + 2, header),
                _line(start + 3, border),
                _line(start + 4 + size, border),
                _line(start + 5 + size, F.lit("")),
            )
        ).alias("_ln"),
    ).select(*keys, "_ln.line_no", "_ln.line")

    band_cols = [c for c in ("rank", "item", "frequency") if c in bands.columns]
    rows = join_on(
        bands.select(*keys, "kind", "band", *band_cols),
        tables.select(*keys, "kind", "band", "start", "first_rank", "rw", "iw", "fw"),
        [*keys, "kind", "band"],
        "inner",
    ).select(
        *keys,
        (F.col("start") + 4 + F.col("rank") - F.col("first_rank")).cast("long").alias("line_no"),
        F.concat(
            F.lit("|"),
            _cell(F.col("rank").cast("string"), F.col("rw")),
            F.lit("|"),
            _cell(F.col("item"), F.col("iw")),
            F.lit("|"),
            _cell(F.col("frequency").cast("string"), F.col("fw")),
            F.lit("|"),
        ).alias("line"),
    )

    rule = F.lit(RULE)
    word_rows = sum(
        (band_size(*_bounds("word", b)) for b in ("popular", "common", "rare")),
        F.lit(0),
    )
    letter_rows = sum(
        (band_size(*_bounds("letter", b)) for b in ("popular", "common", "rare")),
        F.lit(0),
    )
    # Columns of their own, too: within each line's number they would be computed again and again.
    sized = summary.select("*", word_rows.alias("_word_rows"), letter_rows.alias("_letter_rows"))
    letters_at = F.lit(30) + F.col("_word_rows")
    fixed = [
        _line(F.lit(1), rule),
        _line(F.lit(2), F.concat(F.lit("Output for file: "), F.coalesce(F.col(name).cast("string"), F.lit("")))),
        _line(F.lit(3), rule),
    ]
    fixed += [
        _line(F.lit(4 + i), F.concat(F.lit(label), F.col(col).cast("string"))) for i, (label, col) in enumerate(WORD_LABELS)
    ]
    fixed += [_line(F.lit(10), rule), _line(F.lit(11), F.lit("")), _line(letters_at, rule)]
    fixed += [
        _line(letters_at + 1 + i, F.concat(F.lit(label), F.col(col).cast("string")))
        for i, (label, col) in enumerate(LETTER_LABELS)
    ]
    fixed += [
        _line(letters_at + 6, rule),
        _line(letters_at + 7, F.lit("")),
        _line(F.lit(56) + F.col("_word_rows") + F.col("_letter_rows"), rule),
    ]
    summary_fixed = sized.select(*keys, F.explode(F.array(*fixed)).alias("_ln")).select(*keys, "_ln.line_no", "_ln.line")
    return summary_fixed.unionByName(table_fixed).unionByName(rows)
