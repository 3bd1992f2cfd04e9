"""Mixing, packing, sharding, neighbours, languages, page text and URL lists on small rows made up here."""

import os
import random
import zlib
from datetime import datetime, timedelta

import numpy as np
import pytest

from lexiband.llm import language_id, mixing, neighbours, packing, sharding, url_filter
from lexiband.llm.main_text import extract_main_text, main_text
from lexiband.llm.queries import packed_pieces, vocabulary

DOCS = "doc_id long, source string, text string, size string, tokens string"


def documents(spark, rows):
    """Documents with two further columns whose names also occur in results."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def expected_targets(sizes, weights, most):
    """Share out by weight, cap, and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, targets = sum(sizes.values()), set(names), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        capped = {s for s in open_sources if weight[s] * level >= most * sizes[s]}
        if not capped:
            return targets | {s: weight[s] * level for s in open_sources}
        targets |= {s: most * sizes[s] for s in capped}
        left -= sum(targets[s] for s in capped)
        open_sources -= capped
    return targets


def test_mixing(spark):
    rng = random.Random(1)
    sources = ["a", "B", "é", None, "z", "tiny"]
    rows = [(i, rng.choices(sources, [40, 20, 20, 10, 9, 1])[0], "w " * rng.randint(0, 60)) for i in range(3000)] + [(3001, "none", None)]
    docs = documents(spark, rows)
    got = mixing.mixing_plan(docs, (5, 2, 1), 3.0).collect()
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes, (5, 2, 1), 3.0)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 0.02 * targets[source] + 60
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixing_plan(docs.repartition(7), (5, 2, 1), 3.0).collect()))
    mixed = mixing.mix_documents(docs, (5, 2, 1), 3.0)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mixing_plan(documents(spark, []), (5, 2, 1)).count() == 0


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.TokenBytes(vocabulary())
    rng = random.Random(2)
    pieces = ["word", "The", "'s", "12", "é", " ", " ", "  ", "\n", "\t", " ", "\u0085", "\x1c", "...", "a", "漢字", "🙂", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice([" ", ""]) + rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encoder.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing(spark):
    rng = random.Random(4)
    texts = {i: "some words " * rng.choice([0, 1, 5, 100, 300, 2000]) for i in range(200)} | {900: None}
    got = packed_pieces(documents(spark, [(i, None, t) for i, t in texts.items()])).collect()
    encoder = packing.TokenBytes(vocabulary())
    covered, sequences = {}, {}
    for r in got:
        ids = encoder.of(texts[r.doc_id] or "") + bytes(4)
        assert zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 and r.doc_tokens == len(ids) // 4
        covered.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered.keys() == texts.keys()
    for spans in [*covered.values(), *sequences.values()]:
        ends = [0] + [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == ends[:-1]
    used = sum(r.length for r in got)
    assert all(sum(n for _, n in s) <= 1024 for s in sequences.values()) and len(sequences) <= used / 1024 * 1.1 + 4
    assert packed_pieces(documents(spark, [])).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(6)
    place, rooms = packing.best_fit(50), []
    for length in sorted((rng.randint(1, 50) for _ in range(400)), reverse=True):
        sequence, offset = place(length)
        fitting = [r for r in rooms if r >= length]
        if sequence == len(rooms):
            assert not fitting and offset == 0
            rooms.append(50)
        assert 50 - offset == rooms[sequence] == min(fitting, default=50)
        rooms[sequence] -= length


def test_sharding(spark):
    rng = random.Random(7)
    rows = [(i, None, "é" * rng.randint(0, 50)) for i in range(2000)] + [(5000, None, "x" * 3000), (5001, None, None)]
    got = sharding.assign_shards(documents(spark, rows), 1000).collect()
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
        assert r.depth == len(r.shard)
    assert len(got) == len(rows)
    for name, members in shards.items():
        size = sum(r.n_bytes for r in members)
        assert members[0].shard_bytes == size and (size <= 1000 or len(members) == 1)
        assert not any(other != name and other.startswith(name) for other in shards)
    # A bucket splits only when it is too large, so its two halves never fit together.
    for name in shards:
        if name:
            assert sum(r.n_bytes for r in got if r.shard.startswith(name[:-1])) > 1000
    assert sharding.assign_shards(documents(spark, []), 1000).count() == 0


def test_shards_are_written_whole(spark, scratch):
    docs = documents(spark, [(i, None, "x" * 100) for i in range(50)])
    sharding.write_shards(docs, f"{scratch}/shards", 1000)
    assert sorted(r.doc_id for r in spark.read.parquet(f"{scratch}/shards").collect()) == list(range(50))


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(400, 12)).round(1).astype(np.float32).tolist())}
    vectors |= {500: vectors[3], 501: vectors[3], 502: [1e-30] * 12, 503: [1e6] + [0.0] * 11}
    odd = {600: None, 601: [0.0] * 12, 602: [float("nan")] * 12, 603: [None] + [1.0] * 11, 604: [float("inf")] * 12, 605: [1.0, 2.0], 606: []}
    table = spark.createDataFrame([(i, v, 0.0) for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, score double")
    got = {}
    for r in neighbours.nearest_neighbours(table.repartition(5), table.where("vec_id % 50 = 0 or vec_id > 499"), 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [i for i in vectors if i % 50 == 0 or i > 499]:
        exact = [(float(np.sqrt(((np.float64(v) - np.float64(vectors[q])) ** 2).sum())), i) for i, v in vectors.items() if i != q]
        assert [(i, s) for _, i, s in sorted(got.pop(q))] == [(i, pytest.approx(s)) for s, i in sorted(exact)[:10]]
    assert not got


def test_language_network(spark):
    rng = random.Random(9)
    letters = {"xx": "abcdef", "yy": "defghi", "zz": "ghijkl"}

    def prose(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(n))

    rows = [(i, lang, prose(lang, rng.choice([5, 40, 400]))) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "abc"), (901, "xx", None), (902, "xx", "12 !")], "doc_id long, lang string, text string")
    held_out = docs["doc_id"] % 3 == docs["doc_id"] % 2
    net = language_id.fit(docs.where(~held_out))
    got = {r.doc_id: r for r in language_id.predict(docs, net, held_out).collect()}
    unseen = [(i, lang) for i, lang, _ in rows if got[i].held_out]
    assert len(unseen) > 50 and sum(got[i].lang_pred == lang for i, lang in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[901].lang_pred == got[902].lang_pred == "und" and got[900].lang_pred in letters
    assert language_id.fit(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_sample_has_the_smallest_hashes_of_each_language(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "if(id % 3 = 0, 'xx', if(id < 90, 'yy', 'zz')) lang", "concat('text ', id) text")
    got = sorted(tuple(r) for r in language_id.labelled_slices(docs, 50).distinct().collect())
    ranked = docs.selectExpr("lang", "text", "row_number() over (partition by lang order by xxhash64(doc_id)) n").where("n <= 50")
    assert got == sorted((r.lang, r.text) for r in ranked.collect())


def test_windows_cover_the_whole_text():
    for n in (0, 1, 3, 127, 128, 129, 1000):
        text = bytes(i % 251 + 1 for i in range(n))
        windows = language_id.cut_windows(text)
        step = language_id.WINDOW - 3
        assert all(text[i : i + 4] in {bytes(w[i - k * step :][:4]) for k, w in enumerate(windows) if 0 <= i - k * step} for i in range(max(0, n - 3)))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><a href=/a>Home</a><a href=/b>News</a></nav><div class="cookie-notice">We use cookies on this site for many good reasons.</div>
%s<div class="sidebar"><a href=/x>More</a></div><div id="comments"><p>A reader's long comment about the text, longer than it.</p></div>
<form><input name=q></form><script>var a = "</p><p>no";</script><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<div><div>%s</div></div>", "<main><header>%s</main>"])
def test_main_text(wrap):
    article = "<h1>A &amp; B</h1><p>First  <b>para</b>graph\nwith <a href=/l>a link</a> in it.<p>Second one,<br>after a break.</p><ul><li>x<li>y</ul>"
    assert main_text(PAGE % (wrap % article)) == "A & B First paragraph with a link in it. Second one, after a break. x y"


@pytest.mark.parametrize("wrap", [
    '<div class="content has-sidebar">%s</div>', '<div class="no-sidebar"><article>%s</article></div>',
    '<div id="page" class="with-comments"><main class="has-comments">%s</main></div>',
])
def test_wrappers_named_after_what_is_beside_the_article(wrap):
    article = '<h1>Title</h1><p>The first paragraph says what happened on the day.</p><p class="share-price">The price rose to 12.</p><p>The last one ends it all.</p>'
    beside = '<div class="sidebar"><a href=/x>More</a></div><p class="share">Tell your friends</p>'
    text = "Title The first paragraph says what happened on the day. The price rose to 12. The last one ends it all."
    assert main_text(f"<body>{wrap % (article + beside)}</body>") == text
    assert main_text(PAGE % (wrap % article)) == text


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=x><body>%s</html>", "<head><title>T</title>%s", "<body><form action=/x>%s<input name=a><button>Go</button></form></body>",
    "<body><![foo[ x ]]><![if IE]><p hidden>old</p><![endif]>%s</body>", "<body><form><input><label>Search it</label></form>%s</body>",
])
def test_unusual_pages_keep_their_article(page):
    article = "<h1>Title</h1><p>The first paragraph says what happened on the day.</p><p>The second one says what came of it.</p>"
    assert main_text(page % article) == "Title The first paragraph says what happened on the day. The second one says what came of it."


def test_short_last_paragraph_in_a_block_of_its_own():
    long = "<p>" + "A long paragraph says what happened on the day and what came of it. " * 4 + "</p>"
    page = f"<body><div><div>{long * 3}</div><div><p>It ends.</p></div><div><a href=/>Home</a> <a href=/x>More</a></div></div></body>"
    text = main_text(page)
    assert text.endswith("of it. It ends.")


def test_malformed_markup_never_fails():
    rng = random.Random(12)
    parts = ["<", ">", "<!", "<![", "]]>", "--", "<!--", "</", "<p", "<div class=", '"', "'", "&#x", "&amp", ";", "text", " ", "<?", "\x00", "<head>", "<title>", "<script>", "</a>", "<table>"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=rng.randint(1, 14))))


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, "", 5), (3, "u", "<nav>x</nav>", 5), (4, "u", "a <b", 5)], "page_id long, url string, html string, n_chars int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got[1] == got[2] == got[3] == ("", 0) and got[4][0].startswith("a")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_filter(spark):
    day = [datetime(2026, 1, 1) + timedelta(days=i) for i in range(20)]
    entries = [("Bad.com", "add", day[2]), ("bad.com", "remove", day[5]), ("bad.com", "add", day[9]), ("ok.org/ads/", "add", day[1]),
               ("sub.bad.com", "add", day[3]), ("gone.net", "add", day[4]), ("gone.net", "remove", day[4]), (None, "add", day[1]), ("x.com", "add", None)]
    listed = spark.createDataFrame(entries, "entry string, action string, dated_at timestamp_ntz")
    cases = [("http://bad.com/", 1, None), ("http://bad.com/", 2, "bad.com"), ("https://a.BAD.com:80/x?y", 4, "bad.com"), ("http://bad.com", 5, None),
             ("http://bad.com#f", 12, "bad.com"), ("http://sub.bad.com/p", 10, "sub.bad.com"), ("http://sub.bad.com/p", 6, "sub.bad.com"),
             ("http://notbad.com/", 4, None), ("http://ok.org/ads/1", 4, "ok.org/ads"), ("http://ok.org/adsense", 4, None), ("http://OK.org/Ads/1", 4, None), ("http://gone.net/", 8, None),
             ("nonsense", 4, None), (None, 4, None), ("http://bad.com/", None, None), ("http://x.com/", 9, None)]
    rows = [(i, u, None if d is None else day[d], "e") for i, (u, d, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[1:2], "page_id long, url string, fetched_at timestamp_ntz, entry string")
    got = url_filter.filter_captures(captures, listed).collect()
    assert sorted((r.page_id, r.blocked, r.entry or "") for r in got) == sorted(
        [(i, e is not None, e or "") for i, (_, _, e) in enumerate(cases)] + [(1, True, "bad.com")]
    )
    assert url_filter.filter_captures(captures, listed.limit(0)).where("blocked").count() == 0
    assert url_filter.filter_captures(captures.limit(0), listed).count() == 0
