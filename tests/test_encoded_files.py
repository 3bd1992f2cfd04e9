"""Files of several encodings, read in splits of a few bytes, against Python's own decoding."""

import os

import pytest

from lexiband.sources.encoded import read_encoded_files

# Made-up texts. In UTF-16, U+010A, U+0A0A and U+0A05 before U+0100 have the byte of a line feed.
LINES = ["\ufefffirst", "", "café \r stays", "\u010a\u0a0a\u0a05\u0100x", "\U0001f600 smile", " " * 90, "", "last"]
ENCODINGS = {1: ("UTF-8", "utf-8"), 2: ("Latin-1", "latin-1"), 3: ("utf-16", "utf-16-le"), 4: (None, "utf-8"), 5: ("UTF16", "utf-16-le")}


def expected(file_id, lines, codec):
    at = 2 if codec == "utf-16-le" else 0
    for pos, line in enumerate(lines, 1):
        data = line.encode(codec, "replace")
        yield file_id, pos, at, data.decode(codec)
        at += len(data) + len("\n".encode(codec))


@pytest.mark.parametrize("end", ["\n", ""])
def test_lines_keep_their_place(spark, scratch, end):
    rows = []
    for file_id, (_, codec) in ENCODINGS.items():
        lines = LINES * 3 if file_id < 5 else ["only"]
        with open(os.path.join(scratch, f"{file_id}.txt"), "wb") as file:
            file.write((b"\xff\xfe" if codec == "utf-16-le" else b"") + ("\n".join(lines) + end).encode(codec, "replace"))
        rows += expected(file_id, lines, codec)
    encodings = spark.createDataFrame([(i, e) for i, (e, _) in ENCODINGS.items()], "file_id long, encoding string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    try:
        got = read_encoded_files(spark, scratch, encodings).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_bytes_that_are_no_text(spark, scratch):
    for name, data in (("1.txt", b"a\xffb\n"), ("2.txt", b"\xff\xfea\x00\x00\xd8\n\x00b"), ("3.txt", b"")):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    encodings = spark.createDataFrame([(1, "utf-8"), (2, "utf-16"), (3, "utf-8")], "file_id long, encoding string")
    got = {(r.file_id, r.pos): r.text for r in read_encoded_files(spark, scratch, encodings).collect()}
    assert got == {(1, 1): "a\ufffdb", (2, 1): "a\ufffd", (2, 2): "\ufffd"}
