"""Kept lines against counts of documents in plain Python."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from topicflow.llm.line_dedup import document_lines, keep_bitmaps, without_common_lines


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def plain_kept(texts, least=10):
    """The kept lines of each of the distinct documents' texts."""
    count = Counter(k for t in texts for k in {key_of(line) for line in (t or "").split("\n")} if k)
    return [[line for line in (t or "").split("\n") if count[key_of(line)] < least] for t in texts]


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = {}
    for d, kept in zip(docs, plain_kept([d.text for d in docs]), strict=True):
        n = len((d.text or "").split("\n"))
        expected[d.doc_id] = (n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in document_lines(spark, small_dir).collect()}
    assert got == expected
    assert sum(n for _, n, _ in got.values()) > 0


def test_odd_documents(spark):
    footer = "\n \tShare THIS page \r\n"
    texts = [f"own line {k}{footer}É{k}" for k in range(12)]
    texts += [None, "", "\n\n", "share this page", "Share this page\n" * 3, "É", "é",
              "\n".join(f"row {k}" if k % 1000 else " share this PAGE" for k in range(50_000))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(0, "another text of document 0\nshare this page")]
    rows += [(None, "no id\nshare this page"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df = df.withColumns({"line": F.lit(1), "document": F.lit(2), "keep": F.lit(3), "hash": F.lit(None)}).repartition(3)
    got = without_common_lines(df, "kept").collect()
    expected = {row: kept for row, kept in zip(rows, plain_kept([t for _, t in rows]), strict=True)}
    assert len(got) == len(rows)
    assert {(r.doc_id, r.text): r.kept for r in got} == expected
    assert without_common_lines(df.limit(0), "kept").columns == [*df.columns, "kept"]
    assert without_common_lines(df.limit(0), "kept").count() == 0


def test_repeated_rows_are_one_document(spark):
    nine = [(k, "common\nrare") for k in range(9)]
    df = spark.createDataFrame(nine + [(0, "common\nrare")] * 5, "doc_id long, text string")
    assert {tuple(r.kept) for r in without_common_lines(df, "kept").collect()} == {("common", "rare")}
    assert {tuple(r.kept) for r in without_common_lines(df, "kept", 9).collect()} == {()}


def test_bitmaps_leave_out_full_words(spark):
    text = "\n".join("shared" if k in (70, 130) else f"{k}" for k in range(200))
    df = spark.createDataFrame([(0, text), (1, "shared"), (2, "alone")], "doc_id long, text string")
    got = {r.document.id: r.keep for r in keep_bitmaps(df, 2).collect()}
    assert [tuple(w) for w in got[0]] == [(1, ~(1 << 6)), (2, ~(1 << 2))]
    assert set(got) == {0, 1}
