"""Benchmark search against a plain word-by-word search."""

import re

import pytest
from pyspark.sql import functions as F

from topicflow.llm.decontamination import benchmark_overlap, contaminated, n_hit, with_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(docs, items, size=13):
    windows = {}
    for item, phrase in items:
        p = words(phrase)
        for k in range(max(1, len(p) - size + 1)) if p else ():
            windows.setdefault(tuple(p[k:k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for at in range(len(w)):
            for n in lengths:
                if tuple(w[at:at + n]) in windows and at + n <= len(w):
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(w[at:at + n])]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def rows(df):
    o = F.col("overlap")
    return {r[0]: (r[1], r[2], list(r[3]), r[4]) for r in
            df.select("doc_id", o["n_words"], n_hit(o), o["items"], contaminated(o)).collect()}


@pytest.mark.parametrize("block_chars", [10**9, 150])
def test_equals_plain_search(spark, block_chars):
    long = " ".join(f"w{k}" for k in range(30))
    items = [(1, long), (2, "Short Item here"), (3, "éclair"), (4, None), (5, "..."), (6, long),
             (7, " ".join(f"w{k}" for k in range(10, 40)))]
    docs = [(1, "intro " + long.upper() + " outro"), (2, None), (3, ""), (4, "a short, item: HERE! short item"),
            (5, " ".join(f"w{k}" for k in range(12))), (6, "ÉCLAIR éclair Éclair"), (7, "x " * 40000 + long),
            (8, " ".join(f"w{k}" for k in range(18, 40)) + " " + long), (9, "short item"), (10, "here")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("overlap", F.lit("old"))
    found = rows(with_overlaps(df, spark.createDataFrame(items, "item_id long, text string"),
                               block_chars=block_chars))
    for doc, (n, hit, ids) in brute(docs, items).items():
        assert found[doc] == (n, hit, ids, hit > 0 and 20 * hit >= n), doc


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert with_overlaps(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some words")], docs.schema)
    assert rows(with_overlaps(one, items)) == {1: (2, 0, [], False)}


def test_whole_tables(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in benchmark_overlap(spark, small_dir).collect()}
    assert found == {k: (n, hit, len(ids)) for k, (n, hit, ids) in brute(docs, items).items()}
    assert any(hit for _, hit, _ in found.values())
