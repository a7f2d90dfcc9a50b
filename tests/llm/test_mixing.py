"""Mixtures: weights, whole sources, budgets and odd rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from topicflow.llm.mixing import document_mixture, mixed


@pytest.fixture(scope="module")
def corpus(spark):
    sizes = {"big": 4000, "small": 1000, "tiny": 250, None: 500}
    rows = [(k, s, "one two three") for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({c: F.lit("theirs") for c in ("block", "pass", "key")})


def counts(df):
    return Counter({r.source: r["count"] for r in df.groupBy("source").count().collect()})


def test_repetition_limit_keeps_every_document(corpus):
    out = mixed(corpus, repeats=4.0)
    n = counts(out)
    assert n["big"] == 4000 and abs(n["tiny"] - 1000) < 10
    assert abs(n["small"] - 1000 * 4 ** 0.5) < 10 and abs(n[None] - 500 * 8 ** 0.5) < 10
    assert out.select("doc_id").distinct().count() == 5750
    assert out.columns == [*corpus.columns, "mixing"]
    assert counts(mixed(corpus, repeats=1.0)) == counts(corpus)


def test_entropy_and_budget(corpus):
    n = counts(mixed(corpus, target_entropy=1.2, budget=9000))
    total = sum(n.values())
    assert abs(total - 3000) < 20
    assert abs(-sum(k / total * math.log(k / total) for k in n.values()) - 1.2) < 0.02


@pytest.mark.parametrize("repeats, target, budget", [(3.0, None, None), (2.0, None, 20_000), (1.0, 1.1, 60_000)])
def test_mixture_equals_a_plain_calculation(spark, repeats, target, budget):
    random.seed(7)
    docs = [(k, random.choices("abcd", (50, 20, 8, 2))[0], random.randint(1, 60)) for k in range(1500)]
    tokens = Counter()
    for _, source, n in docs:
        tokens[source] += n

    def weights(exponent):
        powers = {s: (n / tokens.total()) ** exponent for s, n in tokens.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    def too_much(exponent):
        w = weights(exponent)
        if target is not None:
            return -sum(x * math.log(x) for x in w.values()) > target
        read = [w[s] / tokens[s] for s in tokens]
        return max(read) / min(read) > repeats

    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_much(middle) else (low, middle)
    share = weights(high)
    wanted = budget or max(tokens.values()) / max(share.values())

    df = spark.createDataFrame([(k, s, "word " * n) for k, s, n in docs], "doc_id long, source string, text string")
    copies = Counter(r.doc_id for r in mixed(df, repeats, target, budget).select("doc_id").collect())
    read, blocks = Counter(), defaultdict(Counter)
    for row in df.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1024)).alias("block")).collect():
        _, source, n = docs[row.doc_id]
        passes = wanted * share[source] / tokens[source]
        assert copies[row.doc_id] in (math.floor(passes + 1e-6), math.floor(passes + 1e-6) + 1)
        read[source] += n * copies[row.doc_id]
        blocks[source][row.block] += n
    for source in tokens:
        assert abs(read[source] - wanted * share[source]) <= max(blocks[source].values()) / 2 + 1e-3


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, None, "x"), (2, "b", ""), (3, "b", "word " * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id for r in mixed(df).collect()} == {1, None, 2, 3}
    assert mixed(df.limit(0)).count() == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = document_mixture(spark, small_dir)
    assert got.select("doc_id").distinct().count() == docs.count()
    assert got.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
