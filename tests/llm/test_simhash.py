"""Fingerprints, links and groups against plain Python."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from topicflow.llm.components import connected
from topicflow.llm.simhash import fingerprint_groups, golay_keys, links, near_duplicates, near_patterns, one_of_each


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most two bits, by trying all pairs of fingerprints."""
    group = {p: p for p in prints.values()}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    distinct = list(group)
    for k, a in enumerate(distinct):
        for b in distinct[:k]:
            if (a ^ b).bit_count() <= 2:
                group[top(a)] = top(b)
    least = {}
    for doc, p in prints.items():
        least[top(p)] = min(least.get(top(p), doc), doc)
    return {doc: least[top(p)] for doc, p in prints.items()}


def test_two_wrong_bits_share_a_key():
    near = near_patterns()
    rng = random.Random(5)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        one, two = (set(golay_keys(np.array([x], np.uint64), near)[0].tolist()) for x in (a, b))
        assert one & two


def test_links_connect_like_all_pairs(spark):
    rng = random.Random(7)
    prints = {}
    for k in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            prints[len(prints)] = base
            base ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    signed = {doc: p - (1 << 64) if p >> 63 else p for doc, p in prints.items()}
    df = spark.createDataFrame([(p,) for p in set(signed.values())], "print long")
    root = {r.node: r.root for r in connected(links(df)).collect()}
    expected, found = plain_groups(prints), {}
    for doc, p in signed.items():
        found.setdefault(root.get(p, p), []).append(doc)
    assert {doc: min(docs) for docs in found.values() for doc in docs} == expected


def test_odd_documents(spark):
    text = "One two three four five six seven eight nine ten"
    docs = [(4, text), (3, text.upper()), (9, None), (8, ""), (7, " \n"), (6, "one"), (5, "Two words"), (2, "É é"),
            (None, text), (None, "alone here"), (11, "x " * 200_000), (4, text)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("print", F.lit("theirs"))
    got = near_duplicates(df.select("doc_id", "text")).collect()
    assert len(got) == len(docs)
    prints = {d: plain_print(t) for d, t in docs if d}
    assert {r.doc_id: r.print & (1 << 64) - 1 for r in got if r.doc_id} == prints
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == groups
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, *sorted(d for d in groups if groups[d] == d)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    prints = {d.doc_id: plain_print(d.text) for d in docs}
    groups = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(spark, small_dir).collect()}
    assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}
