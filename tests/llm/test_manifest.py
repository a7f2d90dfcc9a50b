"""Proofs against a tree built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from topicflow.llm.manifest import document_proofs, leaf_digest, proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings level by level."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for k, place in enumerate(at):
            run = runs[place // 16]
            siblings[k] += "".join(run[:place % 16] + run[place % 16 + 1:])
        at, nodes = [place // 16 for place in at], [digest(*run) for run in runs]
    return nodes[0], siblings


def plain_proofs(leaves):
    """``leaves`` has group and digest, in order; gives leaf, subroot, root and digest of all siblings."""
    groups = {}
    for group, leaf in leaves:
        groups.setdefault(group, []).append(leaf)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree(groups[g]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return sorted((leaf, trees[g][0], root, digest(own + up)) for g, up in zip(names, above, strict=True)
                  for leaf, own in zip(groups[g], trees[g][1], strict=True))


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [256, 257, 2], [5000, 300] + [1] * 20, [1] * 300])
def test_trees_of_many_sizes(spark, sizes):
    rows = [(None if g == 3 else f"ş{g}", k) for g, n in enumerate(sizes) for k in range(n)]
    df = spark.createDataFrame(rows, "source string, id long").withColumn("root", F.lit("theirs")).repartition(3)
    leaf = leaf_digest(F.col("id"), F.col("source"))
    got = proofs(df, "source", "id", leaf, F.when(F.col("id") == 1, F.sha2(F.lit("other"), 256)).otherwise(leaf)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain_proofs(
        [(g, plain_leaf(k, g)) for g, k in rows])
    assert all(r.verified == (r.id != 1) == (r.folded_root == r.root) for r in got)


def test_whole_table(spark, small_dir):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect(), key=lambda d: d.doc_id)
    fields = {d.doc_id: (d.doc_id, d.source, d.lang, d.n_chars, d.text) for d in docs}
    got = {r.doc_id: r for r in document_proofs(spark, small_dir).collect()}
    assert len(got) == len(docs)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got.values()) == plain_proofs(
        [(d.source, plain_leaf(*fields[d.doc_id])) for d in docs])
    for key, r in got.items():
        assert r.leaf == plain_leaf(*fields[key])
        text = fields[key][-1] or ""
        same = zlib.crc32(str(key).encode()) % 5 != 0 or not any("A" <= c <= "Z" for c in text)
        assert r.verified == same


def test_odd_rows(spark):
    rows = [(None, None), (None, "a"), (5, None), (5, None), (4, "x" * 2_000_000), (3, ""), (-1, "-")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("source", F.lit(None).cast("string"))
    leaf = leaf_digest(F.col("id"), F.col("text"))
    got = proofs(df, "source", "id", leaf, leaf).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    assert {r.leaf for r in got} == {plain_leaf(*row) for row in rows}
    assert proofs(df.limit(0), "source", "id", leaf, leaf).count() == 0
