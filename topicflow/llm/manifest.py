"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Within each group of rows the leaves are in order, every
16 neighbours have one parent, and so on up to one node for the group; the
nodes of all groups lead to the root in the same way.

Only every second level is stored. A proof needs the nodes beside its path,
so for each aligned subtree between two stored levels the missing level is
computed again from the stored nodes below, used for all proofs that pass
through the subtree, and dropped. No proof is stored or shuffled as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.session import fresh_path

#: Children of a node.
ARITY = 16
#: Nodes below one stored node, two levels down.
SPAN = ARITY ** 2
_UPPER = "".join(map(chr, range(65, 91)))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of values as text, each after its number of bytes; a null is a dash."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def node_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_below(digests: list[str], size: int) -> list[list[str]]:
    """The levels of one aligned subtree from the given nodes to its top, in a tree with ``size`` such nodes."""
    levels = [digests]
    while size > 1 and len(levels) < 3:
        below, size = levels[-1], -(-size // ARITY)
        levels.append([node_digest("".join(below[k:k + ARITY])) for k in range(0, len(below), ARITY)])
    return levels


def paths(levels: list[list[str]], above: list[str]) -> Iterator[list[str]]:
    """For each lowest node, the siblings before and after its path, level by level, down from ``above``."""
    for place in range(len(levels[0])):
        path = []
        for level in levels[:-1]:
            first = place // ARITY * ARITY
            path += ["".join(level[first:place]), "".join(level[place + 1:first + ARITY])]
            place //= ARITY
        yield path + above


def folded(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        digest = node_digest(before + digest + after)
    return digest


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree and the tree's ``size``.

    Nodes are dealt out by range, so that a large tree is spread over many
    tasks, and numbered in each range from where the tree's earlier ones end.
    """
    spark = nodes.sparkSession
    path = fresh_path(spark, "leaves")
    nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    tree = Window.partitionBy("tree")
    runs = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.join(runs, ["tree", "part"]).withColumn("place", place).drop("part", "before")


def subtrees(level: DataFrame) -> DataFrame:
    """The aligned subtrees of a stored level: ``place`` of the top among the next stored nodes, and the nodes below."""
    others = [c for c in level.columns if c not in ("tree", "place", "size")]
    return level.groupBy("tree", F.floor(F.col("place") / SPAN).alias("place")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", *others))).alias("nodes"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries, one at a time, since each may hold a whole subtree."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def stored_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Write every second level of all trees, from the leaves up to one node a tree."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            top = levels_below([n["digest"] for n in row["nodes"]], row["size"])[-1][0]
            yield pa.RecordBatch.from_pylist([row | {"size": -(-row["size"] // SPAN), "digest": top}], pa.schema(
                [("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    spark, levels, level = leaves.sparkSession, [], leaves
    while True:
        level.write.parquet(f"{folder}/level-{2 * len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level-{2 * len(levels)}"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels
        level = subtrees(levels[-1]).mapInArrow(climb, "tree string, place bigint, size bigint, digest string")


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The path to the root for each node of the lowest of ``levels``, as tree, place, path and root.

    ``tops`` has these for the one node that each tree ends in.
    """
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            below = levels_below([n["digest"] for n in row["nodes"]], row["size"])
            yield pa.RecordBatch.from_pylist([
                {"tree": row["tree"], "place": node["place"], "path": path, "root": row["root"]}
                for node, path in zip(row["nodes"], paths(below, row["path"]), strict=True)], pa.schema([
                    ("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string())),
                    ("root", pa.string())]))

    for level in reversed(levels):
        tops = subtrees(level).join(tops, ["tree", "place"]).mapInArrow(
            descend, "tree string, place bigint, path array<string>, root string")
    return tops


def proofs(rows: DataFrame, group: str, key: str, leaf: Column, found: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``leaf`` is a row's digest in the manifest and ``found`` the digest of the
    row as met later. Groups are ordered by name, null first; rows by ``key``,
    null first, then by digest, so repeated rows are leaves of their own.

    Returns ``key``, leaf, subroot (the group's node), root, proof_sha256
    (digest of all siblings), folded_root (from ``found`` and the siblings)
    and verified. No rows give no result.
    """
    spark, folder = rows.sparkSession, fresh_path(rows.sparkSession, "manifest")
    # A group's name with a mark before it, so that null is a name as well and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = placed(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), found.alias("found")),
                    ["key", "digest", "found"])
    levels = stored_levels(leaves, f"{folder}/rows")
    first = F.lit(0).cast("long").alias("place")
    groups = placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    group_levels = stored_levels(groups, f"{folder}/groups")
    root = group_levels[-1].select("tree", first, F.array().cast("array<string>").alias("path"),
                                   F.col("digest").alias("root"))
    group_paths = with_paths(group_levels, root).join(group_levels[0], ["tree", "place"])
    tops = group_paths.select(F.col("name").alias("tree"), first, "path", "root")
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))

    names = [key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            nodes, out = row["nodes"], []
            below = levels_below([n["digest"] for n in nodes], row["size"])
            for node, path in zip(nodes, paths(below, row["path"]), strict=True):
                root = folded(node["found"], path)
                out.append((node["key"], node["digest"], row["subroot"], row["root"], node_digest("".join(path)), root,
                            root == row["root"]))
            columns = zip(zip(*out, strict=True), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names)

    strings = ", ".join(f"{n} string" for n in names[1:-1])
    return (subtrees(levels[0]).join(with_paths(levels[1:], tops), ["tree", "place"]).join(subroots, "tree")
            .mapInArrow(check, f"`{key}` bigint, {strings}, verified boolean"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against their manifest after the texts of a fifth of them were lower-cased."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", _UPPER, _UPPER.lower()))
    return proofs(documents, "source", "doc_id", leaf_digest(*fields, F.col("text")),
                  leaf_digest(*fields, F.coalesce(changed, "text")))
