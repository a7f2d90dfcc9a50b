"""Decision trees and random forests for sparse features.

MLlib's tree learner turns each training row into a dense array over all
features, which a vocabulary of some hundred thousand terms doesn't allow for
more than a few rows. ``grown`` fits the same kinds of tree from the non-zero
values alone, takes the parameters from MLlib's own estimators and returns
MLlib's own models, so scoring and saving stay the same.

* Each partition of the training rows becomes one block, sorted by feature.
  Values are replaced by their place among a feature's thresholds.
* All trees grow together, level by level. The blocks count rows by node,
  feature, place and class; these counts are shuffled by node and feature, in
  parcels of many, summed up, and the best split of each node is kept.
* Only the trees themselves are in the driver and sent to the tasks. A row's
  node follows from the splits so far, so no state is kept for each row.

Features must not be negative. A row with a value above a split's threshold
goes right, one without the feature left.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.session import fresh_path

#: Splits that gain less than this differ from no split by rounding only.
LEAST_GAIN = 1e-12
#: A Poisson variable with mean 1 for each of 65,536 equally likely numbers.
POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                          (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int8)
#: A task takes up to this many blocks, because starting one costs more than counting a small block.
BLOCKS_PER_TASK = 8
#: Counts that a task holds before it adds them up and passes them on.
COUNTS_AT_ONCE = 4_000_000
#: Parcels of counts for each task that looks for splits.
PARCELS_PER_TASK = 16
#: The columns of a stored block.
BLOCK = "part int, labels binary, starts binary, rows binary, places binary"


def can_grow(model) -> bool:
    """Whether ``grown`` fits this estimator with its settings."""
    if not isinstance(model, (DecisionTreeClassifier, RandomForestClassifier)):
        return False
    forest = isinstance(model, RandomForestClassifier)
    return (model.getImpurity() == "gini" and not model.isDefined("weightCol") and model.getMaxBins() <= 256
            and model.getMinWeightFractionPerNode() == 0
            and (not forest or (model.getSubsamplingRate() == 1 and model.getFeatureSubsetStrategy() in ("auto", "all", "sqrt"))))


@dataclass
class Level:
    """The nodes of one depth in all trees, in the order of their trees.

    ``feature`` is -1 for a leaf. ``left`` and ``right`` are places in the next
    level; their extra last item stands for rows that are in a leaf already.
    """

    tree: np.ndarray
    counts: np.ndarray
    feature: np.ndarray
    place: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, tree: np.ndarray, counts: np.ndarray) -> "Level":
        none = np.full(len(tree) + 1, -1, np.int32)
        return cls(tree, counts, none[:-1].copy(), none[:-1].copy(), np.full(len(tree), -1.0), none, none.copy())


@dataclass
class Block:
    """The rows of one partition: their classes, and for each feature its rows and the places of their values."""

    part: int
    labels: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def entries(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``features`` are, and which of the features each belongs to."""
        first = self.starts[features]
        size = self.starts[features + 1] - first
        of = np.repeat(np.arange(len(features)), size)
        return np.arange(len(of)) + np.repeat(first - (np.cumsum(size) - size), size), of

    def draws(self, tree: int, seed: int) -> np.ndarray:
        """How often each row is in the tree's bootstrap sample: a Poisson variable with mean 1."""
        return POISSON[np.random.default_rng([seed, tree, self.part]).integers(0, 1 << 16, len(self.labels), np.uint16)]

    def nodes(self, tree: int, levels: list[Level]) -> np.ndarray:
        """Each row's node in the level after ``levels``, or -1."""
        node = np.full(len(self.labels), tree, np.int32)
        for level in levels:
            low, high = np.searchsorted(level.tree, [tree, tree + 1])
            split = low + np.flatnonzero(level.feature[low:high] >= 0)
            at, of = self.entries(level.feature[split])
            rows = self.rows[at]
            right = rows[(node[rows] == split[of]) & (self.places[at] > level.place[split][of])]
            after = level.left[node]
            after[right] = level.right[node[right]]
            node = after
        return node


def _blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            values = [np.frombuffer(batch.column(name)[k].as_buffer(), kind) for name, kind in (
                ("labels", np.int16), ("starts", np.int64), ("rows", np.int32), ("places", np.uint8))]
            yield Block(batch.column("part")[k].as_py(), *values)


def n_tasks(n_blocks: int, at_once: int) -> int:
    """How many tasks read the blocks: as few as keep all cores busy, with at most ``BLOCKS_PER_TASK`` each."""
    return min(n_blocks, at_once * math.ceil(n_blocks / (at_once * BLOCKS_PER_TASK)))


def thresholds(rows: DataFrame, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's at most ``max_bins - 1`` thresholds, as sorted features and values.

    They lie half-way between neighbouring values, at even shares of the rows
    if a feature has more values than that.
    """
    values = F.unwrap_udt("features")
    found = (rows.select(F.explode(F.arrays_zip(values["indices"].alias("f"), values["values"].alias("v"))).alias("e"))
             .where("e.v > 0").groupBy("e.f", "e.v").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("f")
    ordered = whole.orderBy("v")
    before = F.sum("n").over(ordered) - F.col("n")
    step = F.when(F.count(F.lit(1)).over(whole) < max_bins, F.row_number().over(ordered)).otherwise(
        F.floor(before * (max_bins - 1) / F.sum("n").over(whole)))
    cuts = (found.select("f", "v", step.alias("step"), F.lag("v", 1, 0.0).over(ordered).alias("lower"))
            .withColumn("new", F.coalesce(F.col("step") != F.lag("step").over(ordered), F.lit(True)))
            .where("new").select("f", ((F.col("lower") + F.col("v")) / 2).alias("cut")).toArrow())
    f, cut = cuts["f"].to_numpy(), cuts["cut"].to_numpy()
    order = np.lexsort((cut, f))
    return f[order], cut[order]


def _blocks(rows: DataFrame, label: str, n_features: int, cut_features: np.ndarray, cuts: np.ndarray) -> DataFrame:
    """One row for each partition of ``rows``, which holds them as a ``Block``."""
    first = np.searchsorted(cut_features, np.arange(n_features + 1))

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, features, values, of, n = [], [], [], [], 0
        for batch in batches:
            lists = batch.column("indices")
            labels.append(batch.column("label").to_numpy(zero_copy_only=False).astype(np.int16))
            features.append(lists.flatten().to_numpy(zero_copy_only=False))
            values.append(batch.column("values").flatten().to_numpy(zero_copy_only=False))
            sizes = np.diff(lists.offsets.to_numpy())
            of.append(np.repeat(np.arange(n, n + batch.num_rows, dtype=np.int32), sizes))
            n += batch.num_rows
        if not n:
            return
        f, v, r = (np.concatenate(parts) for parts in (features, values, of))
        place = np.zeros(len(f), np.uint8)
        left = np.flatnonzero(v > 0)
        while len(left):
            at = first[f[left]] + place[left]
            left = left[(at < first[f[left] + 1]) & (v[left] > cuts[np.minimum(at, len(cuts) - 1)])]
            place[left] += 1
        used = np.flatnonzero(place)
        order = used[np.argsort(f[used], kind="stable")]
        starts = np.searchsorted(f[order], np.arange(n_features + 1)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            **{name: pa.array([array.tobytes()], pa.binary()) for name, array in (
                ("labels", np.concatenate(labels)), ("starts", starts), ("rows", r[order]), ("places", place[order]))}})

    entries = F.unwrap_udt("features")
    return rows.select(F.col(label).cast("int").alias("label"), entries["indices"].alias("indices"),
                       entries["values"].alias("values")).mapInArrow(block, BLOCK)


def _best_splits(blocks: DataFrame, levels: list[Level], shape: tuple[int, int, int], per_node: int, seed: int,
                 bootstrap: bool, limits: tuple[int, float], parts: int) -> pa.Table:
    """The best split of each node in the last level that has one: node, gain, feature, place, counts on the right."""
    n_features, n_places, n_classes = shape
    done, level = levels[:-1], levels[-1]
    cell_size, depth, n_parcels = n_places * n_classes, len(levels), parts * PARCELS_PER_TASK
    trees, totals = np.unique(level.tree), level.counts

    def packed(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        """The counts summed up by key, in one parcel for each group of nodes and features."""
        key, line = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(line, np.concatenate(counts), len(key)).astype(np.int64)
        parcel = key // cell_size % n_parcels
        order = np.argsort(parcel, kind="stable")
        used, first = np.unique(parcel[order], return_index=True)
        return pa.RecordBatch.from_pydict({"parcel": used, **{
            name: pa.array([part.tobytes() for part in np.split(values[order], first[1:])], pa.binary())
            for name, values in (("key", key), ("n", n))}})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = {}

        def candidates(tree: int) -> tuple[np.ndarray, np.ndarray]:
            """The tree's nodes with the features drawn for each; one drawn twice counts once."""
            if tree not in chosen:
                low, high = np.searchsorted(level.tree, [tree, tree + 1])
                drawn = np.random.default_rng([seed, depth, tree]).integers(0, n_features, (high - low, per_node))
                chosen[tree] = np.divmod(np.unique(np.arange(low, high)[:, None] * n_features + drawn), n_features)
            return chosen[tree]

        keys, counts, size = [], [], 0
        for block in _blocks_of(batches):
            for tree in trees:
                node = block.nodes(tree, done)
                draws = block.draws(tree, seed) if bootstrap else None
                if bootstrap:
                    node[draws == 0] = -1
                if per_node < n_features:
                    nodes, features = candidates(tree)
                    at, of = block.entries(features)
                    kept = np.flatnonzero(node[block.rows[at]] == nodes[of])
                    at, feature = at[kept], features[of[kept]]
                else:
                    feature = np.repeat(np.arange(n_features), np.diff(block.starts))
                    at = np.flatnonzero(node[block.rows] >= 0)
                    feature = feature[at]
                rows = block.rows[at]
                key = ((node[rows].astype(np.int64) * n_features + feature) * n_places + block.places[at]) * n_classes
                key += block.labels[rows]
                key, n = np.unique(np.repeat(key, draws[rows]) if bootstrap else key, return_counts=True)
                if len(key):
                    keys.append(key)
                    counts.append(n)
                    size += len(key)
                if size >= COUNTS_AT_ONCE:
                    yield packed(keys, counts)
                    keys, counts, size = [], [], 0
        if size:
            yield packed(keys, counts)

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels = [[np.frombuffer(value.as_buffer(), np.int64) for value in batch.column(name)]
                   for batch in batches for name in ("key", "n")]
        if not any(parcels):
            return
        key, n = (np.concatenate([values for part in parcels[k::2] for values in part]) for k in (0, 1))
        # One line for each node, feature and place, with the rows of each class from there on.
        place, line = np.unique(key // n_classes, return_inverse=True)
        right = np.bincount(line * n_classes + key % n_classes, n, len(place) * n_classes).reshape(-1, n_classes)
        right = np.cumsum(right[::-1], axis=0)[::-1]
        cell = place // n_places
        after = np.searchsorted(cell, cell, "right")
        right = right - np.vstack([right, np.zeros(n_classes)])[after]
        node = cell // n_features
        total = totals[node]
        left = total - right
        n_all, n_left, n_right = total.sum(1), left.sum(1), right.sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = ((left ** 2).sum(1) / n_left + (right ** 2).sum(1) / n_right - (total ** 2).sum(1) / n_all) / n_all
        valid = np.flatnonzero((n_left >= limits[0]) & (n_right >= limits[0]) & (gain >= max(limits[1], LEAST_GAIN)))
        order = valid[np.lexsort((place[valid], -gain[valid], node[valid]))]
        order = order[np.unique(node[order], return_index=True)[1]]
        yield pa.RecordBatch.from_pydict({
            "node": node[order], "gain": gain[order], "feature": cell[order] % n_features,
            "place": place[order] % n_places - 1, "counts": pa.array(list(right[order].astype(np.int64)), pa.list_(pa.int64()))})

    counted = blocks.mapInArrow(count, "parcel bigint, key binary, n binary")
    found = (counted.repartition(parts, "parcel").select("key", "n")
             .mapInArrow(best, "node bigint, gain double, feature bigint, place bigint, counts array<bigint>"))
    top = F.max(F.struct("gain", (-F.col("feature")).alias("f"), (-F.col("place")).alias("p"), "counts")).alias("s")
    return found.groupBy("node").agg(top).select(
        "node", "s.gain", (-F.col("s.f")).alias("feature"), (-F.col("s.p")).alias("place"), "s.counts").toArrow()


def _class_counts(blocks: DataFrame, n_trees: int, n_classes: int, seed: int, bootstrap: bool) -> np.ndarray:
    """Rows by tree and class."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks_of(batches):
            for tree in range(n_trees):
                n = np.bincount(block.labels, block.draws(tree, seed) if bootstrap else None, n_classes)
                yield pa.RecordBatch.from_pydict({"key": tree * n_classes + np.arange(n_classes), "n": n.astype(np.int64)})

    out = np.zeros(n_trees * n_classes)
    for r in blocks.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).collect():
        out[r.key] = r.n
    return out.reshape(n_trees, n_classes)


def _split(level: Level, found: pa.Table) -> Level:
    """Enter the splits found into ``level``; return the level of their children."""
    order = np.argsort(found["node"].to_numpy())
    node, gain, feature, place = (found[c].to_numpy()[order] for c in ("node", "gain", "feature", "place"))
    level.feature[node], level.place[node], level.gain[node] = feature, place, gain
    level.left[node] = 2 * np.arange(len(node))
    level.right[node] = level.left[node] + 1
    right = np.array(found["counts"].to_pylist(), float).reshape(len(order), -1)[order]
    counts = np.stack([level.counts[node] - right, right], axis=1).reshape(-1, level.counts.shape[1])
    return Level.of(np.repeat(level.tree[node], 2), counts)


def _node_table(levels: list[Level], cut_features: np.ndarray, cuts: np.ndarray) -> pa.Table:
    """All nodes with the columns of MLlib's saved trees; ids count from 0 in each tree, parents first."""
    first = np.cumsum([0, *(len(level.tree) for level in levels)])
    tree = np.concatenate([level.tree for level in levels])
    order = np.argsort(tree, kind="stable")
    ids = np.empty(len(tree) + 1, np.int32)
    ids[order] = np.arange(len(tree)) - np.searchsorted(tree[order], tree[order])
    ids[-1] = -1
    feature, place, gain = (np.concatenate([getattr(level, c) for level in levels]) for c in ("feature", "place", "gain"))
    left, right = (ids[np.concatenate([np.where(getattr(level, c)[:-1] < 0, -1, getattr(level, c)[:-1] + start)
                                       for level, start in zip(levels, first[1:], strict=True)])] for c in ("left", "right"))
    counts = np.concatenate([level.counts for level in levels])
    n = np.maximum(counts.sum(1), 1)
    cut = cuts[np.minimum(np.searchsorted(cut_features, feature) + np.maximum(place, 0), len(cuts) - 1)] if len(cuts) else n
    return pa.table({
        "tree": tree.astype(np.int32), "id": ids[:-1], "prediction": counts.argmax(1).astype(float),
        "impurity": 1 - ((counts / n[:, None]) ** 2).sum(1), "stats": pa.array(list(counts), pa.list_(pa.float64())),
        "n": counts.sum(1).astype(np.int64), "gain": gain, "left": left, "right": right,
        "feature": feature, "threshold": cut})


def _saved(model, nodes: DataFrame, n_trees: int, sizes: dict, params: dict, path: str) -> None:
    """Write the trees as MLlib saves a model of this kind."""
    spark, forest = nodes.sparkSession, isinstance(model, RandomForestClassifier)
    kind = "org.apache.spark.ml.classification.{}ClassificationModel"

    def metadata(name: str, uid: str, values: dict, **more) -> str:
        return json.dumps({"class": kind.format(name), "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": values, "defaultParamMap": {}, **more})

    threshold = F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    node = F.struct("id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("n").alias("rawCount"),
                    "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"))
    data = nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData"))
    if forest:
        of_tree = {k: v for k, v in params.items() if DecisionTreeClassifier().hasParam(k)}
        trees = [(k, metadata("DecisionTree", f"{model.uid}_{k}", of_tree), 1.0) for k in range(n_trees)]
        spark.createDataFrame(trees, "treeID int, metadata string, weights double").write.parquet(f"{path}/treesMetadata")
        data.write.parquet(f"{path}/data")
        text = metadata("RandomForest", model.uid, params, numTrees=n_trees, **sizes)
    else:
        data.select("nodeData.*").write.parquet(f"{path}/data")
        text = metadata("DecisionTree", model.uid, params, **sizes)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{path}/metadata")


def grown(model: DecisionTreeClassifier | RandomForestClassifier,
          rows: DataFrame) -> DecisionTreeClassificationModel | RandomForestClassificationModel:
    """Fit ``model`` on all ``rows``: a class and a sparse vector ``features`` each.

    The result depends on the rows and on how they lie in partitions.
    """
    forest = isinstance(model, RandomForestClassifier)
    n_features = rows.select(F.unwrap_udt("features")["size"]).first()[0]
    label, seed, n_places = model.getLabelCol(), model.getSeed() & (2 ** 63 - 1), model.getMaxBins()
    n_trees = model.getNumTrees() if forest else 1
    bootstrap = forest and model.getBootstrap()
    every = not forest or model.getFeatureSubsetStrategy() == "all" or (model.getFeatureSubsetStrategy() == "auto" and n_trees == 1)
    per_node = n_features if every else math.ceil(math.sqrt(n_features))
    cut_features, cuts = thresholds(rows, n_places)
    stored = _blocks(rows, label, n_features, cut_features, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    parts = n_tasks(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism)
    blocks = stored.coalesce(parts)
    try:
        n_classes = int(rows.agg(F.max(label)).first()[0]) + 1
        levels = [Level.of(np.arange(n_trees), _class_counts(blocks, n_trees, n_classes, seed, bootstrap))]
        for _ in range(model.getMaxDepth()):
            found = _best_splits(blocks, levels, (n_features, n_places, n_classes), per_node, seed, bootstrap,
                                 (model.getMinInstancesPerNode(), model.getMinInfoGain()), parts)
            if not found.num_rows:
                break
            levels.append(_split(levels[-1], found))
    finally:
        stored.unpersist()
    path = fresh_path(rows.sparkSession, "trees")
    nodes = rows.sparkSession.createDataFrame(_node_table(levels, cut_features, cuts))
    params = {p.name: v for p, v in model.extractParamMap().items()}
    _saved(model, nodes, n_trees, {"numFeatures": n_features, "numClasses": n_classes}, params, path)
    return (RandomForestClassificationModel if forest else DecisionTreeClassificationModel).load(path)
