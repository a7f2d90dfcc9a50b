"""Mine hard negatives: rows with another label that are almost as similar to an anchor as its positives.

Similarities are exact integer inner products. The components of two or more
rows are packed into one number, each in a field of its own that is wide
enough for the whole sum, so one multiplication per component of the anchor
serves all packed rows (Kronecker substitution). A double holds integers of
up to 53 bits exactly, so the packed products are ordinary matrix products.
Numbers that need more room are packed into Python integers.

Anchors and rows meet block by block. Spark sends the anchors to all tasks
if they are small enough for a broadcast, else it pairs partitions; either
way a task holds one block of each, and passes on only the best few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.session import fresh_path

ANCHOR_BLOCK = 512
ROW_BLOCK = 4096
#: Each component is rounded down to a multiple of 1 / SCALE.
SCALE = 256
#: A packed number and, with the place in its block, a score stay within this many bits.
_EXACT_BITS = 50
_LONG = (1 << 63) - 1
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, given as doubles: one line for each anchor, one column for each row."""
    n, width = rows.shape
    if not width:
        return np.zeros((len(anchors), n), np.int64)
    low_a, low_r = anchors.min(), rows.min()
    biased_a, biased_r = anchors - low_a, rows - low_r
    bits = max(1, (int(biased_a.max()) * int(biased_r.max()) * width).bit_length())
    fields = _EXACT_BITS // bits
    if not fields or max(-low_a, anchors.max()) * max(-low_r, rows.max()) * width >= 1 << _EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, low_a, low_r = whole(anchors), whole(rows), int(low_a), int(low_r)
        biased_a, biased_r, fields = anchors - low_a, rows - low_r, 4
    biased_r = np.concatenate([biased_r, np.zeros((-n % fields, width), biased_r.dtype)])
    wide = sum(biased_r[k::fields] * (1 << bits * k) for k in range(fields))
    products = biased_a @ wide.T
    if products.dtype != object:
        products = products.astype(np.int64)
    sums = np.stack([products >> bits * k & (1 << bits) - 1 for k in range(fields)], 2).reshape(len(anchors), -1)[:, :n]
    bias = low_r * biased_a.sum(1)[:, None] + low_a * rows.sum(1)
    return sums + (bias if bias.dtype == object else bias.astype(np.int64))


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as scaled whole numbers; zeros follow the end of a shorter vector."""
    out = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy()
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def best_rows(anchors: pa.RecordBatch, rows: pa.RecordBatch, k: int, percent: int) -> pa.RecordBatch:
    """The ``k`` best rows of a block for each anchor, or for each anchor and positive if the anchors have these."""
    rows = rows.take(pa.array(np.argsort(rows["vec_id"].to_numpy(), kind="stable")))
    width = max(b["embedding"].value_lengths().to_numpy().max() for b in (anchors, rows))
    scores = packed_products(*(whole_numbers(b["embedding"], width) for b in (anchors, rows)))
    if scores.dtype == object:
        scores = np.maximum(np.minimum(scores, _LONG), -_LONG)
    label, row_label = anchors["label"].to_numpy()[:, None], rows["label"].to_numpy()
    if anchors["positive_id"].null_count:
        fits = (label == row_label) & (anchors["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy())
    else:
        most = anchors["positive_score"].to_pylist()
        least = [-(-score * percent // 100) for score in most]
        fits = (label != row_label) & (scores <= np.c_[most]) & (scores >= np.c_[least])
    # One number for score and place: a greater score first, then the smaller id.
    n, lowest = len(row_label), scores.min()
    keys = np.where(fits, (scores - lowest) * n + np.arange(n)[::-1], -1)
    top = np.partition(keys, max(0, n - k), axis=1)[:, max(0, n - k):]
    which, at = np.nonzero(top >= 0)
    top = top[which, at]
    own = anchors.take(pa.array(which))
    return pa.record_batch({
        "anchor_id": own["vec_id"], "positive_id": own["positive_id"], "positive_score": own["positive_score"],
        "found_id": rows["vec_id"].take(pa.array((n - 1 - top % n).astype(np.int64))),
        "score": pa.array((top // n + lowest).astype(np.int64))})


def in_blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """``rows`` in blocks of up to ``size``, each as one binary value in Arrow's stream format."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema) as stream:
                    stream.write_batch(batch.slice(first, size))
                yield pa.record_batch({name: [out.getvalue().to_pybytes()]})

    return rows.mapInArrow(pack, f"{name} binary")


def search(anchors: DataFrame, rows: DataFrame, k: int, percent: int = 100) -> DataFrame:
    """The ``k`` best rows of all for each anchor (and positive): greater scores first, then smaller ids."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lambda block: pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        for batch in batches:
            for block, others in zip(batch["anchors"], batch["rows"], strict=True):
                yield best_rows(opened(block), opened(others), k, percent)

    spark = rows.sparkSession
    path = fresh_path(spark, "anchor-blocks")
    parts = math.ceil(anchors.count() / ANCHOR_BLOCK)
    in_blocks(anchors.repartition(max(1, parts)), "anchors", ANCHOR_BLOCK).write.parquet(path)
    found = (in_blocks(rows, "rows", ROW_BLOCK).crossJoin(spark.read.parquet(path))
             .select("anchors", "rows").mapInArrow(find, _FOUND))
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best rows with another label that are no closer.

    ``vectors`` has vec_id, label and embedding. Positives are the anchor's
    ``n_positives`` best other rows of its label. A negative's score is at
    most the positive's, and at least ``least_percent`` of it. Rows take no
    part if they lack an id, label or vector or a component is null, NaN or
    infinite. Of several anchors with one id the greatest row counts; other
    repeated rows are found as often as they occur. A vector shorter than
    others counts as followed by zeros. Scores are held within a long.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; anchors without a positive or negative have no row.
    """
    rows = vectors.where("vec_id is not null and label is not null "
                         "and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    anchors = (rows.where(is_anchor).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
               .select("vec_id", "row.*"))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    positives = search(anchors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                                      F.lit(None).cast("long").alias("positive_id"),
                                      F.lit(None).cast("long").alias("positive_score")), rows, n_positives)
    path = fresh_path(vectors.sparkSession, "positives")
    positives.write.parquet(path)
    positives = vectors.sparkSession.read.parquet(path)
    pairs = anchors.join(positives.select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "vec_id")
    negatives = search(pairs.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                                    "positive_id", "positive_score"), rows, n_negatives, least_percent)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                            "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, searched among all; every seventh vector has the next label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
