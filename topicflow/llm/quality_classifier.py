"""A text quality classifier: logistic regression on hashed word n-grams.

Words and runs of punctuation are hashed into a fixed number of slots, and so
are pairs of neighbours. A pair is hashed by the difference of its words'
hashes, so that all words written twice in a row share one slot. A text's
score is the sparse dot product of its slot shares with the learnt weights.
Weights are learnt by follow-the-regularised-leader (FTRL-proximal) updates,
one text at a time, on a bounded sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.text_buffers import LOWER, WHITE_SPACE, by_slices, mixed, runs, slices, span_hashes, text_bytes

SLOT_BITS = 18
#: The classifier learns from at most about so many labelled texts, picked by a hash of their id.
MOST_TRAINING_TEXTS = 16_000
PASSES = 3
THRESHOLD = 0.3
#: Shares of slots are small numbers; this brings them near 1.
_GAIN = 20.0
#: Learning rate, its smoothing, and the weights of the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.01, 0.1

_PUNCTUATION = ~WHITE_SPACE
_PUNCTUATION[48:58] = _PUNCTUATION[97:123] = _PUNCTUATION[128:] = False


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word and pair of a column, and the row that it belongs to, in row order."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    punctuation = _PUNCTUATION[data]
    spans = [runs(punctuation, offsets), runs(~punctuation & ~WHITE_SPACE[data], offsets)]
    starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
    order = np.argsort(starts)
    hashes = span_hashes(data, starts[order], ends[order])
    row = np.searchsorted(offsets, starts[order], "right") - 1
    pairs = np.flatnonzero(row[1:] == row[:-1])
    slots = np.concatenate([hashes, mixed(hashes[pairs + 1] - hashes[pairs] + np.uint64(1))]) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([row, row[pairs]])


class Weights:
    """FTRL-proximal state; the last slot is the intercept."""

    def __init__(self):
        self.z, self.n = np.zeros((2, (1 << SLOT_BITS) + 1))

    def at(self, slots: np.ndarray) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.at(slots)
        gradient = (logistic(weights @ values) - label) * values
        rate = (np.sqrt(self.n[slots] + gradient ** 2) - np.sqrt(self.n[slots])) / ALPHA
        self.z[slots] += gradient - rate * weights
        self.n[slots] += gradient ** 2


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sparse_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text; the intercept's slot is always there."""
    slots, row = hashed_grams(texts)
    keys, counts = np.unique(row << SLOT_BITS | slots, return_counts=True)
    first = np.searchsorted(keys, np.arange(len(texts) + 1) << SLOT_BITS)
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = counts[a:b] * (_GAIN / max(1, counts[a:b].sum()))
        yield np.r_[keys[a:b] & (1 << SLOT_BITS) - 1, 1 << SLOT_BITS], np.r_[own, 1.0]


def train(labelled: DataFrame, most_texts: int = MOST_TRAINING_TEXTS) -> np.ndarray:
    """Learn weights from rows of doc_id, text and label (0 or 1); without rows, all weights are 0.

    Texts are learnt in the order of a hash, so equal rows give equal weights.
    """
    order = F.xxhash64("doc_id", "text")
    n = labelled.count()
    share = F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_texts / max(1, n)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = Weights(), []
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for part in slices(batch["text"]):
                for (slots, values), label in zip(sparse_rows(part), labels, strict=False):
                    seen.append((slots.astype(np.int32), values.astype(np.float32), label))
        for _ in range(PASSES):
            for example in seen:
                weights.learn(*example)
        yield pa.record_batch({"weights": [weights.at(np.arange(len(weights.z))).astype("<f4").tobytes()]})

    sample = labelled.where(share).select("text", "label", order.alias("order")).repartition(1).sortWithinPartitions("order", "label")
    learnt = sample.select("text", "label").mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(learnt[0].weights, "<f4") if learnt else np.zeros((1 << SLOT_BITS) + 1, np.float32)


def drawn(labels: DataFrame, most_texts: int = MOST_TRAINING_TEXTS) -> DataFrame:
    """About ``most_texts`` of the labels, picked by a hash of doc_id, so that only their texts are looked up.

    A document with several labels counts as often as it has them.
    """
    share = min(1.0, most_texts / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))


def scores(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    slots, row = hashed_grams(texts)
    n = np.bincount(row, minlength=len(texts))
    sums = np.bincount(row, weights[slots], minlength=len(texts))
    return pa.array(logistic(weights[-1] + _GAIN * sums / np.maximum(n, 1)).astype(np.float64))


def scorer(weights: Broadcast):
    """A column function: text to the probability of label 1; a text without words gets the intercept's."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(batches, lambda texts: scores(texts, weights.value))

    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents by a hash of their id; the classifier never learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and predicted label, and whether it was held out from learning.

    Null and empty texts get the score of a text without words. Labels that
    are null are left out, and a document with several labels is learnt once for each.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null")
    learnt = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("label"))
    weights = train(documents.join(F.broadcast(drawn(learnt)), "doc_id"))
    score = scorer(spark.sparkContext.broadcast(weights))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
