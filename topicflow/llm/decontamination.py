"""Find benchmark text inside training documents.

Benchmark items are cut into windows of consecutive words. A Wu-Manber
search looks for all windows at once: a shift table tells how far the
search may jump after seeing a pair of words, so most words of a clean
document are never looked at; where no jump is possible, a bucket names the
few windows that end in that pair, and a comparison of the text itself
confirms each occurrence. The words of every occurrence count as hit.

The benchmark is the stated query set. Its text is held once, as one buffer,
and up to ``BLOCK_CHARS`` characters are searched for in a single pass over the
documents, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.text_buffers import LOWER, by_slices, mixed, ragged, runs, slices, span_hashes, text_bytes
from topicflow.session import work_dir

WINDOW_WORDS = 13
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000
#: A document is contaminated if at least one word in so many is hit.
WORDS_PER_HIT = 20

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPAN_WORDS = 512

OVERLAP = "struct<n_words:bigint,hits:array<struct<first:int,last:int>>,items:array<string>>"
_OVERLAP = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string()))])


class ShiftTables:
    """Wu-Manber tables for windows that all have the same number of words.

    ``hashes`` has one hash for each word of the benchmark, and ``firsts``
    the number of each window's first word, so windows that overlap share
    their words.
    """

    def __init__(self, hashes: np.ndarray, firsts: np.ndarray, length: int):
        self.hashes, self.firsts, self.length = hashes, firsts, length
        self.block = min(2, length)
        widest = length - self.block + 1
        self.bits = np.uint64(64 - min(24, int(8 * len(firsts) * widest).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), widest, np.int8 if length < 128 else np.int32)
        for k in range(widest):
            keys = self._key(hashes[firsts + k + self.block - 1], hashes[firsts + k])
            # Later pairs allow smaller shifts, so each one overwrites those before.
            self.shift[keys] = widest - 1 - k
        self.bucket = np.argsort(keys, kind="stable").astype(np.int32)
        self.first = np.searchsorted(keys[self.bucket], np.arange(len(self.shift) + 1)).astype(np.int32)

    def _key(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        pair = last if self.block == 1 else last * np.uint64(3) + before
        return (mixed(pair) >> self.bits).astype(np.int64)

    def occurrences(self, hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the first word of each likely occurrence within one row.

        Many stretches of the text are searched side by side; each jumps by
        its own shift.
        """
        at = np.arange(self.length - 1, len(hashes), _SPAN_WORDS)
        stop = np.minimum(at + _SPAN_WORDS, len(hashes))
        found = [(at[:0], at[:0])]
        while len(at):
            key = self._key(hashes[at], hashes[at - self.block + 1])
            jump = self.shift[key]
            if not jump.all():
                found.append((at[jump == 0], key[jump == 0]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last, key = (np.concatenate(x) for x in zip(*found, strict=True))
        count = (self.first[key + 1] - self.first[key]).astype(np.int64)
        window = self.bucket[ragged(self.first[key], count)]
        first = np.repeat(last, count) - self.length + 1
        same = row[first] == row[first + self.length - 1]
        for k in range(self.length):
            window, first = window[same], first[same]
            same = hashes[first + k] == self.hashes[self.firsts[window] + k]
        return window[same], first[same]


class ItemSearch:
    """All windows of a block of benchmark items, ready to be searched for.

    The items' text is kept once, as bytes with the places of its words; a
    window is the number of its first word.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        items = list(dict.fromkeys(items))
        self.items = [item for item, _ in items]
        text, starts, ends, hashes, counts, at = [], [], [], [], [], 0
        for part in slices(pa.array([t for _, t in items], pa.large_string())):
            data, offsets = text_bytes(part)
            data = LOWER[data]
            first, last = runs(_WORD[data], offsets)
            hashes.append(span_hashes(data, first, last))
            counts.append(np.diff(np.searchsorted(first, offsets)))
            text.append(data)
            starts.append((first + at).astype(np.int32))
            ends.append((last + at).astype(np.int32))
            at += len(data)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.text, self.starts, self.ends = join(text, np.uint8), join(starts, np.int32), join(ends, np.int32)
        hashes, counts = join(hashes, np.uint64), join(counts, np.int64)
        n_windows = np.where(counts, np.maximum(1, counts - size + 1), 0)
        firsts = ragged(np.cumsum(counts) - counts, n_windows)
        owner = np.repeat(np.arange(len(counts)), n_windows).astype(np.int32)
        lengths = np.minimum(counts, size)[owner]
        #: For each window length its tables, and the items that have each window.
        self.tables: list[tuple[ShiftTables, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths).tolist():
            own, items_of = firsts[lengths == length], owner[lengths == length]
            mark = np.zeros(len(own), np.uint64)
            for k in range(length):
                mark = mixed(mark + hashes[own + k])
            # Equal windows of many items are searched for once.
            _, one, same = np.unique(mark, return_index=True, return_inverse=True)
            order = np.argsort(same, kind="stable")
            bounds = np.searchsorted(same[order], np.arange(len(one) + 1))
            self.tables.append((ShiftTables(hashes, own[one].astype(np.int32), length), items_of[order], bounds))

    def overlaps(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends = runs(_WORD[data], offsets)
        words = np.searchsorted(starts, offsets)
        row = np.repeat(np.arange(len(texts)), np.diff(words))
        hashes = span_hashes(data, starts, ends)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        for tables, owners, bounds in self.tables:
            for w, first in zip(*tables.occurrences(hashes, row), strict=True):
                one, last = tables.firsts[w], first + tables.length
                window = self.text[self.starts[one]:self.ends[one + tables.length - 1]]
                if _WORDS.findall(data[starts[first]:ends[last - 1]].tobytes()) == _WORDS.findall(window.tobytes()):
                    doc = int(row[first])
                    hits[doc].append((int(first - words[doc]), int(last - words[doc])))
                    items[doc].update(self.items[k] for k in owners[bounds[w]:bounds[w + 1]])
        return pa.array([{"n_words": n, "hits": merged(hits[k]) if k in hits else [],
                          "items": sorted(items[k]) if k in items else []}
                         for k, n in enumerate(np.diff(words).tolist())], _OVERLAP)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Join spans that touch or overlap."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about ``block_chars``, one in memory at a time."""
    size = F.coalesce(F.length("text"), F.lit(0))
    blocks = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // block_chars))
    named = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for k in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        yield [tuple(r) for r in part.collect()]


def with_overlaps(documents: DataFrame, items: DataFrame, name: str = "overlap",
                  window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add what each document shares with the benchmark.

    The new column ``name`` (replacing one of that name) holds ``n_words``,
    ``hits`` (merged spans of word positions, end exclusive) and ``items``
    (ids of items with a window in the text, as sorted strings). A null or
    empty text has no words; items without an id or without words are never
    found; repeated items count once. ``items`` needs item_id and text.
    """
    spark = documents.sparkSession
    for k, block in enumerate(item_blocks(items, block_chars)):
        overlaps = _search(spark.sparkContext.broadcast(ItemSearch(block, window_words)))
        if k == 0:
            documents = documents.withColumn(name, overlaps("text"))
            continue
        more = "_more_" + "_".join(documents.columns)
        work_dir(spark)
        documents = documents.checkpoint().withColumn(more, overlaps("text"))
        documents = documents.withColumn(name, _united(F.col(name), F.col(more))).drop(more)
    return documents


def _search(items: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(OVERLAP)
    def overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(batches, items.value.overlaps)

    return overlaps


def _united(a: Column, b: Column) -> Column:
    """What two blocks of items have found in one document."""
    spans = F.array_sort(F.concat(a["hits"], b["hits"]))
    joined = F.aggregate(spans, F.slice(spans, 1, 0), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= x["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(x))))
    return F.struct(a["n_words"].alias("n_words"), joined.alias("hits"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def n_hit(overlap: Column) -> Column:
    """How many words lie inside an occurrence."""
    return F.aggregate(overlap["hits"], F.lit(0).cast("bigint"),
                       lambda n, x: n + x["last"] - x["first"])


def contaminated(overlap: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether the hit words make up at least one in ``words_per_hit``."""
    return (n_hit(overlap) > 0) & (words_per_hit * n_hit(overlap) >= overlap["n_words"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its hit words, the benchmark items found in it and the verdict."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = F.col("overlap")
    return with_overlaps(documents, items).select(
        "doc_id", found["n_words"].alias("n_words"), n_hit(found).alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"))
