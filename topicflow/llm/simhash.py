"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority over the hashes of the
document's word shingles. Fingerprints link if they differ in at most
``MAX_BITS`` = 2 bits. Candidates come from fuzzy hashing with the binary
Golay code of length 23, in which every word has exactly one codeword within
3 bits. The fingerprint is cut into three segments; two wrong bits leave one
segment without error, and the next segment of both fingerprints lies near a
common codeword. So a key is one exact segment with the index of a codeword
within 4 bits of the next, which gives 3 to 18 keys for each fingerprint.

A key with two fingerprints gives a pair, which is verified by its distance.
A key with more sends its fingerprints to all values within one bit: two of
them meet at such a value if and only if they differ in at most two bits, and
at most 65 can meet. Work grows with the number of fingerprints, however
many of them are alike, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.components import connected
from topicflow.llm.text_buffers import LOWER, WHITE_SPACE, by_slices, ragged, runs, text_bytes
from topicflow.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
#: A fingerprint is frequent if more than one document in so many has it.
FREQUENT = 1000
SEED = 42
#: The generator polynomial of the binary Golay code of length 23.
_GENERATOR = 0b101011100011
_SHINGLES_AT_ONCE = 1 << 18


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> pa.Array:
    """The SimHash of each text as a signed 64-bit integer; 0 for a text without words."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    space = WHITE_SPACE[data]
    starts, ends = runs(~space, offsets)
    words = np.searchsorted(starts, offsets)
    inner = np.ones(len(starts), bool)
    inner[words[1:][np.diff(words) > 0] - 1] = False
    # Keep the words and one space after each but a text's last one.
    data[ends[inner]] = 32
    space[ends[inner]] = False
    place = np.r_[0, np.cumsum(~space)]
    joined = data[~space].tobytes()
    per_text = np.where(np.diff(words) > 0, np.maximum(np.diff(words) - size + 1, 1), 0)
    first = ragged(words[:-1], per_text)
    row = np.repeat(np.arange(len(texts)), per_text)
    last = np.minimum(first + size, words[1:][row]) - 1
    begins, stops = place[starts[first]].tolist(), place[ends[last]].tolist()
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(first), _SHINGLES_AT_ONCE):
        to = at + _SHINGLES_AT_ONCE
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(begins[at:to], stops[at:to], strict=True)], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        own = row[at:to]
        new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        ones[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > per_text[:, None], axis=1)
    return pa.array(majority.view(">i8").ravel().astype(np.int64))


@F.arrow_udf(T.LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return by_slices(batches, fingerprints)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; 0 for a codeword."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (_GENERATOR << bit - 11)
    return words


def near_patterns() -> np.ndarray:
    """For each syndrome the one to six error patterns of at most 4 bits; the first fills up the row."""
    near: dict[int, list[int]] = {}
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist(), strict=True):
            near.setdefault(syndrome, []).append(pattern)
    return np.array([near[s] + near[s][:1] * (6 - len(near[s])) for s in range(1 << 11)])


def golay_keys(prints: np.ndarray, near: np.ndarray) -> np.ndarray:
    """18 keys for each fingerprint, some of them equal."""
    prints = prints.view(np.uint64)
    segments = [(prints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64)
                for first, size in ((0, 22), (22, 21), (43, 21))]
    keys = []
    for k, exact in enumerate(segments):
        fuzzy = segments[(k + 1) % 3]
        codewords = fuzzy[:, None] ^ near[syndromes(fuzzy)]
        keys.append(k << 34 | exact[:, None] << 12 | codewords >> 11)
    return np.hstack(keys)


@F.arrow_udf(T.ArrayType(T.LongType()))
def candidate_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    near = near_patterns()
    for prints in batches:
        keys = golay_keys(prints.to_numpy(zero_copy_only=False).astype(np.int64), near)
        yield pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 18, dtype=np.int32), keys.ravel())


def within_one_bit(print_: Column) -> Column:
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)))
    return F.transform(flips, lambda flip: print_.bitwiseXOR(flip))


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints ``print`` within two bits of each other."""
    keys = prints.select("print", F.explode(F.array_distinct(candidate_keys("print"))).alias("key"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
    pairs = (groups.where("n = 2").select("a", "b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    crowded = keys.join(groups.where("n > 2").select("key"), "key", "left_semi").select("print").distinct()
    meetings = (crowded.select("print", F.explode(within_one_bit(F.col("print"))).alias("value"))
                .groupBy("value").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1))
    met = (meetings.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b"))
    return pairs.union(met).distinct()


def group_names(prints: DataFrame) -> DataFrame:
    """The smallest doc_id of each distinct fingerprint's group, as print and component_id."""
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected(links(firsts.select("print"))).select(F.col("node").alias("print"), "root")
    named = (firsts.join(groups, "print").groupBy("root").agg(F.min("first").alias("least"))
             .join(groups, "root").select("print", "least"))
    return firsts.join(named, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))


def fingerprinted(documents: DataFrame) -> DataFrame:
    """Each document's doc_id and fingerprint ``print``, computed once."""
    work_dir(documents.sparkSession)
    return documents.select("doc_id", fingerprint("text").alias("print")).checkpoint()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near duplicates.

    Returns doc_id, print and component_id, one row for each input row. A
    group holds all documents reachable through links; documents without
    words share the fingerprint 0. Rows without a doc_id belong to groups
    but never name them; a group of such rows alone has no component_id.
    """
    prints = fingerprinted(documents)
    names = group_names(prints).checkpoint()
    # Copies of one text would meet in one task. No more than FREQUENT fingerprints can be this frequent,
    # so their names go to the documents instead.
    least = prints.count() / FREQUENT
    frequent = F.broadcast(prints.groupBy("print").count().where(F.col("count") > least).join(names, "print")
                           .select("print", "component_id").checkpoint())
    rare = prints.join(frequent, "print", "left_anti").join(names, "print")
    return prints.join(frequent, "print").unionByName(rare).select("doc_id", "print", "component_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep the document that names its group; of rows that repeat its id, one stays.

    Rows without a doc_id can't be told apart and all stay. Only the names of
    the groups are needed, so copies are never gathered by their fingerprint.
    """
    kept = group_names(fingerprinted(documents)).select(F.col("component_id").alias("doc_id"))
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(documents.where("doc_id is null"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near duplicates."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
