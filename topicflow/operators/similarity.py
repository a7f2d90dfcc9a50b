"""Similar term sets: MinHash keys find candidates, an exact comparison decides.

Each key is made of the least hashes of a set under a few hash functions, so
two sets share one with a probability that rises steeply with their
similarity. Equal sets share all keys and are always found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash functions behind one key.
KEY_HASHES = 5
#: A pair that is just similar enough is missed with at most this probability.
MISSED = 0.005


def minhash_keys(hashes: Column | str, least: float) -> Column:
    """As many keys of a set of 64-bit hashes as it takes to find sets of similarity ``least``."""
    keys = math.ceil(math.log(MISSED) / math.log(1 - least ** KEY_HASHES)) if least < 1 else 1

    def key(k: Column) -> Column:
        functions = F.sequence(k * KEY_HASHES, k * KEY_HASHES + KEY_HASHES - 1)
        return F.xxhash64(k, F.transform(functions, lambda i: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i)))))

    return F.transform(F.sequence(F.lit(0), F.lit(keys - 1)), key)


def most_similar(rows: DataFrame, others: DataFrame, least: float = 0.8) -> DataFrame:
    """For each of ``rows`` the most similar of ``others``, if their similarity is at least ``least``.

    Both have ``id`` and ``hashes``, the distinct hashes of a set that isn't
    empty. Similarity is the shared part of all hashes that either set has.
    Returns id, other_id and similarity.
    """
    keyed = lambda df, name: df.select(F.col("id").alias(name), F.col("hashes").alias(f"{name}_hashes"),
                                       F.explode(minhash_keys("hashes", least)).alias("key"))
    pairs = keyed(rows, "own").join(keyed(others, "other"), "key")
    n, m = F.size("own_hashes"), F.size("other_hashes")
    # Sets of very different sizes can't be similar, which is quicker to see than what they share.
    pairs = pairs.where((n >= m * least) & (m >= n * least))
    shared = F.size(F.array_intersect("own_hashes", "other_hashes"))
    pairs = pairs.select("own", "other", (shared / (n + m - shared)).alias("similarity")).where(F.col("similarity") >= least)
    return (pairs.groupBy("own").agg(F.max(F.struct("similarity", "other")).alias("best"))
            .select(F.col("own").alias("id"), F.col("best.other").alias("other_id"), "best.similarity"))
