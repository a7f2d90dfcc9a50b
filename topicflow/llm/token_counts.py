"""Count the tokens of documents under a byte-level BPE vocabulary.

Only the count is needed, so no token is ever built. Distinct words are held
as one ragged array of symbol ids. In every round each word joins its pair
of lowest rank, in all words at once; a word without a known pair leaves the
array, and the symbols it has left are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.text_buffers import slices
from topicflow.llm.text_pieces import distinct_pieces, safe_next_bytes

TOKEN_LIMIT = 1024
#: Distinct pieces whose counts a task remembers.
_REMEMBERED = 700_000
_SLICE_BYTES = 8 << 20
_NO_PAIR = np.iinfo(np.int64).max


class MergeRanks:
    """The merges of a BPE vocabulary, as arrays that find a pair's rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocabulary.values()) + 1
        left, right, made = (np.array([vocabulary[x] for x in xs], np.int64) for xs in (
            [p[0] for p in pairs], [p[1] for p in pairs], [p[0] + p[1] for p in pairs]))
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("the merges are not in the order in which they build on each other")
        keys = left * self.size + right
        self.rank = np.argsort(keys)
        self.keys, self.made = keys[self.rank], made
        self.symbol = np.full(1024, -1, np.int64)
        for text, k in vocabulary.items():
            if len(text) == 1 and ord(text) < 1024:
                self.symbol[ord(text)] = k

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], _NO_PAIR)

    def token_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a word is a string with one character for each byte."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            rank = np.full(len(symbols), _NO_PAIR)
            rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(symbols[:-1], symbols[1:]), _NO_PAIR)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            at = np.flatnonzero((rank == lowest) & (rank < _NO_PAIR))
            if not len(at):
                break
            # In a run such as "aaaa" every second pair overlaps the one before.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], at, 0))
            at = at[(at - run) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            counts -= np.bincount(word[at], minlength=len(counts))
            stays = lowest < _NO_PAIR
            stays[at + 1] = False
            symbols, word = symbols[stays], word[stays]
        return counts


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)
        self.merges = MergeRanks(model["model"]["vocab"], model["model"]["merges"])
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in model["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.safe = safe_next_bytes(special)
        self.known: dict[str, int] = {}

    def _count(self, pieces: list[str]) -> None:
        parts = [self.special.split(p) for p in pieces]
        words = [[w for part in xs for w, _ in self.split(part)] for xs in parts]
        numbers = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        counts = self.merges.token_counts(list(numbers)).tolist()
        for piece, xs, own in zip(pieces, parts, words, strict=True):
            self.known[piece] = len(xs) - 1 + sum(counts[numbers[w]] for w in own)

    def counts(self, texts: pa.Array) -> np.ndarray:
        pieces, at, first = distinct_pieces(texts, self.safe)
        pieces = pieces.to_pylist()
        if new := [p for p in pieces if p not in self.known]:
            if len(self.known) + len(new) > _REMEMBERED:
                self.known.clear()
                new = pieces
            self._count(new)
        tokens = np.fromiter((self.known[p] for p in pieces), np.int64, len(pieces))
        return np.diff(np.r_[0, np.cumsum(tokens[at])][first])


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that known pieces stay known."""
    return TokenCounter(definition)


def token_counter(tokenizer_file: str) -> Callable[..., Column]:
    """A column function: text to its number of tokens, 0 for a null or empty text.

    Special strings inside a text count as one token each, as the library
    counts them by default; no begin or end token is added.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_of(definition)
        for texts in batches:
            found = [counter.counts(part) for part in slices(texts, _SLICE_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return count


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    count = token_counter(f"{folder}/byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    return (spark.read.parquet(f"{tables_dir}/documents.parquet")
            .select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                    count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
