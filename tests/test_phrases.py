"""Phrases against a plain count of all pairs."""

import math
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from topicflow.operators.features import Featurizer
from topicflow.plans.phrases import caption_phrases, word_pairs
from topicflow.plans.training import training_run


def words_of(caption):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or c == "_" else " " for c in re.sub("[0-9]", "", caption.lower()))
    return kept.split()


def test_phrases_equal_a_plain_count(spark, small_dir, tmp_path):
    stop = {r.word for r in spark.read.parquet(f"{small_dir}/stop_words.parquet").collect()}
    pairs = Counter()
    for r in training_run(spark, small_dir).labelled.where("side = 'train'").select("caption").collect():
        own = words_of(r.caption)
        pairs.update((a, b) for a, b in zip(own, own[1:], strict=False) if a not in stop and b not in stop)
    total, first, second = pairs.total(), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    expected = {}
    for (a, b), n in pairs.items():
        x, y = first[a], second[b]
        cells = (n, x, y), (x - n, x, total - y), (y - n, total - x, y), (total - x - y + n, total - x, total - y)
        score = 2 * sum(k * math.log(k * total / (row * column)) for k, row, column in cells if k)
        if n * total > x * y and score >= 10.83:
            expected[a, b] = n, round(score, 6)
    rows = caption_phrases(spark, small_dir, vocabulary_path=f"{tmp_path}/vocabulary").collect()
    assert {(r.first_word, r.second_word): (r.n_pairs, round(r.score, 6)) for r in rows} == expected and expected

    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary")
    strong = next(r for r in rows if r.score >= 100)
    assert f"{strong.first_word} {strong.second_word}" in {r.term for r in vocabulary.collect()}
    words = [strong.first_word, strong.second_word]
    one = spark.createDataFrame([(words,)], "words array<string>").withColumn(
        "terms", F.concat("words", word_pairs("words", ["and"])))
    assert Featurizer.from_table(vocabulary, 100).vectors(one).first().features.numNonzeros() == 3


def test_pairs_of_odd_lists(spark):
    rows = [([],), (["a"],), (["a", "a", "and", "b", "c"],), (None,)]
    df = spark.createDataFrame(rows, "words array<string>").select(word_pairs("words", ["and"]).alias("p"))
    assert [r.p for r in df.collect()] == [[], [], ["a a", "b c"], None]
