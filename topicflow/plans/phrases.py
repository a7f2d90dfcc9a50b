"""Pairs of neighbouring words that belong together, as phrases of their own."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import UNICODE, terms, tokens
from topicflow.operators.features import Featurizer, term_stats
from topicflow.operators.prepare import TRAIN, split_bucket, split_side
from topicflow.plans.training import stop_word_list
from topicflow.session import fresh_path
from topicflow.sources.tables import Tables


def word_pairs(words: Column | str, stop_words: Iterable[str]) -> Column:
    """Each two successive words as ``first second``, unless one of them is a stop word."""
    words = F.col(words) if isinstance(words, str) else words
    listed = list(stop_words)
    joined = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.when(
        ~a.isin(listed) & ~b.isin(listed), F.concat(a, F.lit(" "), b)))
    # The last word has no second one, which makes a null as well.
    return F.filter(joined, lambda pair: pair.isNotNull())


def log_likelihood(pairs: DataFrame) -> DataFrame:
    """Add ``score`` to counted pairs (first_word, second_word, n_pairs), and keep those commoner than by chance.

    The score is the log-likelihood ratio of the table that crosses "has this
    first word" with "has this second word" over all occurrences of pairs.
    """
    total = float(pairs.agg(F.sum("n_pairs")).first()[0] or 0)
    rows = (pairs.join(pairs.groupBy("first_word").agg(F.sum("n_pairs").alias("n_first")), "first_word")
            .join(pairs.groupBy("second_word").agg(F.sum("n_pairs").alias("n_second")), "second_word"))
    n, first, second = (F.col(c).cast("double") for c in ("n_pairs", "n_first", "n_second"))

    def cell(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.ln(k * total / (row * column))).otherwise(0.0)

    score = 2 * (cell(n, first, second) + cell(first - n, first, total - second) + cell(second - n, total - first, second)
                 + cell(total - first - second + n, total - first, total - second))
    return rows.where(n * total > first * second).select("first_word", "second_word", "n_pairs", score.alias("score"))


def caption_phrases(spark: SparkSession, tables_dir: str, least_score: float = 10.83, vocabulary_score: float = 100.0,
                    vocabulary_path: str | None = None) -> DataFrame:
    """Pairs of neighbouring words in training captions that occur together more often than by chance.

    A vocabulary of terms and of phrases with at least ``vocabulary_score`` is
    written under ``vocabulary_path``. ``Featurizer.from_table`` applies it to
    lists that hold a caption's terms and its ``word_pairs``.
    """
    t, path = Tables(spark, tables_dir), fresh_path(spark, "phrases")
    stop_words = stop_word_list(t.stop_words, UNICODE)
    train = (t.posts.where("caption is not null and label is not null")
             .where(split_side(split_bucket("caption")) == TRAIN)
             .select(tokens("caption", UNICODE).alias("words"), terms("caption", stop_words, UNICODE).alias("terms"))
             .select("terms", word_pairs("words", stop_words).alias("pairs")))
    term_stats(train, "pairs").write.parquet(f"{path}/pairs")
    stats = spark.read.parquet(f"{path}/pairs")
    words = F.split("term", " ")
    log_likelihood(stats.select(words[0].alias("first_word"), words[1].alias("second_word"),
                                F.col("term_count").alias("n_pairs"))).write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    known = scored.where(F.col("score") >= vocabulary_score).select(F.concat_ws(" ", "first_word", "second_word").alias("term"))
    both = term_stats(train).unionByName(stats.join(known, "term", "left_semi"))
    n_rows = train.count()
    if not both.isEmpty():
        Featurizer.of_stats(both, n_rows).table.write.parquet(vocabulary_path or fresh_path(spark, "phrase-vocabulary"))
    return scored.where(F.col("score") >= least_score)
