"""Our expressions against the MLlib stages they replace, on real captions."""

import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from topicflow.functions import text
from topicflow.operators.features import term_stats, top_terms
from topicflow.plans.training import stop_word_list


@pytest.fixture(scope="module")
def captions(spark, small_dir):
    posts = spark.read.parquet(os.path.join(small_dir, "posts.parquet"))
    return posts.where(F.col("caption").isNotNull()).select("post_id", "caption")


def test_terms_match_mllib_tokenizer_and_remover(spark, captions, stop_words):
    words = stop_word_list(stop_words, text.ASCII)
    cleaned = captions.withColumn(
        "clean", text.strip_symbols(text.strip_digits(text.lower_text("caption"))))
    tok = RegexTokenizer(inputCol="clean", outputCol="words", pattern="\\W")
    rem = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(words))
    mllib = rem.transform(tok.transform(cleaned))
    ours = mllib.withColumn("ours", text.terms("caption", words))
    assert ours.where(F.col("ours") != F.col("filtered")).count() == 0


def test_vocabulary_matches_count_vectorizer(spark, captions, stop_words):
    words = stop_word_list(stop_words, text.ASCII)
    rows = captions.select(text.terms("caption", words).alias("terms"))
    ours = {r["term"]: r["term_count"] for r in top_terms(term_stats(rows)).collect()}
    model = CountVectorizer(inputCol="terms", outputCol="v").fit(rows)
    assert set(model.vocabulary) == set(ours)


def test_vocabulary_ignores_partitioning(spark, captions, stop_words):
    words = stop_word_list(stop_words, text.ASCII)
    rows = captions.select(text.terms("caption", words).alias("terms"))
    a = top_terms(term_stats(rows.coalesce(1)), vocab_size=50).collect()
    b = top_terms(term_stats(rows.repartition(7)), vocab_size=50).collect()
    assert sorted(a) == sorted(b)
    counts = [r["term_count"] for r in sorted(a, key=lambda r: r["term_index"])]
    assert counts == sorted(counts, reverse=True)


def test_term_stats_count_terms_and_rows(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), (["b"],), ([],), (None,)], "terms array<string>")
    stats = term_stats(rows)
    assert sorted(map(tuple, stats.collect())) == [("a", 1, 1), ("b", 3, 2)]
    # Functions applied to each list element are interpreted, which took most of the time.
    assert "lambda" not in stats._jdf.queryExecution().optimizedPlan().toString()


def test_accuracy_matches_mllib_evaluator(spark):
    rows = [(float(i % 3), float((i * 7) % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert ours == pytest.approx(theirs)
