"""The quality classifier on texts that it has not learnt from."""

import os

from pyspark.sql import functions as F

from topicflow.llm.quality_classifier import document_scores, scorer, train


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    got = document_scores(spark, folder).join(labels, "doc_id").where("held_out").cache()
    right = {r.quality: r.right for r in got.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.8


def test_odd_texts(spark):
    rows = [(k, "good words here", 1) for k in range(20)] + [(k, "bad bad bad", 0) for k in range(20)] + [(None, None, 0), (5, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = train(df)
    assert (weights == train(df.repartition(7))).all()
    texts = [(None,), ("",), ("good words",), ("bad bad",), ("worse worse worse",), ("x " * 300_000,)]
    score = scorer(spark.sparkContext.broadcast(weights))
    null, empty, good, bad, twice, _ = (r.s for r in spark.createDataFrame(texts, "text string").coalesce(1).select(
        score("text").alias("s")).collect())
    assert 0 < null == empty < 1 and good > 0.5 > bad and twice < 0.5
    assert (train(df.limit(0)) == 0).all()
