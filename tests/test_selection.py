"""Jobs that choose, back-test and explain models, against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import NaiveBayes

from topicflow.functions.text import terms
from topicflow.operators.models import MODEL_NAMES, TopicModels, logistic_regression
from topicflow.plans import modelling
from topicflow.plans.labelling import majority_baseline
from topicflow.plans.training import  training_run


def naive_bayes_hits(train, test):
    """How many (code, terms) rows of ``test`` a Naive Bayes model of ``train`` gets right."""
    df = Counter(t for _, ts in train for t in set(ts))
    idf = {t: math.log((len(train) + 1) / (n + 1)) for t, n in df.items()}
    rows, sums = Counter(code for code, _ in train), defaultdict(Counter)
    for code, ts in train:
        for t in ts:
            sums[code][t] += idf[t]
    totals = {c: sum(sums[c].values()) + len(idf) for c in rows}
    score = lambda c, ts: math.log(rows[c] + 1) + sum(idf[t] * math.log((sums[c][t] + 1) / totals[c]) for t in ts if t in idf)
    return sum(code == max(sorted(rows), key=lambda c: score(c, ts)) for code, ts in test)


def test_model_selection(spark, small_dir, tmp_path):
    models = {"uneven": NaiveBayes(smoothing=1000.0), "light": NaiveBayes(smoothing=0.1), "same": NaiveBayes(smoothing=0.1)}
    rows = modelling.model_selection(spark, small_dir, models, bundle_path=f"{tmp_path}/chosen").collect()
    assert [r.candidate for r in rows] == list(models)
    assert [r.chosen for r in rows] == [False, True, False] and rows[1].n_correct == rows[2].n_correct > rows[0].n_correct
    run = training_run(spark, small_dir)
    assert {r.n_rows for r in rows} == {run.train.count()}
    assert [r.test_accuracy is not None for r in rows] == [r.chosen for r in rows]
    scored = TopicModels.load(spark, f"{tmp_path}/chosen").score(run.test.select("caption", "code"), ("light",))
    assert scored.where("light_code = code").count() / scored.count() == pytest.approx(rows[1].test_accuracy)


def test_final_topic(spark, small_dir):
    accuracy = {r.model: r.n_correct for r in modelling.model_comparison(spark, small_dir).collect()}
    rows = modelling.final_topic_new_posts(spark, small_dir).collect()
    new = spark.read.parquet(f"{small_dir}/new_posts.parquet").collect()
    latest = {}
    for r in sorted(new, key=lambda r: (r.collected_at, r.caption is not None, r.caption or "")):
        latest[r.post_id] = r.caption
    assert {r.post_id: r.caption for r in rows} == latest and len(rows) == len(latest)
    for r in rows:
        votes = Counter(r[f"{m}_prediction"] for m in MODEL_NAMES)
        if r.caption is None:
            assert (r.topic, r.n_votes, set(votes)) == (None, 0, {None})
            continue
        tied = [m for m in MODEL_NAMES if votes[r[f"{m}_prediction"]] == max(votes.values())]
        assert (r.topic, r.n_votes) == (r[max(tied, key=accuracy.get) + "_prediction"], max(votes.values()))
