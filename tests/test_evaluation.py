"""Evaluation and new-post jobs must agree with each other."""

from collections import Counter

import pytest

from topicflow.operators.models import MODEL_NAMES
from topicflow.plans import modelling
from topicflow.plans.labelling import quarantine_invalid_rows
from topicflow.plans.training import training_run


@pytest.fixture(scope="module")
def correct(spark, small_dir):
    return {r.model: (r.n_test, r.n_correct) for r in modelling.model_comparison(spark, small_dir).collect()}


def test_confusion_matrix_and_class_metrics(spark, small_dir, correct):
    total, right, support, recalled = Counter(), Counter(), Counter(), Counter()
    for r in modelling.confusion_matrix(spark, small_dir).collect():
        total[r.model] += r.n_rows
        right[r.model] += r.n_rows * (r.true_name == r.predicted_name)
    for r in modelling.per_class_metrics(spark, small_dir).collect():
        support[r.model] += r.support
        recalled[r.model] += (r.recall or 0) * r.support
    for model, (n_test, n_correct) in correct.items():
        assert (total[model], right[model], support[model]) == (n_test, n_correct, n_test)
        assert recalled[model] == pytest.approx(n_correct)


def test_aligned_predictions_are_each_models_own(spark, small_dir):
    aligned = modelling.align_predictions(spark, small_dir).collect()
    for model in MODEL_NAMES:
        own = getattr(modelling, model)(spark, small_dir).collect()
        assert Counter((r.post_id, r[f"{model}_code"]) for r in aligned) == Counter((r.post_id, r.predicted_code) for r in own)


def test_accuracy_by_account_adds_up(spark, small_dir, correct):
    rows = modelling.accuracy_by_account(spark, small_dir).collect()
    assert (sum(r.n_test for r in rows), sum(r.n_correct for r in rows)) == correct["naive_bayes"]


def test_new_posts(spark, small_dir):
    predicted = modelling.predict(spark, small_dir).collect()
    known = [r for r in predicted if r.predicted_code is not None]
    unsure = modelling.low_confidence_posts(spark, small_dir).collect()
    assert Counter(r.post_id for r in unsure) == Counter(r.post_id for r in known if r.probability < 0.5)
    assert sum(r.n_rows for r in modelling.account_predicted_profile(spark, small_dir).collect()) == len(known)
    shift = modelling.label_vs_prediction_shift(spark, small_dir).collect()
    assert sum(r.train_share for r in shift) == pytest.approx(1) and sum(r.new_share for r in shift) == pytest.approx(1)


def test_decoded_predictions_are_each_models_own(spark, small_dir):
    names = {r.code: r.name for r in spark.read.parquet(f"{small_dir}/categories.parquet").collect()}
    expected = Counter((r.post_id, m, r[f"{m}_code"], names[r[f"{m}_code"]])
                       for r in training_run(spark, small_dir).score_test().collect() for m in MODEL_NAMES)
    assert Counter(tuple(r) for r in modelling.prediction_decode(spark, small_dir).collect()) == expected


def test_unicode_comparison_counts_both_profiles(spark, small_dir):
    plain = {r.model: r for r in modelling.model_comparison(spark, small_dir).collect()}
    rows = modelling.train_and_evaluate_unicode(spark, small_dir).collect()
    compared = modelling.model_comparison_unicode(spark, small_dir).collect()
    assert {r.model for r in compared} == set(plain)
    for r in compared:
        assert (r.n_test, r.ascii_correct, r.ascii_accuracy) == (len(rows), plain[r.model].n_correct, plain[r.model].accuracy)
        assert r.unicode_correct == sum(row[f"{r.model}_prediction"] == row.label_ for row in rows)


def test_probabilities_belong_to_the_predicted_topic(spark, small_dir):
    best, total = {}, Counter()
    for r in modelling.naive_bayes_probabilities(spark, small_dir).collect():
        total[r.post_id] += r.probability
        best[r.post_id] = max(best.get(r.post_id, (0, "")), (r.probability, r.label_name))
    new = Counter(r.post_id for r in spark.read.parquet(f"{small_dir}/new_posts.parquet").where("caption is not null").collect())
    assert set(total) == set(new) and all(abs(total[k] - n) < 1e-9 for k, n in new.items())
    names = training_run(spark, small_dir).codec.name_of
    for r in modelling.predict(spark, small_dir).where("predicted_code is not null").collect():
        if new[r.post_id] == 1:
            assert best[r.post_id] == (r.probability, names(r.predicted_code))


def test_quarantine_writes_each_row_to_one_table(spark, small_dir, tmp_path):
    out = quarantine_invalid_rows(spark, small_dir, f"{tmp_path}/good", f"{tmp_path}/bad")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    good, bad = spark.read.parquet(f"{tmp_path}/good"), spark.read.parquet(f"{tmp_path}/bad")
    assert sorted(map(str, good.union(bad.drop("reason")).collect())) == sorted(map(str, posts.collect()))
    known = ["finans", "spor", "sanat", "teknoloji", "kişisel"]
    assert {r.label for r in good.collect()} == set(known) and all(r.caption.strip() for r in good.collect())
    assert out.where("reason is null").count() == good.count() and bad.where("reason is null").isEmpty()
