"""Output and approximate jobs, against exact results in plain Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from topicflow.functions.text import UNICODE, terms
from topicflow.operators.models import MODEL_NAMES
from topicflow.plans import modelling, profiles
from topicflow.plans.labelling import majority_baseline
from topicflow.plans.training import RunSettings, stop_word_list, training_run


def rows_of(df):
    """Rows with their repeats; an empty text counts as none, as CSV can't tell them apart."""
    return Counter(tuple(None if v == "" else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def terms_by_topic(spark, small_dir):
    run, found = training_run(spark, small_dir), defaultdict(list)
    for r in run.labelled.select(run.codec.decode("code").alias("name"), "terms").collect():
        found[r.name].append(r.terms)
    return found


def test_unicode_run_labels_the_same_rows(spark, small_dir):
    rows = modelling.train_and_evaluate_unicode(spark, small_dir).collect()
    floor = majority_baseline(spark, small_dir).first()
    assert len(rows) == floor.n_test
    assert all(sum(r[f"{m}_prediction"] == r.label_ for r in rows) > floor.n_correct for m in MODEL_NAMES)
    # Letters beyond ASCII stay in the words.
    assert any(not t.isascii() for t in training_run(spark, small_dir, RunSettings().with_profile(UNICODE)).featurizer.terms)


def test_approximate_quantiles(spark, small_dir, terms_by_topic):
    rows = profiles.term_count_quantiles_approx(spark, small_dir).collect()
    assert {r.label_name for r in rows} == set(terms_by_topic)
    for r in rows:
        counts = sorted(map(len, terms_by_topic[r.label_name]))
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            places = [k for k, n in enumerate(counts, 1) if n == value]
            assert min(abs(k - q * len(counts)) for k in places) <= max(1, 0.01 * len(counts))


def test_approximate_distinct_terms(spark, small_dir, terms_by_topic):
    rows = {r.label_name: r.n_terms_approx for r in profiles.distinct_terms_approx(spark, small_dir).collect()}
    exact = {name: len({t for ts in lists for t in ts}) for name, lists in terms_by_topic.items()}
    assert rows == {name: pytest.approx(n, rel=0.05) for name, n in exact.items()}


def test_approximate_top_terms(spark, small_dir, stop_words):
    new = spark.read.parquet(f"{small_dir}/new_posts.parquet")
    exact = Counter(r.t for r in new.select(F.explode(terms("caption", stop_word_list(stop_words))).alias("t")).collect())
    rows = {r.term: r.approx_count for r in profiles.top_terms_approx_new_posts(spark, small_dir).collect()}
    total = exact.total()
    assert {t for t, n in exact.items() if n > 0.01 * total} <= set(rows) and len(rows) <= 100
    assert all(abs(n - exact[t]) <= 0.001 * total and exact[t] >= 0.004 * total for t, n in rows.items())
