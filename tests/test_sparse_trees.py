"""Trees grown from sparse features, compared with MLlib's own on tables small enough for both."""

from __future__ import annotations

import random

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from topicflow.operators import sparse_trees
from topicflow.operators.sparse_trees import BLOCKS_PER_TASK, can_grow, grown, n_tasks
from topicflow.plans.training import RunSettings, new_run


def _rows(spark, n=400, n_features=12):
    pick = random.Random(5)
    rows = []
    for _ in range(n):
        values = {f: float(pick.randint(1, 4)) for f in range(n_features) if pick.random() < 0.3}
        label = 2.0 if values.get(3, 0) > 2 else 1.0 if 5 in values else float(pick.random() < 0.1)
        rows.append((label, Vectors.sparse(n_features, values)))
    return spark.createDataFrame(rows, ["label", "features"]).repartition(3).persist()


def test_tree_predicts_as_mllibs(spark):
    rows = _rows(spark)
    model = DecisionTreeClassifier(maxDepth=4, seed=1)
    own, other = grown(model, rows), model.fit(rows)
    assert own.depth == other.depth
    assert [r.prediction for r in own.transform(rows).collect()] == [r.prediction for r in other.transform(rows).collect()]


def test_forest_learns_the_rule_and_can_be_saved(spark, tmp_path):
    rows = _rows(spark)
    forest = grown(RandomForestClassifier(numTrees=15, maxDepth=6, seed=1), rows)
    assert forest.getNumTrees == 15 and len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) > 1
    scored = forest.transform(rows)
    assert scored.where("prediction = label").count() > 0.85 * rows.count()
    forest.save(f"{tmp_path}/forest")
    loaded = type(forest).load(f"{tmp_path}/forest").transform(rows)
    assert [r.probability for r in loaded.collect()] == [r.probability for r in scored.collect()]


def test_counts_may_be_passed_on_in_many_parcels(spark, monkeypatch):
    rows, forest = _rows(spark), RandomForestClassifier(numTrees=5, maxDepth=4, seed=1)
    trees = [t.toDebugString.split("\n", 1)[1] for t in grown(forest, rows).trees]
    monkeypatch.setattr(sparse_trees, "COUNTS_AT_ONCE", 10)
    assert [t.toDebugString.split("\n", 1)[1] for t in grown(forest, rows).trees] == trees


def test_rows_without_a_value_or_of_one_class_make_a_leaf(spark):
    empty = spark.createDataFrame([(float(k % 2), Vectors.sparse(3, {})) for k in range(5)], ["label", "features"])
    alike = spark.createDataFrame([(1.0, Vectors.sparse(3, {k % 3: 1.0})) for k in range(5)], ["label", "features"])
    for rows, expected in ((empty, 0.0), (alike, 1.0)):
        model = grown(DecisionTreeClassifier(), rows)
        assert model.numNodes == 1 and {r.prediction for r in model.transform(rows).collect()} == {expected}


def test_small_blocks_share_tasks():
    assert [n_tasks(blocks, 8) for blocks in (1, 8, 35, 64, 65)] == [1, 8, 8, 8, 16]
    assert all(n_tasks(blocks, 12) * BLOCKS_PER_TASK >= blocks for blocks in range(1, 500))


def test_other_settings_are_left_to_mllib():
    assert not can_grow(DecisionTreeClassifier(impurity="entropy"))
    assert not can_grow(RandomForestClassifier(subsamplingRate=0.5))


def test_trees_learn_from_every_row(spark, categories, stop_words):
    # Captions made up for the test. The word of each topic occurs in a few of many posts.
    topics = [r.name for r in categories.orderBy("code").collect() if r.name][:2]
    posts = [(k, 1, f"common word {'apple' if k % 2 else 'pear'} {chr(97 + k % 26)}x", topics[k % 2]) for k in range(80)]
    run = new_run(spark.createDataFrame(posts, "post_id long, account_id long, caption string, label string"),
                  categories, stop_words, RunSettings(train_share=100, tree_rows=1))
    tree = run.fit(["decision_tree"]).models["decision_tree"]
    run.release()
    assert "numNodes=3" in tree.toDebugString and tree.transform(run.train_vectors()).where(
        "decision_tree_index = class_index").count() == 80
