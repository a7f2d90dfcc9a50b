"""Model jobs: fit, evaluate and apply the four topic classifiers.

Every job takes the shared training run of its input folder, so each
model is fitted once per application and reused. Scoring is a chain of
per-row ``transform`` calls (no join, one output row per input row), and
the evaluation tables are single aggregations over the scored rows: one
pass computes every model's counts, which are then unpivoted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import UNICODE, with_term_bag
from topicflow.operators.features import BROADCAST_VOCAB_MAX
from topicflow.operators.models import MODEL_NAMES, NAIVE_BAYES, default_models
from topicflow.operators.models import logistic_regression as regularised
from topicflow.operators.prepare import TEST, TRAIN, latest_per_key
from topicflow.operators.topic_sums import held_out_model, topic_sums
from topicflow.plans import sql_fragments as sqlf
from topicflow.plans.featurizing import naive_bayes_parameters_of
from topicflow.plans.training import Corpus, RunSettings, TrainingRun, training_run
from topicflow.session import fresh_path
from topicflow.sources.tables import Tables

NB = (NAIVE_BAYES,)


def _run(spark: SparkSession, tables_dir: str, settings: RunSettings = RunSettings()) -> TrainingRun:
    return training_run(spark, tables_dir, settings)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _checked_ratio(num: Column, den: Column, what: str) -> Column:
    """``num / den``, failing the query with a clear message when ``den`` is 0."""
    return F.when(den == 0, F.raise_error(F.lit(f"no {what}"))).otherwise(num / den)


# --------------------------------------------------------------------- single models

def _model_predictions(spark, tables_dir, name: str, probability: bool = False) -> DataFrame:
    scored = _run(spark, tables_dir).score_test((name,), probabilities=probability)
    cols = ["post_id", F.col("code").alias("true_code"),
            F.col(f"{name}_code").alias("predicted_code")]
    if probability:
        cols.append(F.col(f"{name}_probability").alias("probability"))
    return scored.select(*cols)


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial Naive Bayes on training TF-IDF; test rows with prediction and probability."""
    return _model_predictions(spark, tables_dir, NAIVE_BAYES, probability=True)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Gini tree of depth at most 10; test rows with their predicted code."""
    return _model_predictions(spark, tables_dir, "decision_tree")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded forest of 100 bootstrapped depth-10 trees; test rows with predictions."""
    return _model_predictions(spark, tables_dir, "random_forest")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised softmax regression; test rows with their predicted code."""
    return _model_predictions(spark, tables_dir, "logistic_regression")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test rows whose Naive Bayes prediction equals the true code."""
    scored = _run(spark, tables_dir).score_test(NB)
    agg = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.count(F.when(F.col("naive_bayes_code") == F.col("code"), 1))
                     .alias("n_correct"))
    return agg.select(F.lit(NAIVE_BAYES).alias("model"), "n_test", "n_correct",
                      _checked_ratio(F.col("n_correct"), F.col("n_test"), "test rows")
                      .alias("accuracy"))


# --------------------------------------------------------------------- scoring new posts

def _score_new(spark, tables_dir, names=MODEL_NAMES, probabilities=False,
               settings: RunSettings = RunSettings()) -> tuple[TrainingRun, DataFrame]:
    run = _run(spark, tables_dir, settings)
    run.fit(names)
    new = Tables(spark, tables_dir).new_posts.select("post_id", "account_id", "caption")
    return run, run.bundle.score(new, names, "caption", probabilities)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes code and probability for every new post (null for a null caption)."""
    _, scored = _score_new(spark, tables_dir, NB, probabilities=True)
    return scored.select("post_id", F.col("naive_bayes_code").alias("predicted_code"),
                         F.col("naive_bayes_probability").alias("probability"))


def naive_bayes_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new post's Naive Bayes probability for each training topic."""
    run, scored = _score_new(spark, tables_dir, NB, probabilities=True)
    rows = scored.where(F.col("caption").isNotNull())
    exploded = rows.select("post_id", F.posexplode("naive_bayes_class_probabilities")
                           .alias("pos", "probability"))
    return exploded.select("post_id", run.codec.decode(run.classes.to_code("pos"))
                           .alias("label_name"), "probability")


def low_confidence_posts(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """New posts whose Naive Bayes probability is below ``threshold``, for human review."""
    run, scored = _score_new(spark, tables_dir, NB, probabilities=True)
    rows = scored.where(F.col("caption").isNotNull()
                        & (F.col("naive_bayes_probability") < threshold))
    return rows.select("post_id", "caption",
                       run.codec.decode("naive_bayes_code").alias("predicted_name"),
                       F.col("naive_bayes_probability").alias("probability"))


def label_vs_prediction_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic shares of the training rows against Naive Bayes shares on new posts."""
    run, scored = _score_new(spark, tables_dir, NB)
    train = run.train.groupBy("code").agg(F.count(F.lit(1)).alias("n_train"))
    new = (scored.where(F.col("caption").isNotNull())
           .groupBy(F.col("naive_bayes_code").alias("code")).agg(F.count(F.lit(1)).alias("n_new")))
    # Both sides hold one row per topic code, so the join and the window are tiny.
    both = train.join(new, "code", "full")
    whole = Window.partitionBy()

    def share(c: Column) -> Column:
        return F.coalesce(c / F.sum(c).over(whole), F.lit(0.0))

    out = both.select("code", share(F.col("n_train")).alias("train_share"),
                      share(F.col("n_new")).alias("new_share"))
    return out.select(run.codec.decode("code").alias("label_name"), "train_share", "new_share",
                      (F.col("new_share") - F.col("train_share")).alias("shift"))


def account_predicted_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, its new posts' count and dominant Naive Bayes topic."""
    run, scored = _score_new(spark, tables_dir, NB)
    rows = scored.where(F.col("caption").isNotNull()).select(
        "account_id", F.col("naive_bayes_code").alias("code"))
    prof = dominant_code_profile(rows)
    accounts = Tables(spark, tables_dir).accounts.select("account_id", "handle")
    return prof.join(accounts, "account_id", "left").select(
        "account_id", "handle", "n_rows",
        run.codec.decode("dominant_code").alias("dominant_name"), "dominant_share")


def dominant_code_profile(rows: DataFrame, key: str = "account_id") -> DataFrame:
    """Per ``key``: n_rows, n_codes and the code with most rows (ties to the smaller code).

    Counts per (key, code) first, with map-side combining, so a key holding a
    large share of the rows is reduced before it reaches one task.
    """
    per_code = rows.groupBy(key, "code").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("code")).alias("neg_code")))
    prof = per_code.groupBy(key).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_codes"),
                                     best.alias("best"))
    return prof.select(key, F.col("n_rows").cast("long").alias("n_rows"),
                       F.col("n_codes").cast("long").alias("n_codes"),
                       (-F.col("best.neg_code")).cast("int").alias("dominant_code"),
                       (F.col("best.n") / F.col("n_rows")).alias("dominant_share"))


def accuracy_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes hold-out accuracy per author account."""
    scored = _run(spark, tables_dir).score_test(NB)
    per = scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("naive_bayes_code") == F.col("code"), 1)).alias("n_correct"))
    accounts = Tables(spark, tables_dir).accounts.select("account_id", "handle")
    return per.join(accounts, "account_id", "left").select(
        "account_id", "handle", "n_test", "n_correct",
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def final_topic_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new post's latest version with one topic, by a vote of the four models.

    Where names have equally many votes, the model that was right most often
    on the test rows decides among those that voted for one of them.
    """
    run = _run(spark, tables_dir)
    correct = {r.model: r.n_correct for r in comparison_of(run.score_test(MODEL_NAMES)).collect()}
    best_last = sorted(reversed(MODEL_NAMES), key=correct.get)
    new = Tables(spark, tables_dir).new_posts.select("post_id", "collected_at", "caption")
    latest = latest_per_key(new, "post_id", ["collected_at", "caption"]).select("post_id", "caption")
    named = run.bundle.with_topics(latest)
    named_by = {m: F.col(f"{m}_prediction") for m in MODEL_NAMES}
    ballots = F.array(*[F.struct(
        sum((other == own).cast("int") for other in named_by.values()).alias("votes"),
        F.lit(best_last.index(m)).alias("place"), own.alias("topic")) for m, own in named_by.items()])
    won = named.withColumn("won", F.when(F.col("caption").isNotNull(), F.array_max(ballots)))
    return won.select(*named.columns, "won.topic", F.coalesce("won.votes", F.lit(0)).alias("n_votes"))


def explain_predictions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each new post, the ``k`` terms that most favour its Naive Bayes topic over the runner-up.

    A term's pull is its weight in the caption times the difference between
    its log weights for the two topics. The log weights are joined to each
    post's terms, and only the terms in favour are gathered again by post.
    """
    run = _run(spark, tables_dir)
    bundle = run.fit(NB)
    new = Tables(spark, tables_dir).new_posts.where("caption is not null").select("post_id", "caption")
    scored = bundle.models[NAIVE_BAYES].transform(bundle.featurize(new))
    ranked = F.reverse(F.array_sort(F.transform(vector_to_array(f"{NAIVE_BAYES}_raw"), lambda x, i: F.struct(
        x.alias("score"), (-i).alias("index")))))
    posts = (scored.select(F.monotonically_increasing_id().alias("row"), "post_id", "terms", ranked.alias("ranked"))
             .withColumns({name: run.classes.to_code(-F.get("ranked", F.lit(i))["index"])
                           for i, name in enumerate(("code", "other"))}))
    thetas = (naive_bayes_parameters_of(run).groupBy("term")
              .agg(F.map_from_entries(F.collect_list(F.struct("code", "theta"))).alias("theta"))
              .join(run.featurizer.table.select("term", "idf"), "term"))
    terms = (with_term_bag(posts, "terms").select("row", "post_id", "code", "other", F.explode_outer("bag").alias("e"))
             .select("*", F.col("e.term").alias("term"))
             .join(F.broadcast(thetas) if run.featurizer.size <= BROADCAST_VOCAB_MAX else thetas, "term", "left"))
    pull = F.col("e.count") * F.col("idf") * (F.col("theta")[F.col("code")] - F.col("theta")[F.col("other")])
    # collect_list leaves out nulls, so a post without a pulling term gets empty lists.
    per_post = (terms.withColumn("pull", pull).groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("post_id", "code", "other")),
        F.slice(F.array_sort(F.collect_list(F.when(F.col("pull") > 0, F.struct(
            (-F.col("pull")).alias("minus"), "term")))), 1, k).alias("top")))
    return per_post.select(
        "post_id", run.codec.decode("code").alias("predicted_name"), run.codec.decode("other").alias("runner_up_name"),
        F.col("top.term").alias("terms"), F.transform("top.minus", lambda x: -x).alias("pulls"))


# --------------------------------------------------------------------- all four models

def evaluation_rows(run: TrainingRun) -> DataFrame:
    """Test rows with post_id (if there is one), caption, label_ and each model's ``<model>_prediction``."""
    decode = run.codec.decode
    return run.score_test().select(
        *run.ids[:1], "caption", decode("code").alias("label_"),
        *[decode(f"{m}_code").alias(f"{m}_prediction") for m in run.models])


def comparison_of(scored: DataFrame, names: Iterable[str] = MODEL_NAMES, truth: str = "code",
                  suffix: str = "_code") -> DataFrame:
    """One accuracy row per model from a table with ``truth`` and ``<model><suffix>`` columns."""
    aggs = [F.count(F.lit(1)).alias("n_test")]
    aggs += [F.count(F.when(F.col(m + suffix) == F.col(truth), 1)).alias(m) for m in names]
    agg = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(m).alias("model"), F.col(m).alias("n_correct"))
        for i, m in enumerate(names)])).alias("r")
    out = agg.select("n_test", rows).select("r.i", "r.model", "n_test", "r.n_correct")
    return out.orderBy("i").select(
        "model", "n_test", "n_correct",
        _checked_ratio(F.col("n_correct"), F.col("n_test"), "test rows").alias("accuracy"))


def train_and_evaluate_rows(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = RunSettings()) -> DataFrame:
    return evaluation_rows(_run(spark, tables_dir, settings))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of each of the four models, the data behind the accuracy chart."""
    return comparison_of(_run(spark, tables_dir).score_test(MODEL_NAMES))


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four models' predicted codes side by side, one row per test row."""
    scored = _run(spark, tables_dir).score_test(MODEL_NAMES)
    return scored.select("post_id", "caption", *[F.col(f"{m}_code") for m in MODEL_NAMES])


def _long_predictions(run: TrainingRun) -> DataFrame:
    """One row per (test row, model) with the true and predicted codes."""
    scored = run.score_test(MODEL_NAMES)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"{m}_code").alias("predicted_code"))
        for m in MODEL_NAMES])).alias("p")
    return scored.select("post_id", "code", pairs).select(
        "post_id", "code", "p.model", "p.predicted_code")


def prediction_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's numeric prediction for every test row, with its topic name."""
    run = _run(spark, tables_dir)
    return _long_predictions(run).select(
        "post_id", "model", "predicted_code",
        run.codec.decode("predicted_code").alias("predicted_name"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows counted by model, true topic and predicted topic."""
    run = _run(spark, tables_dir)
    rows = _long_predictions(run)
    return rows.groupBy("model", run.codec.decode("code").alias("true_name"),
                        run.codec.decode("predicted_code").alias("predicted_name")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per model and topic on the hold-out rows."""
    conf = confusion_matrix(spark, tables_dir)
    # Each confusion cell counts once for its true name and once for its predicted name.
    roles = F.explode(F.array(
        F.struct(F.col("true_name").alias("label_name"), F.col("n_rows").alias("support"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("true_name") == F.col("predicted_name"), F.col("n_rows"))
                 .otherwise(0).cast("long").alias("correct")),
        F.struct(F.col("predicted_name").alias("label_name"), F.lit(0).cast("long").alias("support"),
                 F.col("n_rows").alias("predicted"), F.lit(0).cast("long").alias("correct")),
    )).alias("r")
    per = conf.select("model", roles).groupBy("model", "r.label_name").agg(
        F.sum("r.support").alias("support"), F.sum("r.predicted").alias("predicted"),
        F.sum("r.correct").alias("correct"))
    p = _ratio(F.col("correct"), F.col("predicted"))
    r = _ratio(F.col("correct"), F.col("support"))
    out = per.select("model", "label_name", "support", "predicted",
                     p.alias("precision"), r.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of models gives new posts the same topic."""
    run, scored = _score_new(spark, tables_dir, MODEL_NAMES)
    rows = scored.where(F.col("caption").isNotNull())
    pairs = list(combinations(MODEL_NAMES, 2))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.when(run.codec.decode(f"{a}_code") == run.codec.decode(f"{b}_code"), 1))
             .alias(f"{a}__{b}") for a, b in pairs]
    agg = rows.agg(*aggs)
    exploded = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 F.col(f"{a}__{b}").alias("n_agree")) for i, (a, b) in enumerate(pairs)])).alias("r")
    out = agg.select("n_rows", exploded).orderBy("r.i")
    return out.select("r.model_a", "r.model_b", "n_rows", "r.n_agree",
                      _ratio(F.col("r.n_agree"), F.col("n_rows")).alias("agree_rate"))


def holdout_counts(spark: SparkSession, corpus: Corpus, sides: Mapping[int, Column],
                   models: Mapping[str, Estimator] | None = None, parallelism: int = 5) -> DataFrame:
    """Fit and test the models once for each way to cut the corpus.

    ``sides`` maps numbers to rules that give each row's side. Like MLlib's
    ``CrossValidator(parallelism=...)``, up to ``parallelism`` cuts are fitted
    at once from driver threads, so their many small jobs overlap on the
    cluster. Returns cut, n_train, model, n_test, n_correct and accuracy.
    """
    out = fresh_path(spark, "holdout-counts")

    def run_cut(number: int) -> None:
        run = TrainingRun(corpus, models=models, side=sides[number])
        try:
            run.fit(at_once=1)
            comparison_of(run.score_test(), tuple(run.models)).select(
                F.lit(number).alias("cut"), F.lit(run.featurizer.n_docs).cast("long").alias("n_train"), "*",
            ).write.parquet(f"{out}/{number}")
        finally:
            run.release()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(run_cut, sides))
    return spark.read.parquet(*[f"{out}/{number}" for number in sides])


def fold_sides(folds: int, buckets: int = 100) -> dict[int, Column]:
    """For each fold of the first ``buckets`` split buckets, a rule that tests on it and trains on the others."""
    fold = F.floor(F.col("bucket") * folds / buckets)
    return {k: F.when(F.col("bucket") < buckets, F.when(fold == k, TEST).otherwise(TRAIN)) for k in range(folds)}


def stored_corpus(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> Corpus:
    t = Tables(spark, tables_dir)
    return Corpus.of(t.posts, t.categories, t.stop_words, keep=keep).store()


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy of each model on each of ``folds`` bucket folds, refitting on the others."""
    return holdout_counts(spark, stored_corpus(spark, tables_dir), fold_sides(folds)).select(
        "model", F.col("cut").alias("fold"), "n_test", "n_correct", "accuracy")


def candidate_models() -> dict[str, Estimator]:
    """The four default models, and Naive Bayes and regression with other settings."""
    return default_models() | {
        "naive_bayes_light": NaiveBayes(smoothing=0.1), "naive_bayes_heavy": NaiveBayes(smoothing=10.0),
        "ridge_light": regularised(0.01), "ridge_heavy": regularised(0.1)}


def model_selection(spark: SparkSession, tables_dir: str, candidates: Mapping[str, Estimator] | None = None,
                    folds: int = 4, bundle_path: str | None = None) -> DataFrame:
    """Choose a model by cross-validation on the training side and measure it on the test side.

    The candidate with most correct predictions over all folds wins, the
    first of equals. It is fitted again on the whole training side, saved as a
    bundle for scoring, and only then meets the test rows.
    """
    candidates = dict(candidates or candidate_models())
    corpus, settings = stored_corpus(spark, tables_dir), RunSettings()
    counts = holdout_counts(spark, corpus, fold_sides(folds, settings.train_share), candidates)
    found = {r.model: r for r in counts.groupBy("model").agg(
        F.sum("n_test").alias("n_rows"), F.sum("n_correct").alias("n_correct")).collect()}
    winner = max(candidates, key=lambda name: found[name].n_correct)
    run = TrainingRun(corpus, settings, {winner: candidates[winner]})
    try:
        run.fit().save(bundle_path or fresh_path(spark, "selected-model"))
        measured = comparison_of(run.score_test(), (winner,)).first().accuracy
    finally:
        run.release()
    rows = [(name, found[name].n_rows, found[name].n_correct, found[name].n_correct / found[name].n_rows,
             name == winner, measured if name == winner else None) for name in candidates]
    return spark.createDataFrame(rows, "candidate string, n_rows bigint, n_correct bigint, cv_accuracy double, "
                                       "chosen boolean, test_accuracy double")


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose (non-empty) terms equal the terms of some training row."""
    run = _run(spark, tables_dir)
    rows = run.labelled.where(F.size("terms") > 0)
    # A digest of the terms is joined instead of the lists themselves.
    digest = F.sha2(F.array_join("terms", " "), 256).alias("digest")
    train = (run.train.where(F.size("terms") > 0).groupBy(digest)
             .agg(F.count(F.lit(1)).alias("n_train_matches"),
                  F.collect_set("code").alias("train_codes")))
    test = rows.where(F.col("side") != TRAIN).select("post_id", "caption", digest, "code")
    joined = test.join(train, "digest")
    return joined.select("post_id", "caption", "n_train_matches",
                         F.array_contains("train_codes", F.col("code")).alias("same_code"))


def train_and_evaluate_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train-and-evaluate rows with the Unicode token profile."""
    return train_and_evaluate_rows(spark, tables_dir, RunSettings().with_profile(UNICODE))


def model_comparison_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's hold-out accuracy with Unicode tokens beside that with ASCII tokens."""
    sides = []
    for name, settings in (("unicode", RunSettings().with_profile(UNICODE)), ("ascii", RunSettings())):
        rows = comparison_of(_run(spark, tables_dir, settings).score_test(MODEL_NAMES))
        sides.append(rows.select("model", "n_test", F.col("n_correct").alias(f"{name}_correct"),
                                 F.col("accuracy").alias(f"{name}_accuracy")))
    return sides[0].join(sides[1].drop("n_test"), "model")


def account_label_noise(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Per account, how many labels differ from the Naive Bayes prediction.

    Each row is predicted by a model fitted on the other folds, so neither it
    nor a copy of its caption vouches for its own label. All rows are summed up
    once; a fold's model comes from the sums of the others.
    """
    t, out = Tables(spark, tables_dir), fresh_path(spark, "label_noise")
    corpus = Corpus.of(t.posts, t.categories, t.stop_words)
    rows = corpus.rows.select("account_id", "code", "terms", F.floor(F.col("bucket") * folds / 100).cast("int").alias("fold"))
    rows.write.partitionBy("fold").parquet(f"{out}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    topic_sums(rows, by=("fold",)).write.parquet(f"{out}/sums")
    differs = F.col("naive_bayes_code") != F.col("code")

    def score_fold(fold: int) -> None:
        model = held_out_model(spark.read.parquet(f"{out}/sums"), fold, corpus.codec, corpus.stop_words, corpus.profile)
        scored = model.predict_features(model.featurizer.vectors(rows.where(F.col("fold") == fold)), NB, "terms")
        (scored.groupBy("account_id")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(differs, 1)).alias("n_disagree"))
         .write.parquet(f"{out}/fold-{fold}"))

    with ThreadPoolExecutor(folds) as pool:
        list(pool.map(score_fold, range(folds)))
    per = (spark.read.parquet(*(f"{out}/fold-{k}" for k in range(folds))).groupBy("account_id")
           .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_disagree").alias("n_disagree")))
    accounts = Tables(spark, tables_dir).accounts.select("account_id", "handle")
    return per.join(accounts, "account_id", "left").select(
        "account_id", "handle", "n_rows", "n_disagree", (F.col("n_disagree") / F.col("n_rows")).alias("noise_share"))


# ----------------------------------------------------------------------------- check SQL
# DuckDB statements of the Naive Bayes jobs: the model written out as formulas.

NAIVE_BAYES_SQL = f"""
select post_id, true_code, predicted_code, probability from ({sqlf.NAIVE_BAYES_TEST})
"""

ACCURACY_SQL = f"""
select 'naive_bayes' as model, count(*) as n_test,
       count(*) filter (where predicted_code = true_code) as n_correct,
       count(*) filter (where predicted_code = true_code) / count(*) as accuracy
from ({sqlf.NAIVE_BAYES_TEST})
"""

SPLIT_LEAKAGE_SQL = f"""
with lt as (select * from ({sqlf.LABELLED_TERMS}) where len(terms) > 0),
tr as (select terms, count(*) as n, list(distinct code) as codes from lt
       where side = 'train' group by terms)
select t.post_id, t.caption, tr.n as n_train_matches, list_contains(tr.codes, t.code) as same_code
from lt t join tr on t.terms = tr.terms where t.side = 'test'
"""
