"""Topic classifiers, four by default, and the bundle that scores new text with them.

A ``TopicModels`` bundle holds everything scoring needs: the label codec,
the dense class index of the training codes, the frozen featuriser and the
fitted MLlib models. Scoring chains the models' ``transform`` calls over
one featurised table, so all predictions land on the same row with no
join; each model writes to its own prediction, raw-score and probability
columns. Nothing is refitted after training, and a saved bundle reloads
in a fresh session without any fit.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.labels import ClassIndex, LabelCodec
from topicflow.functions.text import terms as terms_expr
from topicflow.operators.features import DEFAULT_VOCAB_SIZE, Featurizer
from topicflow.operators.sparse_trees import can_grow, grown

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
NAIVE_BAYES = "naive_bayes"
LOGISTIC_REGRESSION = "logistic_regression"
MODEL_NAMES = (DECISION_TREE, RANDOM_FOREST, NAIVE_BAYES, LOGISTIC_REGRESSION)



def needs_dense_rows(model: Estimator) -> bool:
    """Whether fitting ``model`` holds a dense copy of its training rows."""
    return isinstance(model, (DecisionTreeClassifier, RandomForestClassifier, GBTClassifier)) and not can_grow(model)


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the four classifiers (the original job's values)."""

    seed: int = 42
    tree_depth: int = 10
    max_bins: int = 32
    forest_trees: int = 100
    smoothing: float = 1.0
    lr_max_iter: int = 100
    lr_tol: float = 1e-6


def default_models(settings: ModelSettings = ModelSettings()) -> dict[str, Estimator]:
    """The four classifiers by name, unfitted."""
    tree = dict(maxDepth=settings.tree_depth, maxBins=settings.max_bins, impurity="gini", seed=settings.seed)
    return {
        DECISION_TREE: DecisionTreeClassifier(minInstancesPerNode=1, minInfoGain=0.0, **tree),
        RANDOM_FOREST: RandomForestClassifier(numTrees=settings.forest_trees, featureSubsetStrategy="auto",
                                              bootstrap=True, subsamplingRate=1.0, **tree),
        NAIVE_BAYES: NaiveBayes(modelType="multinomial", smoothing=settings.smoothing),
        LOGISTIC_REGRESSION: logistic_regression(0.0, settings),
    }


def logistic_regression(penalty: float, settings: ModelSettings = ModelSettings()) -> LogisticRegression:
    """Softmax regression with an L2 penalty."""
    return LogisticRegression(maxIter=settings.lr_max_iter, regParam=penalty, elasticNetParam=0.0,
                              tol=settings.lr_tol, family="auto", fitIntercept=True, standardization=True)


def fitted(name: str, model: Estimator, rows: DataFrame) -> Model:
    """Fit any MLlib classifier on ``features`` and ``class_index``; it will write to ``<name>_...`` columns.

    Trees and forests grow from the sparse features where their settings allow it.
    """
    if not name.isidentifier():
        raise ValueError(f"a model's name is part of column names and can't be {name!r}")
    columns = {"featuresCol": "features", "labelCol": "class_index", "predictionCol": f"{name}_index",
               "rawPredictionCol": f"{name}_raw", "probabilityCol": f"{name}_prob"}
    columns = {model.getParam(k): v for k, v in columns.items() if model.hasParam(k)}
    return grown(model.copy(columns), rows) if can_grow(model) else model.fit(rows, columns)


@dataclass
class TopicModels:
    """A fitted featuriser, label mapping and classifiers, ready to score."""

    codec: LabelCodec
    classes: ClassIndex
    featurizer: Featurizer
    stop_words: tuple[str, ...]
    profile: str
    models: dict = field(default_factory=dict)

    def terms(self, text: str = "caption"):
        return terms_expr(text, self.stop_words, self.profile)

    def featurize(self, rows: DataFrame, text: str = "caption") -> DataFrame:
        """Add ``terms`` and the sparse ``features`` vector to ``rows``."""
        with_terms = rows.withColumn("terms", self.terms(text))
        return self.featurizer.vectors(with_terms, "terms", "features")

    def predict_features(self, featurized: DataFrame, names=MODEL_NAMES,
                         text: str = "caption", probabilities: bool = False) -> DataFrame:
        """Chain each model over ``featurized``, adding ``<name>_code`` (and probability).

        Rows whose text is null keep null predictions.
        """
        out = featurized
        for name in names:
            out = self.models[name].transform(out)
        present = F.col(text).isNotNull()
        added = []
        for name in names:
            code = F.when(present, self.classes.to_code(f"{name}_index"))
            added.append(code.alias(f"{name}_code"))
            if probabilities:
                prob = F.when(present, F.array_max(vector_to_array(F.col(f"{name}_prob"))))
                added.append(prob.alias(f"{name}_probability"))
                added.append(F.when(present, vector_to_array(F.col(f"{name}_prob")))
                             .alias(f"{name}_class_probabilities"))
        drop = ["features", "terms"]
        for name in names:
            drop += [f"{name}_index", f"{name}_raw", f"{name}_prob"]
        return out.select(*[c for c in featurized.columns if c not in drop], *added)

    def score(self, rows: DataFrame, names=MODEL_NAMES, text: str = "caption",
              probabilities: bool = False) -> DataFrame:
        """``rows`` plus one ``<name>_code`` column per model; one output row per input row."""
        missing = [n for n in names if n not in self.models]
        if missing:
            raise ValueError(f"models not fitted: {missing}")
        return self.predict_features(self.featurize(rows, text), names, text, probabilities)

    def with_topics(self, rows: DataFrame, names: Iterable[str] = MODEL_NAMES) -> DataFrame:
        """``rows`` (with a ``caption``) plus one ``<name>_prediction`` topic name per model."""
        scored = self.score(rows, names)
        return scored.select(*rows.columns, *[
            self.codec.decode(f"{m}_code").alias(f"{m}_prediction") for m in names])

    # ------------------------------------------------------------------ persistence
    def save(self, path: str) -> None:
        """Write vocabulary, label mapping, settings and every model under a new ``path``.

        Fails if ``path`` already holds a bundle; nothing existing is replaced.
        """
        spark = self.featurizer.table.sparkSession
        meta = {
            "codec": {"names": [list(p) for p in self.codec.names],
                      "fallback_code": self.codec.fallback_code,
                      "fallback_name": self.codec.fallback_name},
            "classes": list(self.classes.codes),
            "stop_words": list(self.stop_words),
            "profile": self.profile,
            "n_docs": self.featurizer.n_docs,
            "vocab_size": self.featurizer.vocab_size,
            "models": list(self.models),
        }
        (spark.createDataFrame([(json.dumps(meta),)], "value string")
         .coalesce(1).write.mode("errorifexists").text(f"{path}/meta"))
        (self.featurizer.table.select("term", "term_index", "term_count", "doc_freq", "idf")
         .write.mode("errorifexists").parquet(f"{path}/vocabulary"))
        PipelineModel(list(self.models.values())).save(f"{path}/models")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModels":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        codec = LabelCodec(tuple((int(c), n) for c, n in meta["codec"]["names"]),
                           meta["codec"]["fallback_code"], meta["codec"]["fallback_name"])
        featurizer = Featurizer.from_table(spark.read.parquet(f"{path}/vocabulary"),
                                           meta["n_docs"], meta.get("vocab_size",
                                                                    DEFAULT_VOCAB_SIZE))
        models = dict(zip(meta["models"], PipelineModel.load(f"{path}/models").stages, strict=True))
        return cls(codec, ClassIndex(tuple(meta["classes"])), featurizer,
                   tuple(meta["stop_words"]), meta["profile"], models)
