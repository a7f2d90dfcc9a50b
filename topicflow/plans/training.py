"""One training run: labelled rows, hash split, frozen featuriser and fitted models.

A run is fitted once per (input folder, settings) within a Spark
application and shared by every job that needs it, so evaluating,
scoring, exporting and profiling never refit a model.

Scale notes. The labelled rows are never collected: the only values that
reach the driver are the label dictionary, the stop-word list, the codes
present on the training side and the vocabulary (all bounded by fixed
tables or by ``vocab_size``). The training vectors are laid out by a hash
of the row identity and sorted within partitions before fitting, so the
seeded bootstrap of the forest sees the same rows in the same place no
matter how the input was partitioned; they are persisted because every
classifier iterates over them many times.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.labels import ClassIndex, LabelCodec
from topicflow.functions.text import ASCII, PROFILE_STOP_LANGS, check_profile
from topicflow.functions.text import terms as terms_expr
from topicflow.operators.features import DEFAULT_VOCAB_SIZE, Featurizer
from topicflow.operators.models import (
    ModelSettings,
    TopicModels,
    default_models,
    fitted,
    needs_dense_rows,
)
from topicflow.operators.prepare import TEST, TRAIN, labelled_rows, split_bucket, split_side
from topicflow.session import file_states, fresh_path
from topicflow.sources.tables import Tables

# Columns that name a post and its author; a corpus may lack them.
ID_COLUMNS = ("post_id", "account_id")
# A stop-word list longer than this is not a stop-word list; refuse to inline it.
MAX_STOP_WORDS = 100_000
# Partitions of the training vectors hold this many rows, then more until there are
# MANY_PARTITIONS, but never more than MOST_ROWS: each partition adds its own sums over the
# vocabulary to what learners shuffle. The number of partitions follows from the rows alone,
# so seeded learners see the same layout under any cluster setting.
ROWS_PER_PARTITION = 16_384
MANY_PARTITIONS = 96
MOST_ROWS = 1 << 18
# Regression shuffles a dense gradient (topics x terms) from each partition in each of up to
# a hundred passes, so it reads the vectors in few partitions.
REGRESSION_PARTITIONS = 24
# Models that are fitted at once. Each alone leaves cores idle between its many short jobs.
PARALLEL_MODELS = 4
# Bytes of the dense copy (four for each row and term) that some tree learners make of a partition.
DENSE_PARTITION_BYTES = 512 << 20


@dataclass(frozen=True)
class RunSettings:
    """Everything that decides a run's split, features and models."""

    seed: int = 42
    train_share: int = 80
    profile: str = ASCII
    vocab_size: int = DEFAULT_VOCAB_SIZE
    models: ModelSettings = field(default_factory=ModelSettings)
    train_partitions: int | None = None
    # Boosted trees, and trees with settings that only MLlib's learner knows, hold four bytes
    # for each row and vocabulary term while they grow, so they learn from at most about this
    # many rows. Everything else uses all rows.
    tree_rows: int = 200_000

    def with_profile(self, profile: str) -> "RunSettings":
        return replace(self, profile=check_profile(profile))


def stop_word_list(stop_words: DataFrame, profile: str = ASCII) -> tuple[str, ...]:
    """The stop words a profile drops, read from a ``(word, lang)`` table."""
    langs = list(PROFILE_STOP_LANGS[check_profile(profile)])
    rows = (stop_words.where(F.col("lang").isin(langs)).select("word").distinct()
            .limit(MAX_STOP_WORDS + 1).collect())
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted(r["word"] for r in rows))


@dataclass(frozen=True)
class Corpus:
    """Labelled rows with their code, split bucket and terms, and what these were made with.

    Of the columns post_id and account_id, ``rows`` has those that the posts have.
    """

    rows: DataFrame
    codec: LabelCodec
    stop_words: tuple[str, ...]
    profile: str
    stored: bool = False

    @classmethod
    def of(cls, posts: DataFrame, categories: DataFrame, stop_words: DataFrame,
           settings: RunSettings = RunSettings(), keep: tuple[str, ...] = ()) -> "Corpus":
        codec = LabelCodec.from_table(categories)
        words = stop_word_list(stop_words, settings.profile)
        ids = tuple(c for c in ID_COLUMNS if c in posts.columns)
        rows = (labelled_rows(posts, codec, keep=ids + keep)
                .withColumn("bucket", split_bucket("caption", settings.seed))
                .withColumn("terms", terms_expr("caption", words, settings.profile)))
        return cls(rows, codec, words, settings.profile)

    def store(self) -> "Corpus":
        """Write the rows to the work folder, so that several runs share one tokenisation."""
        spark = self.rows.sparkSession
        path = fresh_path(spark, "corpus")
        self.rows.write.parquet(path)
        return replace(self, rows=spark.read.parquet(path), stored=True)


class TrainingRun:
    """A corpus cut into two sides, the featuriser and (lazily) the models.

    ``models`` maps names to unfitted MLlib classifiers, by default the four
    of ``default_models``. ``side`` gives ``train`` or ``test`` for each row of
    the corpus, or null for rows to leave out; by default the bucket decides.
    """

    def __init__(self, corpus: Corpus, settings: RunSettings = RunSettings(),
                 models: Mapping[str, Estimator] | None = None, side: Column | None = None):
        self.settings = settings
        self.models = dict(default_models(settings.models) if models is None else models)
        self.codec = corpus.codec
        self.labelled = corpus.rows.withColumn(
            "side", split_side("bucket", settings.train_share) if side is None else side)
        self.ids = [c for c in ID_COLUMNS if c in self.labelled.columns]
        self.keys = [c for c in self.ids if c == "post_id"] + ["caption_hash"]
        # The training side is read again by the vocabulary, the vectors and the
        # trees, so it is tokenised once and kept, without the caption text (a hash
        # stands in for it as a row key). The test side is a projection of the scan
        # and is recomputed when scored.
        self.train = (self.labelled.where(F.col("side") == TRAIN)
                      .withColumn("caption_hash", F.xxhash64("caption"))
                      .select(*self.keys, "code", "terms"))
        if not corpus.stored:
            self.train.persist(StorageLevel.MEMORY_AND_DISK)
        self.test = self.labelled.where(F.col("side") == TEST)
        # Row count and codes present in one pass; the code set is bounded by the dictionary.
        stats = self.train.agg(F.count(F.lit(1)).alias("n"),
                               F.collect_set("code").alias("codes")).first()
        if not stats["n"]:
            self.train.unpersist()
            raise ValueError("no training rows: cannot fit a vocabulary")
        self.featurizer = Featurizer.fit(self.train, "terms", settings.vocab_size, stats["n"])
        self.classes = ClassIndex.from_codes(stats["codes"])
        self.bundle = TopicModels(self.codec, self.classes, self.featurizer,
                                  corpus.stop_words, corpus.profile)
        self._train_vectors: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.labelled.sparkSession

    def train_vectors(self) -> DataFrame:
        """Training rows as ``(class_index, features)``, persisted and laid out repeatably."""
        if self._train_vectors is None:
            n_rows = self.featurizer.n_docs
            parts = self.settings.train_partitions or math.ceil(
                max(min(n_rows / ROWS_PER_PARTITION, MANY_PARTITIONS), n_rows / MOST_ROWS))
            rows = (self.train.repartition(parts, *self.keys)
                    .sortWithinPartitions(*self.keys, "code"))
            vectors = self.featurizer.vectors(rows, "terms", "features")
            self._train_vectors = (vectors.select(
                self.classes.to_index("code").alias("class_index"), "features",
                F.xxhash64(*self.keys).alias("pick"))
                .persist(StorageLevel.MEMORY_AND_DISK))
        return self._train_vectors

    def tree_vectors(self) -> DataFrame:
        """The training vectors for trees that need them dense: all rows, or about ``tree_rows`` picked by a hash."""
        share = self.settings.tree_rows / self.featurizer.n_docs
        vectors = self.train_vectors()
        if share < 1:
            vectors = vectors.where(F.pmod("pick", F.lit(1_000_000)) < int(share * 1_000_000))
        parts = math.ceil(4 * min(self.featurizer.n_docs, self.settings.tree_rows) * self.featurizer.size
                          / DENSE_PARTITION_BYTES)
        return vectors.repartition(parts, "pick").sortWithinPartitions("pick", "class_index")

    def fit(self, names: Iterable[str] | None = None, at_once: int = PARALLEL_MODELS) -> TopicModels:
        """Fit the named models (all by default) that are not fitted yet, up to ``at_once`` together; return the bundle."""
        missing = [name for name in dict.fromkeys(names or self.models) if name not in self.bundle.models]
        if missing:
            self.train_vectors()
            with ThreadPoolExecutor(at_once) as pool:
                self.bundle.models.update(zip(missing, pool.map(self._fitted, missing), strict=True))
        return self.bundle

    def _fitted(self, name: str) -> Model:
        model = self.models[name]
        rows = self.tree_vectors() if needs_dense_rows(model) else self.train_vectors()
        if isinstance(model, LogisticRegression):
            rows = rows.coalesce(REGRESSION_PARTITIONS)
        return fitted(name, model, rows)

    def score_test(self, names: Iterable[str] | None = None, probabilities: bool = False) -> DataFrame:
        """Test-side rows with their ids, ``caption``, ``code`` and the models' codes."""
        names = tuple(names or self.models)
        rows = self.test.select(*self.ids, "caption", "code", "terms")
        return self.fit(names).predict_features(
            self.featurizer.vectors(rows), names, probabilities=probabilities)

    def with_terms(self, terms: DataFrame) -> "TrainingRun":
        """The same sides and unfitted models, with only those vocabulary terms that ``terms`` lists."""
        run = copy.copy(self)
        run.featurizer, run._train_vectors = self.featurizer.only(terms), None
        run.bundle = replace(self.bundle, featurizer=run.featurizer, models={})
        return run

    def release(self) -> None:
        if self._train_vectors is not None:
            self._train_vectors.unpersist()
        self.train.unpersist()


def new_run(posts: DataFrame, categories: DataFrame, stop_words: DataFrame,
            settings: RunSettings = RunSettings(), models: Mapping[str, Estimator] | None = None) -> TrainingRun:
    """A run over posts that need no more than ``caption`` and ``label``."""
    return TrainingRun(Corpus.of(posts, categories, stop_words, settings), settings, models)


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(spark: SparkSession, tables_dir: str,
                 settings: RunSettings = RunSettings()) -> TrainingRun:
    """The shared run for this application, input files and settings.

    Changed, added or removed input files lead to a new run.
    """
    t = Tables(spark, tables_dir)
    files = file_states(spark, [f for table in (t.posts, t.categories, t.stop_words)
                                for f in table.inputFiles()])
    key = (spark.sparkContext.applicationId, files, settings)
    run = _RUNS.get(key)
    if run is None:
        run = new_run(t.posts, t.categories, t.stop_words, settings)
        _RUNS[key] = run
    return run
