"""TF-IDF features: vocabulary, document frequencies, weights and vectors.

The featuriser is fitted on training rows only and then frozen:

* **Vocabulary.** Terms and the rows that have them are counted with
  map-side partial aggregation: one shuffle of at most one record per
  distinct term per partition. Terms are ranked by total count
  descending, then by term (code-point order), so indices never depend on
  partitioning. A count of terms per level of frequency comes first, so
  that rare terms never reach the final sort.
* **IDF.** ``ln((N + 1) / (doc_freq + 1))`` with N the training rows.
* **Relational form.** ``(row, term_index, count, weight)`` rows come from
  per-row bags (see ``with_term_bag``) joined to the vocabulary, which is broadcast only
  when its size bound (``vocab_size``) is small enough, else shuffled.
* **Vectors.** MLlib's ``CountVectorizerModel`` built from the frozen
  vocabulary plus an element-wise IDF product give the sparse vectors the
  classifiers consume, computed per row with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.text import with_term_bag
from topicflow.session import fresh_path

DEFAULT_VOCAB_SIZE = 1 << 18
# Vocabularies up to this many terms are broadcast to the scan side of a join.
BROADCAST_VOCAB_MAX = 1 << 20
# Vocabularies up to this many terms may be held by the driver to build MLlib vectors.
DRIVER_VOCAB_MAX = 1 << 22


def _bag_entries(bagged: DataFrame, keep: list[str]) -> DataFrame:
    """One row per bag entry as column ``e``.

    ``explode_outer`` plus a null filter rather than ``explode``: for
    ``explode`` Catalyst infers a ``size(bag) > 0`` filter that would compute
    each row's bag a second time.
    """
    return (bagged.select(*keep, F.explode_outer("bag").alias("e"))
            .where(F.col("e").isNotNull()))


def term_stats(rows: DataFrame, terms_column: str = "terms", by: tuple[str, ...] = (), count_rows: bool = False) -> DataFrame:
    """``(*by, term, term_count, doc_freq)`` over all rows' term lists.

    Each row passes on its whole list and its distinct terms; counting both
    takes less than half the time of building a bag for each row. With
    ``count_rows``, a null term has the number of rows as its ``doc_freq``.
    """
    distinct = F.array_distinct(terms_column)
    if count_rows:
        distinct = F.concat(distinct, F.array(F.lit(None).cast("string")))
    lists = rows.select(*by, F.posexplode_outer(F.array(terms_column, distinct)).alias("once", "list"))
    return (lists.select(*by, "once", F.explode("list").alias("term")).groupBy(*by, "term")
            .agg(F.count_if(F.col("once") == 0).alias("term_count"), F.count_if(F.col("once") == 1).alias("doc_freq")))


def top_terms(stats: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms of ``stats`` with their rank as ``term_index``.

    Columns: term, term_index, term_count, doc_freq.
    """
    if vocab_size <= 0:
        raise ValueError("vocab_size must be positive")
    order = [F.desc("term_count"), F.asc("term")]
    path = fresh_path(stats.sparkSession, "term-stats")
    stats.write.parquet(path)
    stats = stats.sparkSession.read.parquet(path)
    # A few hundred levels of frequency tell which terms can't be among the top ones,
    # so that the final sort gets little more than ``vocab_size`` terms.
    levels = (stats.groupBy(F.floor(F.log2("term_count") * 8).alias("level"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("term_count").alias("least")).collect())
    least, n = 0, 0
    for level in sorted(levels, key=lambda r: -r.least):
        if n < vocab_size:
            least, n = level.least, n + level.n
    top = stats.where(F.col("term_count") >= least).orderBy(*order).limit(vocab_size)
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    return (top.withColumn("term_index", rank.cast("int"))
            .select("term", "term_index", "term_count", "doc_freq"))


def idf_column(doc_freq: str, n_docs: int):
    return F.ln((F.lit(n_docs) + 1.0) / (F.col(doc_freq) + 1.0))


@dataclass
class Featurizer:
    """A frozen vocabulary with IDF weights, applicable to any table of term lists."""

    table: DataFrame            # term, term_index, term_count, doc_freq, idf
    terms: list[str]            # vocabulary in index order
    idf: list[float]            # weight per index
    n_docs: int
    vocab_size: int = DEFAULT_VOCAB_SIZE
    _vector_models: dict = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, train: DataFrame, terms_column: str = "terms",
            vocab_size: int = DEFAULT_VOCAB_SIZE, n_docs: int | None = None) -> "Featurizer":
        """Fit on ``train`` (``n_docs`` is its row count, counted here when not given)."""
        n_docs = train.count() if n_docs is None else n_docs
        if n_docs == 0:
            raise ValueError("no training rows: cannot fit a vocabulary")
        return cls.of_stats(term_stats(train, terms_column), n_docs, vocab_size)

    @classmethod
    def of_stats(cls, stats: DataFrame, n_docs: int, vocab_size: int = DEFAULT_VOCAB_SIZE) -> "Featurizer":
        """Fit on the ``term_stats`` of ``n_docs`` rows."""
        if vocab_size > DRIVER_VOCAB_MAX:
            raise ValueError(f"vocab_size above {DRIVER_VOCAB_MAX} is not supported")
        spark, vocab = stats.sparkSession, top_terms(stats, vocab_size)
        # Written once and read from there, so later changes of the input can't reach it.
        path = fresh_path(spark, "vocabulary")
        vocab.withColumn("idf", idf_column("doc_freq", n_docs)).write.parquet(path)
        vocab = spark.read.parquet(path)
        rows = vocab.orderBy("term_index").select("term", "idf").collect()
        if not rows:
            raise ValueError("the training rows hold no term: cannot fit a vocabulary")
        return cls(vocab, [r["term"] for r in rows], [float(r["idf"]) for r in rows],
                   n_docs, vocab_size)

    @classmethod
    def from_table(cls, table: DataFrame, n_docs: int,
                   vocab_size: int = DEFAULT_VOCAB_SIZE) -> "Featurizer":
        """Rebuild from a saved vocabulary table (term, term_index, ..., idf)."""
        table = table.persist()
        rows = table.orderBy("term_index").select("term", "idf").collect()
        return cls(table, [r["term"] for r in rows], [float(r["idf"]) for r in rows],
                   n_docs, vocab_size)

    def only(self, terms: DataFrame) -> "Featurizer":
        """The same weights for the vocabulary terms that ``terms`` lists, numbered anew in the same order."""
        rank = (F.row_number().over(Window.orderBy("term_index")) - 1).cast("int")
        spark, path = self.table.sparkSession, fresh_path(self.table.sparkSession, "vocabulary")
        kept = self.table.join(terms.select("term"), "term", "left_semi")
        kept.withColumn("term_index", rank).select(*self.table.columns).write.parquet(path)
        return Featurizer.from_table(spark.read.parquet(path), self.n_docs, self.vocab_size)

    @property
    def size(self) -> int:
        return len(self.terms)

    def _vocab_side(self) -> DataFrame:
        side = self.table.select("term", "term_index", "idf")
        return F.broadcast(side) if self.size <= BROADCAST_VOCAB_MAX else side

    def entries(self, rows: DataFrame, keep: list[str], terms_column: str = "terms") -> DataFrame:
        """Relational sparse features: ``keep`` columns, term_index, count, weight.

        One row per (input row, vocabulary term in its terms); rows without a
        known term produce nothing.
        """
        bagged = with_term_bag(rows.select(*keep, terms_column), terms_column)
        exploded = _bag_entries(bagged, keep).select(
            *keep, F.col("e.term").alias("term"), F.col("e.count").alias("count"))
        joined = exploded.join(self._vocab_side(), "term")
        return joined.select(*keep, "term_index", "count",
                             (F.col("count") * F.col("idf")).alias("weight"))

    def vector_model(self, terms_column: str = "terms", out: str = "features") -> PipelineModel:
        """MLlib stages that map a term list to its sparse TF-IDF vector."""
        key = (terms_column, out)
        if key not in self._vector_models:
            # ``from_vocabulary`` passes one term at a time to the JVM: 8 seconds for 100,000 terms.
            jvm = self.table.sparkSession.sparkContext._jvm
            terms = jvm.java.util.regex.Pattern.compile("\0").split("\0".join(self.terms))
            counts = (CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms))
                      .setInputCol(terms_column).setOutputCol("__term_counts"))
            weights = ElementwiseProduct(scalingVec=Vectors.dense(self.idf),
                                         inputCol="__term_counts", outputCol=out)
            self._vector_models[key] = PipelineModel([counts, weights])
        return self._vector_models[key]

    def vectors(self, rows: DataFrame, terms_column: str = "terms",
                out: str = "features") -> DataFrame:
        """Add the sparse TF-IDF vector ``out``; a null term list counts as empty."""
        safe = f"__{terms_column}_or_empty"
        staged = rows.withColumn(safe, F.coalesce(
            F.col(terms_column), F.array().cast("array<string>")))
        model = self.vector_model(safe, out)
        return model.transform(staged).drop(safe, "__term_counts")

    def with_known_count(self, rows: DataFrame, terms_column: str = "terms", out: str = "n_known") -> DataFrame:
        """Add how many of a row's terms are in the vocabulary (null for a null list)."""
        safe = f"__{terms_column}_or_empty"
        staged = rows.withColumn(safe, F.coalesce(terms_column, F.array().cast("array<string>")))
        counts = F.unwrap_udt(F.col("__term_counts"))["values"]
        known = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n).cast("long")
        return (self.vector_model(safe, "features").stages[0].transform(staged)
                .withColumn(out, F.when(F.col(terms_column).isNotNull(), known))
                .drop(safe, "__term_counts"))
