"""Mix the sources of a corpus to target weights, with built-in functions only.

A source with the share ``p`` of all tokens gets the weight ``p ** exponent``,
normalised. An exponent of 1 keeps the shares, 0 makes all sources equal. The
exponent is narrowed down until the mixture has a wanted entropy, or until no
source is repeated more often than allowed.

The weights are realised by blocks. A hash deals each source's documents out
to ``BLOCKS`` blocks. Each pass over a source takes its blocks in another
order, and the last pass stops when the source's budget is used up. Reading
the result in the order of its pass and place mixes all sources evenly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.quality_rules import words_of

BLOCKS = 1024
MOST_REPEATS = 2.0
#: A plan of at most so many rows (about 100 bytes each) is sent to every executor; a larger one is joined by shuffle.
_SMALL_PLAN_ROWS = 500_000
_STEPS = 16


def entropy(exponent: float, log_share: Column) -> Column:
    """Entropy in nats of the mixture with this exponent, as an aggregate over sources."""
    weight = F.exp(exponent * log_share)
    return F.log(F.sum(weight)) - exponent * F.sum(log_share * weight) / F.sum(weight)


def most_repeats(exponent: float, log_share: Column) -> Column:
    """How often the smallest source is read while the largest is read once."""
    return F.exp((1 - exponent) * (F.max(log_share) - F.min(log_share)))


def find_exponent(sources: DataFrame, measure: Callable[[float, Column], Column], target: float) -> float:
    """The exponent from 0 to 1 at which a falling measure of ``sources.log_share`` meets a target.

    Each step cuts the interval into ``_STEPS`` parts and keeps one, so eight
    small aggregations give nine digits. The largest exponent is the answer
    where even that measures too much.
    """
    low, high = 0.0, 1.0
    for _ in range(8):
        width = (high - low) / _STEPS
        marks = [low + k * width for k in range(_STEPS + 1)]
        measured = sources.agg(*(measure(x, F.col("log_share")).alias(f"m{k}") for k, x in enumerate(marks))).first()
        above = [k for k, value in enumerate(measured) if value is not None and value > target]
        if not above:
            return low
        low = marks[above[-1]]
        high = min(low + width, 1.0)
    return high


def mixed(documents: DataFrame, repeats: float = MOST_REPEATS, target_entropy: float | None = None,
          budget: int | None = None, name: str = "mixing") -> DataFrame:
    """Documents repeated so that their sources have the target weights.

    The exponent follows from ``target_entropy`` (in nats) if given, else from
    ``repeats``, the most passes over any source. ``budget`` is the number of
    tokens (words) wanted; by default the largest source is read exactly once,
    which is the smallest budget that uses every document. With a smaller
    budget, sources are read in part.

    Adds the struct ``name`` with pass (from 1) and place, which replaces a
    column of that name. A null source is a source of its own. Documents
    without words count as one token. A block is taken or left as a whole, so a source
    misses its budget by half a block at most.
    """
    rows = (documents.drop(name).select(F.struct("*").alias("row"), F.col("source").alias("source"), F.col("text").alias("text"))
            .withColumn("block", F.pmod(F.xxhash64("row.doc_id", F.lit(1)), F.lit(BLOCKS))))
    blocks = (rows.groupBy("source", "block").agg(F.sum(F.greatest(F.size(words_of(F.col("text"))), F.lit(1))).alias("tokens"))
              .persist())
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = sources.agg(F.sum("source_tokens"), F.max("source_tokens"), F.count("*")).first()
    if not total[0]:
        return documents.drop(name).withColumn(name, F.struct(F.lit(1).alias("pass"), F.lit(0).cast("bigint").alias("place")))
    shared = sources.withColumn("log_share", F.log(F.col("source_tokens") / F.lit(total[0])))
    exponent = (find_exponent(shared, most_repeats, repeats) if target_entropy is None
                else find_exponent(shared, entropy, target_entropy))
    weights = shared.withColumn("weight", F.exp(exponent * F.col("log_share")))
    norm, largest = weights.agg(F.sum("weight"), F.max("weight")).first()
    tokens = total[1] * norm / largest if budget is None else budget
    plan = block_plan(blocks, weights.withColumn("passes", F.round(
        F.lit(tokens) * F.col("weight") / F.lit(norm) / F.col("source_tokens"), 9)))
    if total[2] * BLOCKS <= _SMALL_PLAN_ROWS:
        plan = F.broadcast(plan)
    key = F.struct("source", "block")
    chosen = rows.withColumn("key", key).drop("source", "block", "text").join(
        plan.select(key.alias("planned"), "copies"), F.col("key").eqNullSafe(F.col("planned")))
    repeated = chosen.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("pass"))
    return repeated.select("row", F.struct("pass", F.xxhash64("key", "pass").alias("place")).alias(name)).select("row.*", name)


def block_plan(blocks: DataFrame, passes: DataFrame) -> DataFrame:
    """How often each block is read: once in every full pass, and in the last one if it comes before the budget's end."""
    ordered = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", "full"), "block")
    known = blocks.withColumnRenamed("source", "of").join(passes, F.col("of").eqNullSafe(F.col("source")))
    return (known.withColumn("full", F.floor("passes").cast("int"))
            .withColumn("before", F.sum("tokens").over(ordered) - F.col("tokens") / 2)
            .withColumn("copies", F.col("full") + (
                F.col("before") <= (F.col("passes") - F.col("full")) * F.col("source_tokens")).cast("int"))
            .where("copies > 0").select("source", "block", "copies"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a document in the mixture, with its source, pass and place."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixed(documents).select("doc_id", "source", "mixing.pass", "mixing.place")
