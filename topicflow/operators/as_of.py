"""As-of joins that split a busy key over many tasks.

Both tables are dealt out together by ranges of key and time. Each range finds
the latest known row by itself. A key that goes on in the next range carries its
latest known row over the border, which takes one small row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.session import fresh_path


def with_latest_before(rows: DataFrame, known: DataFrame, key: str, time: str, name: str,
                       ties: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the latest row of ``known`` of the same key and an earlier time, as the struct ``name``.

    Of known rows at one time, the greatest by ``ties`` and then by the other
    columns counts. The struct is null if there is no earlier row, or if a row's
    key or time is null. Each of ``rows`` comes back once.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "as-of")
    others = [c for c in known.columns if c not in (key, time, *ties)]
    usable = known.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    # At one time, the rows come before what is known, so that they don't see it.
    both = (rows.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(0).alias("turn"), F.struct("*").alias("row"))
            .unionByName(usable.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(1).alias("turn"),
                                       F.struct(time, *ties, *others).alias("known")), allowMissingColumns=True))
    both.repartitionByRange("key", "time", "turn").withColumn("range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)

    # The last key of each range with its latest known row, handed on to the next range.
    ends = dealt.groupBy("range").agg(F.max(F.struct("key", "known")).alias("end")).select("range", "end.*")
    so_far = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    carried = ends.select(F.lead("range").over(Window.orderBy("range")).alias("range"), "key",
                          F.max("known").over(so_far).alias("carried"))

    before = Window.partitionBy("range", "key").orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = (dealt.withColumn("own", F.max("known").over(before)).where("turn = 0")
             .join(F.broadcast(carried), ["range", "key"], "left"))
    latest = F.when(F.col("time").isNotNull(), F.coalesce("own", "carried"))
    return found.select("row.*", latest.alias(name))
