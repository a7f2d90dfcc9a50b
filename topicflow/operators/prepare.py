"""Row selection before training: complete rows, labelled rows, split, dedupe.

All steps are projections, filters or one keyed aggregation, so Catalyst
pushes the null filters into the Parquet scan and the split costs nothing
beyond a hash per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.labels import LabelCodec
from topicflow.session import fresh_path

TRAIN = "train"
TEST = "test"


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every listed column (all columns by default)."""
    return df.na.drop(how="any", subset=columns)


def labelled_rows(posts: DataFrame, codec: LabelCodec, text: str = "caption",
                  label: str = "label", keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Posts with both text and label present, with their topic ``code``.

    Nulls in other columns do not matter; empty captions and unknown labels
    stay (the latter as the fallback code). Repeats are kept.
    """
    cols = [*keep, text]
    return (posts.where(F.col(text).isNotNull() & F.col(label).isNotNull())
            .select(*cols, codec.encode(label).alias("code")))


def split_bucket(text: Column | str, seed: int = 42) -> Column:
    """Bucket 0..99 from the first 8 hex digits of md5('<seed>:' + text).

    Equal texts always share a bucket, so exact copies never straddle the
    split, and the result depends neither on row order nor partitioning.
    """
    t = F.col(text) if isinstance(text, str) else text
    digest = F.md5(F.concat(F.lit(f"{seed}:"), t))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_side(bucket: Column | str, train_share: int = 80) -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(b < train_share, F.lit(TRAIN)).otherwise(F.lit(TEST))


def with_split(df: DataFrame, text: str = "caption", seed: int = 42,
               train_share: int = 80) -> DataFrame:
    """Add ``bucket`` and ``side`` columns (train when bucket < ``train_share``)."""
    return (df.withColumn("bucket", split_bucket(text, seed))
            .withColumn("side", split_side("bucket", train_share)))


def latest_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per ``key``: the greatest row by the columns ``order_by``, then by the others.

    Implemented as a ``max`` over a struct of the row, which Spark aggregates
    partially before the shuffle, so a key with millions of rows never gathers
    in one task. Null sorts first, strings by code point.
    """
    others = [c for c in df.columns if c != key and c not in order_by]
    row = F.max(F.struct(*order_by, *others)).alias("_row")
    return df.groupBy(key).agg(row).select(key, "_row.*").select(*df.columns)


def dedupe_latest(posts: DataFrame, tie_column: str = "label") -> DataFrame:
    """One current row per post: latest ``collected_at``; ties to the greatest tie column.

    Exact repeats collapse to one row.
    """
    return latest_per_key(posts, "post_id", ["collected_at", tie_column])


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, which must leave no ties, without sorting them in one task.

    Rows are dealt out by range and written to the work folder; each range
    is numbered on its own, from where the ranges before it end.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "ranges")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    sizes = sorted(dealt.groupBy("_range").count().collect())
    starts = spark.createDataFrame([(part, sum(n for _, n in sizes[:k])) for k, (part, _) in enumerate(sizes)],
                                   "_range int, _start bigint")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + place)
            .drop("_range", "_start"))


QUARANTINE_REASONS = ("null_caption", "blank_caption", "null_label", "unknown_label")


def quarantine_reason(codec: LabelCodec, text: str = "caption", label: str = "label") -> Column:
    """The first failed check of a labelled row, or null when it is usable."""
    t, lab = F.col(text), F.col(label)
    return (F.when(t.isNull(), F.lit("null_caption"))
            .when(F.regexp_like(t, F.lit("\\A\\p{IsWhite_Space}*\\z")), F.lit("blank_caption"))
            .when(lab.isNull(), F.lit("null_label"))
            .when(codec.encode(lab) == F.lit(codec.fallback_code), F.lit("unknown_label")))
