"""Label and row-quality jobs over the labelled ``posts`` table.

Grouped counts use Spark's partial aggregation, so a hot key (one account
or one template caption holding a third of the rows) is combined on the
map side and never lands whole in one task. Distinct counts are planned
as two-stage aggregations keyed first by (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.labels import LabelCodec
from topicflow.operators import prepare
from topicflow.plans import sql_fragments as sqlf
from topicflow.session import fresh_path
from topicflow.sources.tables import Tables


def _codec(t: Tables) -> LabelCodec:
    return LabelCodec.from_table(t.categories)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posts row's raw label with its topic code and float training target."""
    t = Tables(spark, tables_dir)
    code = _codec(t).encode("label")
    return t.posts.select("post_id", "label", code.alias("code"),
                          code.cast("double").alias("label_"))


def label_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's code cast to the floating-point training target ``label_``."""
    t = Tables(spark, tables_dir)
    rows = prepare.labelled_rows(t.posts, _codec(t))
    return rows.select("post_id", "code", F.col("code").cast("double").alias("label_"))


def label_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posts row's label mapped to its code and back to the dictionary name."""
    t = Tables(spark, tables_dir)
    codec = _codec(t)
    return t.posts.select("post_id", "label", codec.decode(codec.encode("label")).alias("label_name"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts rows with no null in any column, as the original job filtered before splitting."""
    return prepare.drop_incomplete(Tables(spark, tables_dir).posts)


def select_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows (caption and label present) projected to id, caption and code."""
    t = Tables(spark, tables_dir)
    return prepare.labelled_rows(t.posts, _codec(t)).select("post_id", "caption", "code")


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each labelled row's hash bucket and side (train below 80)."""
    t = Tables(spark, tables_dir)
    rows = prepare.with_split(prepare.labelled_rows(t.posts, _codec(t)), "caption", seed)
    return rows.select("post_id", "bucket", "side")


def label_distribution(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Labelled rows per side and topic name."""
    t = Tables(spark, tables_dir)
    codec = _codec(t)
    rows = prepare.with_split(prepare.labelled_rows(t.posts, codec), "caption", seed)
    return (rows.groupBy("side", codec.decode("code").alias("label_name"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def raw_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label values that fall to the fallback topic, with rows and distinct posts."""
    t = Tables(spark, tables_dir)
    codec = _codec(t)
    fallback = t.posts.where(codec.encode("label") == F.lit(codec.fallback_code))
    return fallback.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.countDistinct("post_id").alias("n_posts"))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str,
                            accepted_path: str | None = None,
                            quarantine_path: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Check every posts row; write accepted rows and quarantined rows with their reason.

    Returns ``post_id, collected_at, reason`` for every row (reason null when
    accepted), read back from the two written tables. Paths default to new
    folders under the work folder; ``mode`` is the Spark save mode used for
    both tables, so replacing existing tables is the caller's explicit choice.
    """
    t = Tables(spark, tables_dir)
    checked = t.posts.withColumn("reason", prepare.quarantine_reason(_codec(t)))
    accepted_path = accepted_path or fresh_path(spark, "accepted_posts")
    quarantine_path = quarantine_path or fresh_path(spark, "quarantined_posts")
    checked.where(F.col("reason").isNull()).drop("reason") \
        .write.mode(mode).parquet(accepted_path)
    checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    accepted = spark.read.parquet(accepted_path)
    quarantined = spark.read.parquet(quarantine_path)
    return (accepted.select("post_id", "collected_at", F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select("post_id", "collected_at", "reason")))


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per post: the latest fetch, ties to the label sorting last."""
    return prepare.dedupe_latest(Tables(spark, tables_dir).posts, "label")


def majority_baseline(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy on the test side of always predicting the most frequent training code."""
    t = Tables(spark, tables_dir)
    codec = _codec(t)
    rows = prepare.with_split(prepare.labelled_rows(t.posts, codec), "caption", seed)
    top = (rows.where(F.col("side") == prepare.TRAIN).groupBy("code").count()
           .orderBy(F.desc("count"), F.asc("code")).first())
    if top is None:
        raise ValueError("no training rows")
    majority = int(top["code"])
    test = rows.where(F.col("side") == prepare.TEST)
    agg = test.agg(F.count(F.lit(1)).alias("n_test"),
                   F.sum((F.col("code") == majority).cast("long")).alias("n_correct"))
    return agg.select(F.lit(majority).cast("int").alias("code"),
                      F.lit(codec.name_of(majority)).alias("label_name"),
                      "n_test", F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
                      (F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions whose labelled rows carry two or more distinct codes."""
    t = Tables(spark, tables_dir)
    rows = prepare.labelled_rows(t.posts, _codec(t))
    grouped = rows.groupBy("caption").agg(F.sort_array(F.collect_set("code")).alias("codes"),
                                          F.count(F.lit(1)).alias("n_rows"))
    return grouped.where(F.size("codes") >= 2)


def duplicate_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions found in two or more posts rows, with distinct posts, accounts and codes."""
    t = Tables(spark, tables_dir)
    codec = _codec(t)
    rows = t.posts.where(F.col("caption").isNotNull()).select(
        "caption", "post_id", "account_id",
        F.when(F.col("label").isNotNull(), codec.encode("label")).alias("code"))
    # Grouped by a digest: the distinct counts copy each row's key, but its caption only once.
    grouped = rows.groupBy(F.sha2("caption", 256).alias("digest")).agg(
        F.first("caption").alias("caption"),
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("post_id").alias("n_posts"),
        F.countDistinct("account_id").alias("n_accounts"), F.countDistinct("code").alias("n_codes"))
    return grouped.where(F.col("n_rows") >= 2).drop("digest")


# ----------------------------------------------------------------------------- check SQL
# DuckDB statements of what the jobs above return, over views named after the tables.

LABEL_ENCODE_SQL = f"""
select post_id, label, {sqlf.code_of('label')} as code, {sqlf.code_of('label')}::double as label_
from posts
"""

LABEL_CAST_SQL = f"""
select post_id, {sqlf.code_of('label')} as code, {sqlf.code_of('label')}::double as label_
from posts where caption is not null and label is not null
"""

LABEL_DECODE_SQL = f"""
select post_id, label, {sqlf.name_of(sqlf.code_of('label'))} as label_name from posts
"""

DROP_INCOMPLETE_SQL = """
select * from posts
where post_id is not null and account_id is not null and posted_at is not null
  and collected_at is not null and media_type is not null and location is not null
  and caption is not null and label is not null
"""

SELECT_MODEL_INPUT_SQL = f"""
select post_id, caption, {sqlf.code_of('label')} as code
from posts where caption is not null and label is not null
"""

TRAIN_TEST_SPLIT_SQL = f"""
select post_id, {sqlf.split_bucket('caption')} as bucket,
       case when {sqlf.split_bucket('caption')} < 80 then 'train' else 'test' end as side
from posts where caption is not null and label is not null
"""

LABEL_DISTRIBUTION_SQL = f"""
with s as (
  select case when {sqlf.split_bucket('caption')} < 80 then 'train' else 'test' end as side,
         {sqlf.code_of('label')} as code
  from posts where caption is not null and label is not null)
select side, {sqlf.name_of('s.code')} as label_name, count(*) as n_rows from s group by side, code
"""

RAW_LABEL_AUDIT_SQL = f"""
select label, count(*) as n_rows, count(distinct post_id) as n_posts
from posts where {sqlf.code_of('label')} = 0 group by label
"""

DEDUPE_POSTS_SQL = """
select post_id, account_id, posted_at, collected_at, media_type, location, caption, label
from (select *, row_number() over (
        partition by post_id
        order by collected_at desc, label desc nulls last, account_id desc nulls last,
                 posted_at desc nulls last, media_type desc nulls last,
                 location desc nulls last, caption desc nulls last) as r
      from posts)
where r = 1
"""

MAJORITY_BASELINE_SQL = f"""
with s as (
  select case when {sqlf.split_bucket('caption')} < 80 then 'train' else 'test' end as side,
         {sqlf.code_of('label')} as code
  from posts where caption is not null and label is not null),
m as (select code from s where side = 'train' group by code
      order by count(*) desc, code limit 1)
select m.code, {sqlf.name_of('m.code')} as label_name, count(*) as n_test,
       count(*) filter (where s.code = m.code) as n_correct,
       count(*) filter (where s.code = m.code) / count(*) as accuracy
from s cross join m where s.side = 'test' group by m.code
"""

CONFLICTING_LABELS_SQL = f"""
with s as (select caption, {sqlf.code_of('label')} as code
           from posts where caption is not null and label is not null)
select caption, list_sort(list(distinct code)) as codes, count(*) as n_rows
from s group by caption having count(distinct code) >= 2
"""

DUPLICATE_CAPTIONS_SQL = f"""
select caption, count(*) as n_rows, count(distinct post_id) as n_posts,
       count(distinct account_id) as n_accounts,
       count(distinct case when label is not null then {sqlf.code_of('label')} end) as n_codes
from posts where caption is not null group by caption having count(*) >= 2
"""
