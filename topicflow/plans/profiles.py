"""Profiling jobs: accounts, topics over time, arrival delays and text statistics.

These describe the data the classifiers learn from and score. Every job is
one or two keyed aggregations with map-side combining; sketches
(HyperLogLog distinct counts, approximate percentiles and frequent-item
summaries) keep per-group state bounded however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.labels import LabelCodec
from topicflow.functions.text import ASCII
from topicflow.functions.text import terms as terms_expr
from topicflow.functions.time import utc_day, whole_days_between
from topicflow.operators.prepare import labelled_rows
from topicflow.plans import sql_fragments as sqlf
from topicflow.plans.modelling import dominant_code_profile
from topicflow.plans.training import stop_word_list
from topicflow.sources.tables import Tables

def _labelled_terms(t: Tables) -> tuple[LabelCodec, DataFrame]:
    codec = LabelCodec.from_table(t.categories)
    words = stop_word_list(t.stop_words, ASCII)
    rows = labelled_rows(t.posts, codec).withColumn("terms", terms_expr("caption", words, ASCII))
    return codec, rows


def account_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, its labelled rows, distinct topics and dominant topic."""
    t = Tables(spark, tables_dir)
    codec = LabelCodec.from_table(t.categories)
    rows = labelled_rows(t.posts, codec, keep=("account_id",))
    prof = dominant_code_profile(rows.select("account_id", "code"))
    accounts = t.accounts.select("account_id", "handle")
    return prof.join(accounts, "account_id", "left").select(
        "account_id", "handle", "n_rows", codec.decode("dominant_code").alias("dominant_name"),
        "dominant_share", "n_codes")


def daily_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts per UTC day of posting and topic."""
    t = Tables(spark, tables_dir)
    codec = LabelCodec.from_table(t.categories)
    rows = labelled_rows(t.posts, codec, keep=("posted_at",)).where(F.col("posted_at").isNotNull())
    return rows.groupBy(utc_day("posted_at").alias("day"), codec.decode("code").alias("label_name")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and whole days between posting and collection."""
    t = Tables(spark, tables_dir)

    def delays(df: DataFrame, source: str) -> DataFrame:
        rows = df.where(F.col("posted_at").isNotNull())
        return rows.select(F.lit(source).alias("source"),
                           whole_days_between("posted_at", "collected_at").alias("delay_days"))

    both = delays(t.posts, "posts").unionByName(delays(t.new_posts, "new_posts"))
    return both.groupBy("source", "delay_days").agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, authors missing from ``accounts`` with their rows and distinct posts.

    Counting is a keyed aggregation per (table, account); Catalyst applies the
    anti join against ``accounts`` before it, as a broadcast when ``accounts``
    is small and otherwise as a shuffle join whose hot keys AQE splits.
    """
    t = Tables(spark, tables_dir)
    per = (t.posts.select(F.lit("posts").alias("source"), "account_id", "post_id")
           .unionByName(t.new_posts.select(F.lit("new_posts").alias("source"), "account_id",
                                           "post_id"))
           .groupBy("source", "account_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("post_id").alias("n_posts")))
    return per.join(t.accounts.select("account_id"), "account_id", "left_anti") \
        .select("source", "account_id", "n_rows", "n_posts")


def caption_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, mean and maximum caption length in code points, mean term count."""
    codec, rows = _labelled_terms(Tables(spark, tables_dir))
    return rows.groupBy(codec.decode("code").alias("label_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.length("caption")).alias("avg_chars"),
        F.max(F.length("caption")).cast("long").alias("max_chars"),
        F.avg(F.size("terms")).alias("avg_terms"),
        F.count(F.when(F.size("terms") == 0, 1)).alias("n_no_terms"))


def term_count_quantiles_approx(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Per topic, approximate 50th, 90th and 99th percentiles of terms per caption.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group.
    """
    codec, rows = _labelled_terms(Tables(spark, tables_dir))
    q = F.percentile_approx(F.size("terms"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(codec.decode("code").alias("label_name")).agg(q.alias("q"))
    return agg.select("label_name", *[F.col("q")[i].cast("long").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])])


def distinct_terms_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic, a HyperLogLog estimate of its distinct terms (relative error ``rsd``)."""
    codec, rows = _labelled_terms(Tables(spark, tables_dir))
    # Rows without a term stay as nulls, which don't count, so their topic is listed with 0.
    return (rows.select(codec.decode("code").alias("label_name"), F.explode_outer("terms").alias("term"))
            .groupBy("label_name").agg(F.approx_count_distinct("term", rsd).alias("n_terms_approx")))


def top_terms_approx_new_posts(spark: SparkSession, tables_dir: str, k: int = 100,
                               support: float = 0.005) -> DataFrame:
    """The most frequent terms in new posts, found with bounded memory.

    A frequent-items summary (at most ``1 / support`` counters per task)
    proposes every term that could exceed ``support`` of all terms; only
    those candidates are then counted exactly, and the top ``k`` of the
    ones reaching ``support`` are returned.
    """
    t = Tables(spark, tables_dir)
    words = stop_word_list(t.stop_words, ASCII)
    tokens = t.new_posts.select(F.explode(terms_expr("caption", words, ASCII)).alias("term"))
    candidates = tokens.freqItems(["term"], support).select(
        F.explode("term_freqItems").alias("candidate"))
    # At most 1 / support candidates: a proven bound, so broadcasting is safe.
    flagged = tokens.join(F.broadcast(candidates), F.col("term") == F.col("candidate"), "left")
    # Non-candidates fall in one null group, combined map-side, which gives the total.
    counts = flagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    kept = counts.withColumn("total", total).where(
        F.col("candidate").isNotNull() & (F.col("n") >= F.col("total") * support))
    return kept.orderBy(F.desc("n"), F.asc("candidate")).limit(k).select(
        F.col("candidate").alias("term"), F.col("n").alias("approx_count"))


# ----------------------------------------------------------------------------- check SQL
# DuckDB statements of what the exact jobs above return, over views named after the tables.

ACCOUNT_CATEGORY_PROFILE_SQL = f"""
with s as (select account_id, {sqlf.code_of('label')} as code
           from posts where caption is not null and label is not null),
pc as (select account_id, code, count(*) as n from s group by account_id, code),
ranked as (select *, row_number() over (partition by account_id order by n desc, code) as r,
                  sum(n) over (partition by account_id) as n_rows,
                  count(*) over (partition by account_id) as n_codes
           from pc)
select r.account_id, a.handle, r.n_rows::bigint as n_rows,
       {sqlf.name_of('r.code')} as dominant_name, r.n / r.n_rows as dominant_share,
       r.n_codes::bigint as n_codes
from ranked r left join accounts a on a.account_id = r.account_id where r.r = 1
"""

DAILY_CATEGORY_TREND_SQL = f"""
with s as (select {sqlf.utc_date('posted_at')} as day, {sqlf.code_of('label')} as code
           from posts
           where caption is not null and label is not null and posted_at is not null)
select day, {sqlf.name_of('s.code')} as label_name, count(*) as n_rows from s group by day, code
"""

LATE_ARRIVALS_SQL = """
with d as (
  select 'posts' as source, collected_at, posted_at from posts where posted_at is not null
  union all
  select 'new_posts', collected_at, posted_at from new_posts where posted_at is not null)
select source,
       floor((epoch_us(collected_at) - epoch_us(posted_at)) / 86400000000)::bigint as delay_days,
       count(*) as n_rows
from d group by all
"""

ORPHAN_POSTS_SQL = """
with r as (select 'posts' as source, account_id, post_id from posts
           union all select 'new_posts', account_id, post_id from new_posts)
select source, account_id, count(*) as n_rows, count(distinct post_id) as n_posts
from r where account_id not in (select account_id from accounts)
group by source, account_id
"""

CAPTION_LENGTH_STATS_SQL = f"""
with lt as ({sqlf.LABELLED_TERMS})
select {sqlf.name_of('lt.code')} as label_name, count(*) as n_rows,
       avg(length(caption)) as avg_chars, max(length(caption))::bigint as max_chars,
       avg(len(terms)) as avg_terms, count(*) filter (where len(terms) = 0) as n_no_terms
from lt group by code
"""
