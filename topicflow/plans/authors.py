"""Jobs that follow authors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.labels import LabelCodec
from topicflow.operators.as_of import with_latest_before
from topicflow.operators.models import NAIVE_BAYES
from topicflow.plans.training import training_run
from topicflow.sources.tables import Tables


def account_topic_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new post with the topic of its author's last labelled post before it, and when that was posted.

    Of labelled posts at the same time, the last collected one counts. Both
    columns are null for authors without an earlier labelled post.
    """
    t = Tables(spark, tables_dir)
    codec = LabelCodec.from_table(t.categories)
    labelled = t.posts.where("label is not null").select(
        "account_id", "posted_at", "collected_at", "post_id", codec.encode("label").alias("code"))
    new = t.new_posts.select("post_id", "collected_at", "account_id", "posted_at")
    found = with_latest_before(new, labelled, "account_id", "posted_at", "last", ties=("collected_at", "post_id"))
    return found.select(*new.columns, codec.decode("last.code").alias("last_topic"),
                        F.col("last.posted_at").alias("last_posted_at"))


def posting_sessions(spark: SparkSession, tables_dir: str, gap: str = "6 hours") -> DataFrame:
    """Bursts of new posts by one account, each no longer than ``gap`` after the one before, with their main topic.

    Versions of one post count once, by the latest. The main topic is the most
    frequent one that Naive Bayes predicts, the smaller code on a tie; it is null
    if no post has a caption. Posts without a time are left out.
    """
    bundle = training_run(spark, tables_dir).fit((NAIVE_BAYES,))
    newest = F.max(F.struct("collected_at", "caption", "posted_at", "account_id")).alias("post")
    posts = (Tables(spark, tables_dir).new_posts.groupBy("post_id").agg(newest)
             .select("post.account_id", "post.posted_at", "post.caption").where("posted_at is not null"))
    code = F.col(f"{NAIVE_BAYES}_code")
    counts = F.array(*[F.struct(F.count_if(code == c).alias("n"), F.lit(-c).alias("minus_code"))
                       for c in bundle.classes.codes])
    sessions = (bundle.score(posts, (NAIVE_BAYES,)).groupBy("account_id", F.session_window("posted_at", gap).alias("w"))
                .agg(F.count(F.lit(1)).alias("n_posts"), F.max("posted_at").alias("last_posted_at"),
                     F.array_max(counts).alias("top")))
    return sessions.select("account_id", F.col("w.start").alias("first_posted_at"), "last_posted_at", "n_posts",
                           bundle.codec.decode(F.when(F.col("top.n") > 0, -F.col("top.minus_code"))).alias("main_topic"),
                           F.col("top.n").alias("n_main_topic"))
