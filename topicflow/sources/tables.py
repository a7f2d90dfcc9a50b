"""The input tables of a classification run and their declared schemas.

A run reads five Parquet tables from one folder: ``posts`` (labelled
posts), ``new_posts`` (posts to classify), ``accounts`` (authors),
``categories`` (the label dictionary) and ``stop_words``. Each is read
lazily, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("label", T.StringType()),
])

NEW_POSTS_SCHEMA = T.StructType([f for f in POSTS_SCHEMA.fields if f.name != "label"])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("follower_count", T.LongType()),
    T.StructField("is_business", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])


class Tables:
    """Lazy handles on the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def posts(self) -> DataFrame:
        return self.read("posts")

    @property
    def new_posts(self) -> DataFrame:
        return self.read("new_posts")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words")
