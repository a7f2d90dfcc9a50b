"""Caption cleaning jobs: each step of the text pipeline as its own table.

Every job reads the ``posts`` table of an input folder and returns one row
per posts row (repeats included) keyed by ``post_id``. All work is a
projection over the Parquet scan, so only ``post_id`` and ``caption`` are
read and no shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions import text
from topicflow.plans import sql_fragments as sqlf
from topicflow.plans.training import stop_word_list
from topicflow.sources.tables import Tables


def text_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased captions (Unicode default mapping, no locale rules)."""
    posts = Tables(spark, tables_dir).posts
    return posts.select("post_id", text.lower_text("caption").alias("lowered"))


def text_strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions with ASCII digits deleted."""
    posts = Tables(spark, tables_dir).posts
    return posts.select("post_id", text.strip_digits("caption").alias("stripped"))


def text_strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions with every non-ASCII-word, non-ASCII-space code point blanked."""
    posts = Tables(spark, tables_dir).posts
    return posts.select("post_id", text.strip_symbols("caption").alias("blanked"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered ASCII word tokens of each caption."""
    posts = Tables(spark, tables_dir).posts
    return posts.select("post_id", text.tokens("caption", text.ASCII).alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each caption's terms: ASCII tokens without the English stop words."""
    t = Tables(spark, tables_dir)
    words = stop_word_list(t.stop_words, text.ASCII)
    return t.posts.select("post_id", text.terms("caption", words, text.ASCII).alias("terms"))


def tokenize_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode-profile terms: letter runs kept whole, English and Turkish stop words dropped."""
    t = Tables(spark, tables_dir)
    words = stop_word_list(t.stop_words, text.UNICODE)
    return t.posts.select("post_id", text.terms("caption", words, text.UNICODE).alias("terms"))


# ----------------------------------------------------------------------------- check SQL
# DuckDB statements of what the jobs above return, over views named after the tables.

TEXT_STRIP_DIGITS_SQL = """
select post_id, regexp_replace(caption, '[0-9]', '', 'g') as stripped from posts
"""

TEXT_STRIP_SYMBOLS_SQL = """
select post_id, regexp_replace(caption, '[^A-Za-z0-9_ \\t\\n\\v\\f\\r]', ' ', 'g') as blanked
from posts
"""

TOKENIZE_SQL = f"""
select post_id, {sqlf.ascii_tokens('caption')} as tokens from posts
"""

REMOVE_STOPWORDS_SQL = f"""
select p.post_id, {sqlf.ascii_terms('p.caption')} as terms
from posts p cross join {sqlf.EN_STOP_WORDS}
"""

# DuckDB lower-cases a word-final capital sigma to σ where the job gives ς; the
# two agree on all other text.
TEXT_LOWER_SQL = f"""
select post_id, {sqlf.lowered('caption')} as lowered from posts
"""

TOKENIZE_UNICODE_SQL = f"""
select p.post_id,
       list_filter({sqlf.unicode_tokens('p.caption')}, lambda t: not list_contains(sw.words, t))
         as terms
from posts p cross join {sqlf.EN_TR_STOP_WORDS}
"""
