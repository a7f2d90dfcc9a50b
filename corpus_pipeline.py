"""From raw documents to a compressed archive of training tokens.

Each stage takes the documents that the one before kept, and decides about
whole documents: rule out low quality, keep one of each group of near
duplicates, take out benchmark text, repeat small sources up to their target
weight, and write the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicflow.llm.decontamination import contaminated, with_overlaps
from topicflow.llm.mixing import mixed
from topicflow.llm.quality_rules import judged
from topicflow.llm.simhash import one_of_each
from topicflow.llm.token_archive import archive_documents
from topicflow.session import fresh_path


def new_name(documents: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "stage_" + "_".join(documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts have too few words to pass."""
    name = new_name(documents)
    found = judged(documents, name=name)
    return found.where(found[name]["kept"]).drop(name)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; all texts without words are one group."""
    return one_of_each(documents)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not hold benchmark text; null and empty texts hold none."""
    name = new_name(documents)
    found = with_overlaps(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), name)
    return found.where(~contaminated(found[name])).drop(name)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to the source's weight."""
    name = new_name(documents)
    return mixed(documents, name=name).drop(name)


def write_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The token archive of the documents, as read back: where each one's ids lie. A null text has only the end id."""
    return archive_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token archive", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read again by the next."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
