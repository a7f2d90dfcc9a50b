"""Find lines that many documents share, and say which lines each document keeps.

Lines are compared by two 64-bit hashes of their cleaned text. The hashes are
dealt out by range and sorted by document and position, so that the first
occurrence in each document can be told from the line before it; counting
these gives a line's number of documents. A line that stands in a large part
of all documents is spread over several ranges, and is looked up again range
by range.

The result is one bitmap for each document instead of its text: bit k % 64 of
word k // 64 tells whether line k stays. Words in which every line stays are
left out, so most documents need none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.session import fresh_path

_WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "".join(map(chr, range(65, 91)))


def lines_of(text: Column | str) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column | str) -> Column:
    """What must be equal for two lines to count as the same: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_WHITE_SPACE)), _UPPER, _UPPER.lower())


def document_key(documents: DataFrame) -> Column:
    """What tells documents apart: the id and, where ids repeat, the text."""
    return F.struct(documents["doc_id"].alias("id"), F.xxhash64(documents["text"]).alias("text"))


def keep_bitmaps(documents: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """A bitmap of the lines to keep, for each document that loses a line.

    A line is dropped wherever it stands if its key has at least
    ``least_length`` characters and occurs in at least ``least_documents``
    documents. Rows with the same doc_id and text are one document.

    Returns document (see ``document_key``) and keep, an array of word and
    bits in ascending order.
    """
    spark, path = documents.sparkSession, fresh_path(documents.sparkSession, "line-hashes")
    lines = documents.select(document_key(documents).alias("document"), F.posexplode(lines_of("text")).alias("at", "line"))
    key = line_key("line")
    hashes = lines.where(F.length(key) >= least_length).select(
        F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"), "document", "at")
    own = Window.partitionBy("hash", "check", "document").orderBy("at")
    (hashes.repartitionByRange("hash", "check", "document").withColumn("first", F.row_number().over(own) == 1)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    dealt = spark.read.parquet(path)
    common = (dealt.where("first").groupBy("hash", "check")
              .agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where(F.col("n") >= least_documents)
              .select("hash", "check", F.explode(F.sequence("low", "high")).alias("part")))
    dropped = dealt.join(common, ["part", "hash", "check"]).select("document", "at").distinct()
    bits = F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, at % 64)")))
    words = dropped.groupBy("document", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(bits.alias("bits"))
    return words.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(text: Column | str, keep: Column | str) -> Column:
    """The lines of a text that its bitmap keeps; without a bitmap all of them."""
    keep = F.col(keep) if isinstance(keep, str) else keep
    # Words that were left out are put back, so that each line finds its word by number.
    word = lambda k: F.coalesce(F.get(keep, k)["word"], F.lit(-1))
    full = F.flatten(F.transform(keep, lambda entry, k: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), entry["word"] - word(k - 1) - 1), F.array(entry["bits"]))))
    stays = lambda words: F.filter(lines_of(text), lambda line, at: F.coalesce(
        F.getbit(F.get(words, F.floor(at / 64).cast("int")), at % 64) == 1, F.lit(True)))
    # The words pass through a lambda so that they are made once for each text.
    return F.when(keep.isNull(), lines_of(text)).otherwise(F.element_at(F.transform(F.array(full), stays), 1))


def without_common_lines(documents: DataFrame, name: str, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """``documents`` with a column ``name`` that holds the lines each one keeps."""
    bitmaps = keep_bitmaps(documents, least_documents, least_length).toDF("_document", "_keep")
    found = documents.join(bitmaps, document_key(documents) == bitmaps["_document"], "left")
    return found.select(*[documents[c] for c in documents.columns],
                        kept_lines(documents["text"], bitmaps["_keep"]).alias(name))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = without_common_lines(documents, "kept").select(
        "doc_id", F.size(lines_of("text")).cast("long").alias("n_lines"), "kept")
    return found.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
