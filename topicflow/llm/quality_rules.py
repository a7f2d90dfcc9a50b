"""Quality rules for web documents, as built-in column functions only.

Two base rules reject a text of fewer than 10 words, or one in which over a
fifth of the words lie in five-word windows that the text repeats. The other
rules compare the text with its language: shares of character classes and of
the language's most common words, each by Jensen-Shannon distance from the
average document of that language. Texts too short for one of the two are
compared by the other only, or by neither. Common words are compared only in
languages with a word list. Texts in a rare language, or without one, are
compared with all texts, by the classes that mean the same in every script.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import fresh_path

#: The ten most common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "en", "des", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: The common words of texts with fewer words are not compared.
LEAST_WORDS_COMPARED = 80
#: The character classes of texts with fewer characters are not compared. Shares of 6 classes among n independent
#: characters are off by a distance of sqrt(5 / (8 n ln 2)) by chance, which is half of MOST_CLASS_DISTANCE at n = 58.
#: Characters of a class come in runs of about 4, so that it takes four times as many.
LEAST_CHARS_COMPARED = 230
#: A language without a word list has an average document of its own from so many texts on.
LEAST_TEXTS = 30
#: Distances from 0 (as the language) to 1 (nothing in common).
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.28

_SPACE = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def removed(text: Column, pattern: str) -> Column:
    """How many characters the matches of a pattern take up."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def window_hashes(hashes: Column, size: int = WINDOW_WORDS) -> Column:
    """A hash of the window that starts at each word, from the hashes of the words."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - size + 1, F.lit(0)))
    return F.transform(starts, lambda x, k: F.xxhash64(x, *(F.get(hashes, k + n) for n in range(1, size))))


def repeated_words(windows: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows that occur twice or more; most texts have none to look for."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.coalesce(F.least(F.lit(size), F.get(starts, k + 1) - at), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(ranked: Column) -> Column:
        same = F.transform(ranked, lambda x, k: F.when(
            (x["hash"] == F.get(ranked, k - 1)["hash"]) | (x["hash"] == F.get(ranked, k + 1)["hash"]), x["at"]))
        return let(F.array_sort(F.array_compact(same)), covered)

    ranked = F.sort_array(F.transform(windows, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ranked, repeats)).otherwise(0)


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def word_counts(words: Column, language: Column) -> Column:
    """Occurrences of each common word of the language, all other words last; null without a word list."""
    every = sorted({x for ws in COMMON_WORDS.values() for w in ws for x in (w, w.capitalize())})
    listed = F.create_map(*(x for k, ws in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, ws)))))[language]

    def counts(common: Column) -> Column:
        own = F.transform(listed, lambda w: F.size(F.filter(common, lambda x: x == w)))
        return let(own, lambda n: F.concat(n, F.array(F.size(words) - total(n))))

    return let(F.transform(F.filter(words, lambda w: w.isin(every)), F.lower), counts)


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance of a text's counts from a list of shares, with logarithms to the base 2."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = let(total(counts), lambda n: F.zip_with(counts, shares, lambda x, y: let(
        x / n, lambda own: (part(own, y) + part(y, own)) / 2)))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def with_measures(documents: DataFrame, name: str = "measures") -> DataFrame:
    """Add a struct with what the rules need to know of each text; it replaces a column of that name."""
    text, words = F.col("text"), F.col("words")
    # The whole row is kept apart, so that no column of it can clash with the steps here.
    steps = (documents.drop(name)
             .select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.col("lang").alias("lang"))
             .withColumn("words", words_of(text))
             .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
             .withColumn("windows", window_hashes(F.col("hashes")))
             .withColumn("word_chars", F.length(F.array_join("words", "")))
             .withColumn("n_symbols", removed(text, r"[#*$%&|<>]+")))
    upper, digits = removed(text, "[A-Z]+"), removed(text, "[0-9]+")
    space, wide = F.length(text) - F.col("word_chars"), F.octet_length(text) - F.length(text)
    return steps.select("row", F.struct(
        F.size(words).alias("n_words"), "word_chars", "n_symbols",
        duplicate_lines(text).alias("n_dup_lines"), repeated_words(F.col("windows")).alias("n_repeat_words"),
        F.array(upper, digits, space, wide, F.col("n_symbols"), F.length(text)).alias("classes"),
        word_counts(words, F.col("lang")).alias("common")).alias(name)).select("row.*", name)


def long_enough(measures: Column) -> dict[str, Column]:
    """Whether a text is long enough to compare its character classes and its common words."""
    return {"classes": measures["classes"][5] >= LEAST_CHARS_COMPARED,
            "common": measures["n_words"] >= LEAST_WORDS_COMPARED}


def language_references(measured: DataFrame, name: str) -> DataFrame:
    """The average shares of character classes and common words, for each language with a word list or enough texts."""
    m = F.col(name)
    n_common = max(map(len, COMMON_WORDS.values())) + 1
    mean = lambda kind, size: F.array(*(
        F.avg(F.when(long_enough(m)[kind], m[kind][k] / total(m[kind]))) for k in range(size))).alias(kind)
    return (measured.where(F.col("lang").isNotNull()).groupBy("lang")
            .agg(mean("classes", 6), mean("common", n_common), F.count_if(long_enough(m)["classes"]).alias("n"))
            .where(F.col("lang").isin(*COMMON_WORDS) | (F.col("n") >= LEAST_TEXTS)))


def any_script(classes: Column) -> Column:
    """Digits, symbols and length; capitals, spaces and wide characters depend on the script."""
    return F.array(classes[1], classes[4], classes[5])


def with_verdict(measured: DataFrame, name: str = "measures") -> DataFrame:
    """Turn the measures into the columns of ``name``: the counts, distances, ``base_failed`` and ``kept``.

    ``measured`` is read twice, first for the average document of each language.
    """
    references = {r.lang: r for r in language_references(measured, name).collect()}
    m = F.col(name)
    every = any_script(m["classes"])
    overall = measured.where(long_enough(m)["classes"]).agg(*(F.avg(every[k] / total(every)) for k in range(3))).first()

    def compared(kind: str) -> Column:
        known = [x for lang, r in references.items() for x in (F.lit(lang), F.array(*map(F.lit, r[kind])).cast("array<double>"))]
        own = F.create_map(*known)[F.col("lang")] if known else F.lit(None).cast("array<double>")
        far = distance(m[kind], own)
        if kind == "classes":
            far = F.when(own.isNull(), distance(every, F.array(*map(F.lit, overall)).cast("array<double>"))).otherwise(far)
        return F.when(long_enough(m)[kind], F.coalesce(far, F.lit(0.0))).otherwise(0.0)

    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    classes, common = compared("classes"), compared("common")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.withColumn(name, F.struct(
        *(m[c].cast("bigint").alias(c) for c in counts), failed.alias("base_failed"),
        (~failed & (classes <= MOST_CLASS_DISTANCE) & (common <= MOST_WORD_DISTANCE)).alias("kept"),
        classes.alias("class_distance"), common.alias("word_distance")))


def judged(documents: DataFrame, keep_text: bool = True, name: str = "measures") -> DataFrame:
    """Documents with their verdicts, measured once and written to the shared folder in between.

    A null text has no words and fails the base rules.
    """
    measured = with_measures(documents, name)
    path = fresh_path(documents.sparkSession, "measured-documents")
    (measured if keep_text else measured.drop("text")).write.parquet(path)
    return with_verdict(documents.sparkSession.read.parquet(path), name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, whether the base rules reject it, and whether it is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judged(documents, keep_text=False).select("doc_id", "measures.*")
