"""Find personal data, and the terms that give it away, with built-in functions only.

E-mail and IP addresses, payment cards and phone numbers are found by
pattern. Removing them is not enough where a rare word near one occurs
hardly anywhere else: whoever reads that word can tell which address or
number stood there. How much a term tells about an entity is its pointwise
mutual information with it, taken from all texts:

    information(entity)  = log(N / n(entity))
    information(together) = log(N * n(entity, term) / (n(entity) * n(term)))

with N words in the corpus. Their difference is the doubt that is left,
``log(n(term) / n(entity, term))``. A term that leaves less than
``MOST_DOUBT_BITS`` is a ``term`` span wherever it stands near the entity.

A few meetings can be chance, since any misspelled word stands somewhere. So
the share ``n(entity, term) / n(term)`` is smoothed by one more place, which
counts as a meeting as far as the corpus speaks for it: where words that occur
once stand near e-mail addresses much more often than other words do, they are
names and the like, and one meeting is enough. Where they stand there no more
often than other words, it takes three.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.quality_rules import let
from topicflow.session import fresh_path

#: Terms are looked for within so many characters before and after an entity.
CONTEXT_CHARS = 60
PAGE_CHARS = 1000
RUN_MATCHES = 200
MOST_DOUBT_BITS = 0.5

# Possessive repeats, and no start inside a run of the same characters except
# where the last match ended, keep the time linear in the length of the text.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{4,}"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,end:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """The check-digit rule of payment cards, for numbers of at most 19 digits."""
    backwards = F.rpad(F.reverse(number), 20, "0")
    # Every second digit from the right counts double, less 9 if that has two digits.
    doubled = F.translate(backwards, "0123456789", "0246813579")
    terms = [F.substring(doubled if k % 2 else backwards, k + 1, 1).cast("int") for k in range(20)]
    return sum(terms[1:], terms[0]) % 10 == 0


def is_card(value: Column) -> Column:
    return let(digits(value), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))


#: Kinds in the order in which spans are listed: a text without the mark has none, the pattern, what a match must fulfil.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", EMAIL, lambda v: F.lit(True)),
    "ip": (".", IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": ("", CARD, is_card),
    "phone": ("+", PHONE, lambda v: F.length(digits(v)).between(9, 15)),
}


def located(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid ones among a pattern's matches, with their places in code points, end exclusive."""
    def places(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPAN).alias("found"))

        def step(done: Column, x: Column) -> Column:
            first = done["at"] + x["gap"]
            last = first + F.length(x["value"])
            span = F.array(F.struct(first.alias("start"), last.alias("end"), x["value"].alias("value")))
            return F.struct(last.alias("at"), F.when(valid(x["value"]), F.concat(
                F.coalesce(done["found"], F.array().cast(_SPAN)), span)).otherwise(done["found"]).alias("found"))

        def run_step(done: Column, run: Column) -> Column:
            first = F.struct(done["at"].alias("at"), F.lit(None).cast(_SPAN).alias("found"))
            return let(F.aggregate(run, first, step), lambda own: F.struct(own["at"].alias("at"), F.when(
                own["found"].isNull(), done["found"]).otherwise(F.concat(
                    F.coalesce(done["found"], F.array().cast(_SPAN)), own["found"])).alias("found")))

        pairs = let(gaps, lambda g: F.transform(matches, lambda m, k: F.struct(g[k].alias("gap"), m.alias("value"))))
        # Adding to an array copies it, so spans are gathered in short runs first.
        runs = let(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(RUN_MATCHES)),
                                                lambda k: F.slice(p, k, RUN_MATCHES)))
        return F.aggregate(runs, start, run_step, lambda done: done["found"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = let(matches, lambda m: F.when(F.size(m) > 0, places(m)))
    return F.coalesce(found, F.array().cast(_SPAN))


def entities(text: Column, kind: str) -> Column:
    mark, pattern, valid = KINDS[kind]
    return F.when(F.contains(text, F.lit(mark)), located(text, pattern, valid)).otherwise(F.array().cast(_SPAN))


def nearby_terms(text: Column, found: Column) -> Column:
    """Whole words around each entity, with their places in the text."""
    whole_word = rf"(?<=[^\p{{L}}]){TERM}(?=[^\p{{L}}])"

    def cut(pages: Column, first: Column, size: Column) -> Column:
        page = F.floor(first / PAGE_CHARS).cast("int")
        return F.substring(F.concat(F.get(pages, page), F.coalesce(F.get(pages, page + 1), F.lit(""))),
                           first % PAGE_CHARS + 1, size)

    def around(pages: Column, span: Column) -> Column:
        # Places in the text; the padded text has one character more before them.
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(-1))
        sides = ((first, cut(pages, first + 1, span["start"] - first)),
                 (span["end"], cut(pages, span["end"] + 1, F.lit(CONTEXT_CHARS))))
        return F.concat(*(F.transform(located(side, whole_word, lambda v: F.lit(True)), lambda t: F.struct(
            span["kind"].alias("kind"), span["value"].alias("entity"), F.lower(t["value"]).alias("term"),
            (at + t["start"]).alias("start"), (at + t["end"]).alias("end"))) for at, side in sides))

    # With spaces around it, the text's first and last words have borders, but words that the context cuts have none.
    # Finding a place takes time in proportion to the text before it, so contexts are cut from short pages.
    pages = F.regexp_extract_all(F.concat(F.lit(" "), text, F.lit(" ")), F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), F.lit(0))
    return let(pages, lambda pages: F.flatten(F.transform(found, lambda span: around(pages, span))))


def smoothed_share(prior: Column | float) -> Column:
    """The share of a term's ``n`` places that are near the entity, with one more place that counts ``prior``."""
    return (F.col("together") + prior) / (F.col("n") + 1)


def surplus_of_rare_words(meetings: DataFrame, pairs: DataFrame, everywhere: DataFrame) -> dict[str, float]:
    """For each kind, the share of single words near its entities that stand there by more than chance.

    By chance, words that occur once are as frequent near entities as anywhere
    else. A word near entities of several kinds counts for the first by name.
    """
    words, single_words = everywhere.agg(F.sum("n"), F.count_if(F.col("n") == 1)).first()
    near = dict(meetings.groupBy("row", "start").agg(F.min("kind").alias("kind")).groupBy("kind").count().collect())
    single = dict(pairs.where("n = 1").groupBy("kind").count().collect())
    return {kind: max(0.0, 1 - near[kind] / words * single_words / n) for kind, n in single.items()}


def revealing(meetings: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs of entity and term that leave too little doubt, judged over all texts.

    Of the entities around a term's only place, one is listed, which is enough to mark that place.
    """
    spark = documents.sparkSession
    # An entity that is named twice around a word meets it once.
    met = meetings.select("kind", "entity", "term", "row", "start").distinct()
    often = met.groupBy("kind", "entity", "term").agg(F.count("*").alias("together")).where("together > 1")
    # Met once, a term leaves little doubt only if that is its only place. Looking for such terms
    # first keeps common words, which meet most entities once, out of the join.
    once = (meetings.groupBy("term").agg(F.min(F.struct("kind", "entity")).alias("first"), *(
                f(c).alias(f"{name}_{c}") for c in ("row", "start") for name, f in (("min", F.min), ("max", F.max))))
            .where("min_row = max_row and min_start = max_start").select("first.*", "term", F.lit(1).alias("together")))
    counts, candidates = fresh_path(spark, "word-counts"), fresh_path(spark, "revealing-terms")
    (documents.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
     .groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("n")).write.parquet(counts))
    everywhere = spark.read.parquet(counts)
    least = 2 ** -MOST_DOUBT_BITS
    (often.unionByName(once).join(everywhere, "term").where(smoothed_share(1.0) > least).write.parquet(candidates))
    pairs = spark.read.parquet(candidates)
    prior = F.lit(0.0)
    for kind, surplus in surplus_of_rare_words(meetings, pairs, everywhere).items():
        prior = F.when(F.col("kind") == kind, surplus).otherwise(prior)
    return pairs.where(smoothed_share(prior) > least).select("entity", "term")


def personal_data(documents: DataFrame) -> DataFrame:
    """Each document's personal data: doc_id and ``spans``, one row for each input row.

    Spans have kind, start and end, ordered by kind (email, ip, card, phone,
    term) and start. Spans of different kinds can overlap. A null text has
    none. Rows that repeat a doc_id are treated one by one.
    """
    spark = documents.sparkSession
    text = F.col("text")
    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumns({kind: entities(text, kind) for kind in KINDS}))

    def with_kind(kind: str) -> Column:
        return F.transform(kind, lambda span: span.withField("kind", F.lit(kind)))

    known = F.concat(*map(with_kind, KINDS))
    path = fresh_path(spark, "personal-data")
    (found.select("doc_id", F.monotonically_increasing_id().alias("row"), *KINDS,
                  F.when(F.size(known) > 0, nearby_terms(text, known)).alias("near")).write.parquet(path))
    base = spark.read.parquet(path)
    meetings = base.select("row", F.explode("near").alias("m")).select("row", "m.*")
    terms = (meetings.join(revealing(meetings, documents), ["entity", "term"], "left_semi")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("terms")))

    def as_spans(kind: str, spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    spans = F.concat(*(as_spans(k, k) for k in KINDS), F.coalesce(as_spans("term", "terms"), F.array()))
    return base.join(terms, "row", "left").select("doc_id", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                         F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), piece.alias("text"))).otherwise(done)

    return F.aggregate(ordered, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def n_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of addresses, cards and phone numbers, and all spans found in it."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "term")
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", *(n_spans(spans, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
