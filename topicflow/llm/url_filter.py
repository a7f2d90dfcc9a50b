"""Allow or block pages by rules for hosts and paths.

A rule such as ``example.com/en/`` fits that host and all its subdomains where
the path starts with ``/en/``. Rules are kept as files of 64-bit xxHash digests
in ascending order, each with the rule's text and verdict. A task maps these
files into memory, finds all candidates of a batch of URLs by binary search,
and compares the stored text, so equal digests of different texts do no harm.
Spark sorts and writes the files, so the list of rules may be of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.shared_files import located, new_file
from topicflow.session import fresh_path

SEED = 42
#: The page rules in force: host and path, and whether matching pages are blocked.
PAGE_RULES = [
    ("com", "/", False),
    ("example.com", "/en/", True),
    ("www.example.com", "/en/", False),
    ("net", "/es/", True),
    ("net", "/fr/", True),
]
FOUND = "struct<rule:string,blocked:boolean>"
_FOUND = pa.struct([("rule", pa.string()), ("blocked", pa.bool_())])


class RuleFile:
    """One file: the number of rules, their digests, text ends and verdicts, then their texts."""

    def __init__(self, uri: str):
        system, path = located(uri)
        self.data = pa.memory_map(path).read_buffer() if system.type_name == "local" else system.open_input_file(path).read_buffer()
        n = int(np.frombuffer(self.data, "<i8", 1)[0])
        self.digests = np.frombuffer(self.data, "<u8", n, 8)
        self.ends = np.frombuffer(self.data, "<i8", n + 1, 8 + 8 * n)
        self.blocked = np.frombuffer(self.data, np.bool_, n, 16 + 16 * n)
        self.texts = 16 + 17 * n

    def look_up(self, digests: np.ndarray, texts: list[bytes]) -> Iterator[tuple[int, bool]]:
        """Positions of the texts that are rules, with the rule's verdict."""
        first, last = (np.searchsorted(self.digests, digests, side) for side in ("left", "right"))
        for k in np.flatnonzero(first < last).tolist():
            for at in range(first[k], last[k]):
                text = self.data[self.texts + int(self.ends[at]):self.texts + int(self.ends[at + 1])]
                if text.to_pybytes() == texts[k]:
                    yield k, bool(self.blocked[at])


def write_rules(rules: DataFrame, folder: str) -> list[str]:
    """Write rules (host, path, blocked) as digest files; of equal rules a blocking one counts."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        texts = [x.encode() for x in table["rule"].to_pylist()]
        digests = table["digest"].to_numpy().view(np.uint64)
        order = np.argsort(digests, kind="stable")
        ends = np.cumsum([0, *(len(texts[k]) for k in order)])
        name = f"{folder}/rules-{TaskContext.get().partitionId():05d}.bin"
        with new_file(name) as out:
            for part in (np.array([len(texts)], "<i8"), digests[order], ends.astype("<i8"), table["blocked"].to_numpy()[order]):
                out.write(part.tobytes())
            out.write(b"".join(texts[k] for k in order))
        yield pa.record_batch({"name": [name]})

    rule = F.concat("host", "path")
    listed = (rules.where(rule.isNotNull()).groupBy(rule.alias("rule")).agg(F.max(F.coalesce("blocked", F.lit(True))).alias("blocked"))
              .select(F.xxhash64("rule").alias("digest"), "rule", "blocked").repartitionByRange("digest"))
    return [r.name for r in listed.mapInArrow(write, "name string").collect()]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_finder(rules: DataFrame) -> Callable[..., Column]:
    """A column function of host and path: the longest rule that fits, or null.

    Of two rules of equal length the one with the longer host counts. Rules
    without a host or a path are left out.
    """
    files = write_rules(rules, fresh_path(rules.sparkSession, "url-rules"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).dropna().distinct().collect()
    most_labels = max((s.labels for s in shapes), default=0)
    lengths = sorted({s.chars for s in shapes})

    def candidates(host: str, path: str) -> Iterator[tuple[str, str]]:
        labels = host.rsplit(".", most_labels)[-most_labels:] if host.count(".") >= most_labels else host.split(".")
        for k in range(len(labels)):
            own = ".".join(labels[k:])
            for n in lengths:
                if n <= len(path):
                    yield own, path[:n]

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        indexes = [RuleFile(name) for name in files]
        for hosts, paths in batches:
            best: list[tuple[int, int, str, bool] | None] = [None] * len(hosts)
            tried = [(k, own, start) for k, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
                     for own, start in candidates(host or "", path or "")]
            texts = [(own + start).encode() for _, own, start in tried]
            digests = np.array([xxhash.xxh64_intdigest(t, SEED) for t in texts], np.uint64)
            for index in indexes:
                for at, blocked in index.look_up(digests, texts):
                    k, own, start = tried[at]
                    found = (len(own) + len(start), len(own), own + start, blocked)
                    best[k] = max(best[k] or found, found)
            yield pa.array([b and {"rule": b[2], "blocked": b[3]} for b in best], _FOUND)

    return find


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides about it, and the verdict.

    Pages without a rule are allowed. That includes those whose url is null or
    has no ``://``: their host and path are empty. Repeated pages are judged one by one.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    find = rule_finder(spark.createDataFrame(PAGE_RULES, "host string, path string, blocked boolean"))
    found = F.col("found")
    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("found", find("host", "path"))
            .select("page_id", "host", "path", found["rule"].alias("rule"),
                    F.when(found["blocked"], "block").otherwise("allow").alias("verdict")))
