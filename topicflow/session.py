"""Where jobs keep the files they write between steps.

Jobs that persist intermediate tables, stream checkpoints or CSV outputs
put them under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage, so it is read from the
session and never invented. Only a ``local`` master without the setting
gets a private temporary folder, which is what single-machine tests use.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, setting it up for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs on a cluster need a shared folder for "
            "checkpoints and outputs")
    folder = tempfile.mkdtemp(prefix="topicflow-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def file_states(spark: SparkSession, files: list[str]) -> frozenset[tuple[str, int, int]]:
    """Path, size and time of change of each file."""
    sc = spark.sparkContext
    conf, path = sc._jsc.hadoopConfiguration(), sc._jvm.org.apache.hadoop.fs.Path
    found = [path(f).getFileSystem(conf).getFileStatus(path(f)) for f in files]
    return frozenset((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in found)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one output of one run."""
    base = work_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
