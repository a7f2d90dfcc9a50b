"""Misspelled, unknown and missing labels: repair, grouping and self-training."""

import numpy as np

from topicflow.functions.labels import LabelCodec, bare_form, repaired_code
from topicflow.plans.modelling import accuracy


def test_repaired_codes(spark, categories):
    # Made-up spellings: accents, case, dotless i and white space may differ, nothing else.
    labels = {"Spor": 2, "KİŞİSEL": 5, "kisisel": 5, "kıșısel": 5, " spor": 2, "spor  ": 2, "finance": 1,
              "sports": 0, "moda": 0, "NA": 0, "": 0, None: 0, "s por": 0, "OTHER": 0, "sanat": 3}
    rows = spark.createDataFrame([(label,) for label in labels], "label string")
    codec = LabelCodec.from_table(categories)
    found = rows.select("label", repaired_code(codec, categories, "label").alias("code")).collect()
    assert {r.label: r.code for r in found} == labels
    assert bare_form("İzmiŕ　") == "izmir"


def _close_to_own_mean(points: np.ndarray, groups: np.ndarray) -> float:
    """The share of unit vectors that are as close to their own group's mean as to any other's."""
    means = np.array([points[groups == g].mean(axis=0) for g in range(groups.max() + 1)])
    cosine = points @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T
    return float(np.mean(cosine[np.arange(len(points)), groups] >= cosine.max(axis=1) - 1e-6))
