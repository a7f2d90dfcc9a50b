"""Jobs behind the accuracy figures, against plain Python."""

import numpy as np
import pytest

from topicflow.operators.prepare import TEST
from topicflow.operators.similarity import most_similar


def pooled(points):
    """The nondecreasing curve with least squares: neighbours that fall are averaged (score, n, hits)."""
    blocks = []
    for score, n, hits in sorted(points):
        blocks.append([[score], n, hits])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return {s: hits / n for scores, n, hits in blocks for s in scores}


def test_few_similar_sets_are_missed(spark):
    rng = np.random.default_rng(2)
    sets = [(k, rng.choice(10**9, 9, replace=False).tolist()) for k in range(2000)]
    changed = [(k, s[:8] + [-1]) for k, s in sets]  # 8 of 10 are shared
    far = [(k + 5000, s[:7] + [-2, -3]) for k, s in sets]
    schema = "id long, hashes array<long>"
    found = most_similar(spark.createDataFrame(sets, schema), spark.createDataFrame(changed + far, schema), 0.8).collect()
    assert all(r.id == r.other_id and r.similarity == 0.8 for r in found) and len(found) > 0.98 * len(sets)
