"""Small input builders for the tests."""

from __future__ import annotations

import datetime as dt

from topicflow.sources.tables import POSTS_SCHEMA

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def make_posts(spark, rows):
    """Posts rows from ``(post_id, caption, label)`` or full 8-tuples."""
    full = []
    for r in rows:
        if len(r) == 3:
            pid, caption, label = r
            full.append((pid, 1, T0, T0, "photo", None, caption, label))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, POSTS_SCHEMA)
