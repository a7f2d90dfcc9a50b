"""Authors over time: as-of joins and sessions against plain loops."""

import datetime as dt
import random
from bisect import bisect_left
from collections import Counter, defaultdict

from topicflow.functions.labels import LabelCodec
from topicflow.operators.as_of import with_latest_before
from topicflow.operators.models import NAIVE_BAYES
from topicflow.plans.authors import account_topic_as_of, posting_sessions
from topicflow.plans.training import training_run


def test_busy_key_is_carried_over_range_borders(spark):
    random.seed(3)
    keys = [1] * 6 + [2, 3, None]
    known = [(random.choice(keys), random.choice([None, *range(300)]), k) for k in range(150)]
    rows = [(k, random.choice(keys), random.choice([None, *range(400)])) for k in range(600)] * 2
    # Key 7 is known long before its rows, with several ranges in between.
    known.append((7, 0, 1000))
    rows += [(2000 + k, 7, 1 + k) for k in range(500)]
    expected = Counter()
    for row, key, time in rows:
        earlier = [(t, v) for k, t, v in known if None not in (key, time, t) and k == key and t < time]
        expected[row, key, time, max(earlier, default=None)] += 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_latest_before(spark.createDataFrame(rows, "id int, key int, time int"),
                                   spark.createDataFrame(known, "key int, time int, value int"), "key", "time", "last")
        assert Counter((r.id, r.key, r.time, r.last and tuple(r.last)) for r in found.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    nothing = with_latest_before(spark.createDataFrame(rows[:3], "id int, key int, time int"),
                                 spark.createDataFrame([], "key int, time int, value int"), "key", "time", "last")
    assert [r.last for r in nothing.collect()] == [None] * 3


def test_account_topic_as_of(spark, small_dir, categories):
    codec, by_account = LabelCodec.from_table(categories), defaultdict(list)
    codes = {name: code for code, name in codec.names}
    for r in spark.read.parquet(f"{small_dir}/posts.parquet").where("label is not null and posted_at is not null").collect():
        by_account[r.account_id].append((r.posted_at, r.collected_at, r.post_id, codes.get(r.label, 0)))
    for posts in by_account.values():
        posts.sort()
    expected = Counter()
    for r in spark.read.parquet(f"{small_dir}/new_posts.parquet").collect():
        own = by_account[r.account_id]
        place = bisect_left(own, (r.posted_at,)) if r.posted_at else 0
        last = (codec.name_of(own[place - 1][3]), own[place - 1][0]) if place else (None, None)
        expected[r.post_id, r.collected_at, r.account_id, r.posted_at, *last] += 1
    rows = account_topic_as_of(spark, small_dir).collect()
    assert Counter(map(tuple, rows)) == expected and any(r.last_topic for r in rows)


def test_posting_sessions(spark, small_dir):
    bundle, latest = training_run(spark, small_dir).fit((NAIVE_BAYES,)), {}
    new = spark.read.parquet(f"{small_dir}/new_posts.parquet")
    for r in bundle.score(new, (NAIVE_BAYES,)).collect():
        version = (r.collected_at, r.caption is not None, r.caption or "")
        if r.post_id not in latest or version > latest[r.post_id][0]:
            latest[r.post_id] = (version, r)
    by_account = defaultdict(list)
    for _, r in latest.values():
        if r.posted_at:
            by_account[r.account_id].append((r.posted_at, r.naive_bayes_code))
    expected = set()
    for account, posts in by_account.items():
        posts.sort(key=lambda p: p[0])
        starts = [k for k, p in enumerate(posts) if not k or p[0] - posts[k - 1][0] > dt.timedelta(hours=6)]
        for a, b in zip(starts, [*starts[1:], len(posts)], strict=True):
            codes = Counter(code for _, code in posts[a:b] if code is not None)
            top = min(codes, key=lambda c: (-codes[c], c)) if codes else None
            expected.add((account, posts[a][0], posts[b - 1][0], b - a,
                          None if top is None else bundle.codec.name_of(top), codes[top] if codes else 0))
    found = posting_sessions(spark, small_dir).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert max(r.n_posts for r in found) > 1
