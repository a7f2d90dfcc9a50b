import datetime as dt

from topicflow.functions.labels import ClassIndex, LabelCodec
from topicflow.operators import prepare
from tests.helpers import make_posts


def test_label_encode_decode(spark, categories):
    codec = LabelCodec.from_table(categories)
    labels = ["finans", "spor", "sanat", "teknoloji", "kişisel", "Spor", None, " spor",
              "kiṡisel", "kisisel", "sports", "", "other"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    out = df.select(codec.encode("label").alias("c"),
                    codec.decode(codec.encode("label")).alias("n")).collect()
    assert [r["c"] for r in out] == [1, 2, 3, 4, 5] + [0] * 8
    assert [r["n"] for r in out][:5] == labels[:5]
    assert {r["n"] for r in out[5:]} == {"other"}


def test_decode_unknown_code_is_other_and_null_stays_null(spark, categories):
    codec = LabelCodec.from_table(categories)
    df = spark.createDataFrame([(9,), (0,), (None,)], "c int")
    assert [r[0] for r in df.select(codec.decode("c")).collect()] == ["other", "other", None]


def test_class_index_round_trip(spark):
    classes = ClassIndex.from_codes([5, 1, 2])
    df = spark.createDataFrame([(1,), (2,), (5,), (3,)], "c int")
    idx = df.select(classes.to_index("c").alias("i")).collect()
    assert [r["i"] for r in idx] == [0.0, 1.0, 2.0, None]
    back = df.select(classes.to_code(classes.to_index("c")).alias("b")).collect()
    assert [r["b"] for r in back] == [1, 2, 5, None]


def test_hash_split_buckets(spark):
    # Buckets worked out by hand from md5('42:' || text).
    expected = {"tatil": 2, "maç": 12, "kur": 26, "top": 41, "robot": 66, "faiz": 71,
                "resim": 92, "gol": 96}
    df = spark.createDataFrame([(k,) for k in expected], "t string")
    out = df.select("t", prepare.split_bucket("t").alias("b"),
                    prepare.split_side(prepare.split_bucket("t")).alias("s")).collect()
    for r in out:
        assert r["b"] == expected[r["t"]]
        assert r["s"] == ("train" if expected[r["t"]] < 80 else "test")


def test_split_ignores_partitioning(spark, categories):
    codec = LabelCodec.from_table(categories)
    rows = [(i, f"caption {i % 37}", "spor") for i in range(300)]
    posts = make_posts(spark, rows)
    a = prepare.with_split(prepare.labelled_rows(posts.coalesce(1), codec))
    b = prepare.with_split(prepare.labelled_rows(posts.repartition(7), codec))
    assert sorted(a.select("post_id", "side").collect()) == sorted(b.select("post_id", "side").collect())


def test_labelled_rows_and_drop_incomplete(spark, categories):
    codec = LabelCodec.from_table(categories)
    ts = dt.datetime(2025, 1, 1)
    rows = [(1, 1, ts, ts, "photo", "x", "faiz", "finans"),
            (2, 1, ts, ts, "photo", "x", "gol", "spor"),
            (3, 1, ts, ts, "photo", None, "resim", "sanat"),
            (4, 1, ts, ts, "photo", "x", None, "teknoloji"),
            (5, 1, ts, ts, "photo", "x", "tatil", "kişisel"),
            (6, 1, ts, ts, "photo", "x", "top", "Spor"),
            (7, 1, ts, ts, "photo", "x", "kur", None)]
    posts = make_posts(spark, rows)
    complete = prepare.drop_incomplete(posts).select("post_id").collect()
    assert sorted(r[0] for r in complete) == [1, 2, 5, 6]
    labelled = prepare.labelled_rows(posts, codec).orderBy("post_id").collect()
    assert [(r["post_id"], r["code"]) for r in labelled] == [(1, 1), (2, 2), (3, 3), (5, 5), (6, 0)]


def test_dedupe_latest_wins_and_ties_go_to_last_label(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, 1, t1, t1, "photo", None, "a", "spor"),
            (1, 1, t1, t2, "photo", None, "b", "finans"),
            (1, 1, t1, t2, "photo", None, "b", None),
            (2, 1, t1, t1, "photo", None, "c", None),
            (2, 1, t1, t1, "photo", None, "c", "sanat"),
            (3, 1, t1, t1, "photo", None, "d", "x"),
            (3, 1, t1, t1, "photo", None, "d", "x")]
    out = prepare.dedupe_latest(make_posts(spark, rows)).orderBy("post_id").collect()
    assert [(r["post_id"], r["caption"], r["label"]) for r in out] == [
        (1, "b", "finans"), (2, "c", "sanat"), (3, "d", "x")]


def test_quarantine_reasons(spark, categories):
    codec = LabelCodec.from_table(categories)
    rows = [(1, None, "spor"), (2, "  \t", "spor"), (3, "", "spor"), (4, "gol", None),
            (5, "gol", "Spor"), (6, "gol", "spor"), (7, "​", "spor")]
    out = (make_posts(spark, rows).select("post_id", prepare.quarantine_reason(codec).alias("r"))
           .orderBy("post_id").collect())
    assert [r["r"] for r in out] == ["null_caption", "blank_caption", "blank_caption",
                                     "null_label", "unknown_label", None, None]
