"""The corpus pipeline keeps, drops and repeats the right documents."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

ITEM = " ".join(f"question{k}" for k in range(20))


def text(k):
    return f"The story number {k} is about the " + " ".join(f"thing{k}x{n} of the" for n in range(30)) + " end."


def test_stages(spark, tmp_path):
    rows = [(k, text(k), "en", "big", 1) for k in range(40)] + [
        (100, text(0), "en", "big", 1), (101, "too short", "en", "big", 1), (102, None, None, None, None),
        (103, ITEM + " " + text(103), "en", "big", 1), (104, text(104), None, "small", 1), (None, text(105), "en", None, 1)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
            .withColumns({c: F.lit("theirs") for c in ("measures", "row", "words", "overlap", "pass", "print")}))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for k, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, str(tmp_path))
        if k < len(STAGES) - 1:
            assert out.columns == docs.columns
            assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r.doc_id for r in docs.collect()})
    clean = {*range(40), 104, None}
    assert kept == [clean | {100, 103}, clean | {103}, clean, clean, clean]
    assert docs.where("doc_id = 104").count() == 2


def test_run(spark, small_dir):
    out = run(spark, small_dir)
    assert 0 < out.select("doc_id").distinct().count() <= 200
    assert out.agg(F.sum("n_tokens")).first()[0] == out.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0]
