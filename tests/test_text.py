from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.functions import text
from topicflow.plans.training import stop_word_list

# Made-up captions covering case, digits, symbols, emoji, Turkish letters and contractions.
CASES = [
    ("The GOAL, the goal!", ["the", "goal", "the", "goal"], ["goal", "goal"]),
    ("b2b 2024 web3", ["bb", "web"], ["bb", "web"]),
    ("#art @my_page 😀", ["art", "my_page"], ["art", "my_page"]),
    ("kişisel gelişim", ["ki", "isel", "geli", "im"], ["ki", "isel", "geli", "im"]),
    ("İstanbul", ["i", "stanbul"], ["stanbul"]),
    ("isn't ve bu", ["isn", "t", "ve", "bu"], ["isn", "ve", "bu"]),
    ("123 !!!", [], []),
    ("", [], []),
    (None, None, None),
]


@pytest.fixture(scope="module")
def en_words(stop_words):
    return stop_word_list(stop_words, text.ASCII)


def test_tokens_and_terms(spark, en_words):
    df = spark.createDataFrame([(c,) for c, _, _ in CASES], "t string")
    out = df.select(text.tokens("t").alias("tok"), text.terms("t", en_words).alias("terms")).collect()
    for (caption, tokens, terms), row in zip(CASES, out):
        assert row["tok"] == tokens, caption
        assert row["terms"] == terms, caption


def test_cleaning_steps(spark):
    rows = [("ΟΔΟΣ İ b2b",), ("x\t😀é\u000b_",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(text.lower_text("t").alias("low"), text.strip_digits("t").alias("dig"),
                    text.strip_symbols("t").alias("sym")).collect()
    assert out[0]["low"] == "οδος i̇ b2b"
    assert out[0]["dig"] == "ΟΔΟΣ İ bb"
    assert out[1]["sym"] == "x\t  \u000b_"
    assert len(out[1]["sym"]) == len("x\t😀é\u000b_")
    assert out[2]["low"] is None and out[2]["sym"] is None


def test_unicode_profile_keeps_letters(spark, stop_words):
    words = stop_word_list(stop_words, text.UNICODE)
    assert "her" in words and "the" in words
    df = spark.createDataFrame([("kişisel İstanbul her gün ve the",)], "t string")
    terms = df.select(text.terms("t", words, text.UNICODE).alias("x")).first()["x"]
    assert terms[0] == "kişisel"
    assert terms[1] == "i̇stanbul"
    assert "her" not in terms and "the" not in terms


def _bags(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "t array<string>")
    return [r["bag"] for r in text.with_term_bag(df, "t").collect()]


def test_term_bag_edge_cases(spark):
    bags = _bags(spark, [["b", "a", "b"], [], None, ["x"]])
    assert [(e["term"], e["count"]) for e in bags[0]] == [("a", 1), ("b", 2)]
    assert bags[1] == []
    assert bags[2] is None
    assert [(e["term"], e["count"]) for e in bags[3]] == [("x", 1)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "ç", "_", "zz"]), max_size=30),
                min_size=1, max_size=8))
def test_term_bag_matches_counter(spark, lists):
    for lst, bag in zip(lists, _bags(spark, lists)):
        assert {e["term"]: e["count"] for e in bag} == dict(Counter(lst))
        assert [e["term"] for e in bag] == sorted(set(lst))


def test_long_caption_is_linear(spark):
    words = [f"w{i % 997}" for i in range(20000)]
    df = spark.createDataFrame([(words,)], "t array<string>")
    bag = text.with_term_bag(df, "t").select(F.size("bag").alias("n")).first()["n"]
    assert bag == 997
