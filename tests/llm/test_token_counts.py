"""Token counts against the tokenizers library on whole texts."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from topicflow.llm.token_counts import TokenCounter, document_tokens, token_counter

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "a  b", "a   b\n\n c", "aaaaaaa aaaa", "<|endoftext|>", "a  <|endoftext|>  b", "x<|endoftext|>",
       "don't we'll 'S", "   b 　c", "é è ê", "a\tb\t\tc \n", "1 22 333", "!?! ...", "\x1c \x1c a", "ab" * 30000,
       "a  b", "  lead", "trail  ", "日本語 テキスト", "\x00 \x00", "< |", "a  <b", "🙂 🙂🙂"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_odd_texts(spark, library):
    df = spark.createDataFrame(list(enumerate(ODD)), "k int, text string")
    got = {r.k: r.n for r in df.select("k", token_counter(FILE)("text").alias("n")).collect()}
    assert [got[k] for k in range(len(ODD))] == expected(library, ODD)
    assert df.limit(0).select(token_counter(FILE)("text")).count() == 0


COUNTER = TokenCounter(open(FILE, encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'stre .,\n\t  é1<|endoftext>"), max_size=30), min_size=1, max_size=5))
def test_any_text(texts):
    assert COUNTER.counts(pa.array(texts)).tolist() == expected(LIBRARY, texts)


LIBRARY = Tokenizer.from_file(FILE)


def test_whole_table(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_tokens(spark, small_dir).collect()}
    for (doc, text), n in zip(docs, expected(library, [d.text for d in docs]), strict=True):
        assert got[doc] == (len(text.encode()), n, n > 1024)


def test_white_space_at_the_end_of_a_text():
    texts = ["\n\n", "1", "a  ", "", "b"]
    assert COUNTER.counts(pa.array(texts)).tolist() == expected(LIBRARY, texts)
