"""Token archives: exact round trips, damage, and ids equal to the library's."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from topicflow.llm.entropy_coding import FrequencyTable
from topicflow.llm.token_archive import archive_documents, document_ids, documents_of, load_table, write_archive

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 5, 1023, 1024, 1025, 70_000])
def test_coding_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 49_000).astype(np.uint32)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=10))
    assert (table.decode(*table.encode(ids), n) == ids).all()


def test_coding_of_one_id():
    ids = np.full(100_000, 7, np.uint32)
    table = FrequencyTable.from_counts(np.bincount(ids))
    states, words = table.encode(ids)
    assert len(words) == 0 and (table.decode(states, words, len(ids)) == 7).all()


def expected(docs):
    library, out, start = Tokenizer.from_file(FILE), [], 0
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[1])


def test_odd_documents(spark):
    docs = [(5, "Some  Words\n\nhere, don't"), (3, None), (9, ""), (None, "no id"), (-4, "<|endoftext|> a  <|endoftext|>"),
            (7, "É è é́ ΣΑΣ Σ İ"), (8, "long " * 300_000), (1, "x\ty 　z"), (2, "a\x01b \x01 c \x01"), (6, "\x01"),
            *((10 + k, f"The {x}a {x}") for k, x in enumerate(["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"]))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert rows(archive_documents(df, FILE)) == expected(docs)
    assert archive_documents(df.limit(0), FILE).count() == 0
    again = spark.createDataFrame([(1, "same"), (1, "same"), (1, "same")], df.schema)
    assert [r[1:3] for r in rows(archive_documents(again, FILE))] == [(0, 2), (2, 2), (4, 2)]


def test_damage_is_found(spark, tmp_path):
    ids = zstandard.compress(np.arange(5000, dtype=np.uint32))
    files = write_archive(spark.createDataFrame([(1, ids)], "doc_id long, ids binary"), str(tmp_path), np.dtype(np.uint32))
    path = tmp_path / files.first().name
    whole = bytearray(path.read_bytes())
    whole[9000] ^= 1  # damaged on purpose
    path.write_bytes(whole)
    with pytest.raises(ValueError, match="damaged"):
        documents_of(str(path), load_table(str(tmp_path)), 0)


def test_whole_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert rows(document_ids(spark, small_dir)) == expected(docs)
