"""WARC archives: exact round trips, scattered segments and damage."""

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from topicflow.llm.warc import (archived_pages, chunked, page_records, read_pages, read_records, unchunked,
                                with_originals, write_warcs)


@given(st.binary(max_size=30_000))
def test_chunked_round_trip(payload):
    assert unchunked(chunked(payload)) == payload


def expected(pages):
    full = [(p, (html or "").encode()) for p, _, html in pages]
    largest = {}
    for page, data in full:
        if page is not None:
            largest[data] = max(largest.get(data, page), page)
    out = []
    for page, data in full:
        again = len(data) >= 1000 and largest.get(data, page) != page
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", largest[data] if again else None))
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_odd_pages(spark, tmp_path):
    big = "<p>é🙂\r\n\r\n0\r\n\r\n</p>" * 20_000
    pages = [(1, "http://a\r\nX: y", big), (2, None, big), (3, "u", None), (4, "", ""), (5, "u", "short"), (6, "u", "short"),
             (7, "u", "x" * 999), (8, "u", "x" * 999), (9, "u", "x" * 1000), (10, "u", "x" * 1000), (10, "u", "x" * 1000),
             (None, "u", "no id"), (-3, "u", "y" * 40_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    read = lambda d: read_pages(read_records(spark, write_warcs(with_originals(d), str(tmp_path / str(d.count())))))
    assert rows(read(df)) == expected(pages)
    assert read(df.limit(0)).count() == 0


def segments(payload):
    page = {"page_id": 5, "url": "u", "payload": payload, "digest": hashlib.sha1(payload).hexdigest(), "original": None}
    return list(page_records(page, "0", "2025-01-01T00:00:00Z"))


def test_segments_in_any_order_and_file(spark, tmp_path):
    parts = segments(bytes(range(256)) * 1000)
    assert len(parts) > 5
    names = []
    for k, some in enumerate((parts[1::2][::-1], parts[::2][::-1])):
        names.append(str(tmp_path / f"{k}.warc.gz"))
        with gzip.open(names[-1], "wb") as out:
            out.write(b"".join(some))
    assert rows(read_pages(read_records(spark, names)))[0][:2] == (5, 256_000)
    with gzip.open(names[0], "wb") as out:
        out.write(b"".join(parts[3::2]))  # a segment is left out on purpose
    with pytest.raises(Exception, match="segments are missing"):
        read_pages(read_records(spark, names)).collect()


def test_whole_table(spark, small_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert rows(archived_pages(spark, small_dir)) == expected(pages)
