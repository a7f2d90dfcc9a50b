"""Whole columns of text as byte arrays, so that numpy works on a batch at once.

An Arrow string column is one UTF-8 buffer plus row offsets. The functions
here find words in such a buffer, hash them and report results by row,
without a Python object per row or word. A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2 << 20

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words in plain text: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = []


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row, with the end as the last one."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows that hold at most ``max_bytes``, or one longer text."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def by_slices(batches: Iterator[pa.Array], work: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """Apply ``work`` to bounded slices of each batch; one result row for each text."""
    for texts in batches:
        done = [work(part) for part in slices(texts)]
        yield pa.concat_arrays(done) if done else work(texts)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; no run goes over the end of a row."""
    borders = np.unique(offsets[(offsets > 0) & (offsets < len(inside))])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    size = len(data) + 1
    if not _powers or len(_powers[0]) < size:
        room = max(size, SLICE_BYTES + 1)
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(room - 1, base)], dtype=np.uint64)
                      for base in (_ODD, _ODD_INVERSE)]
    powers, inverses = _powers
    sums = np.zeros(size, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:size - 1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    hashes = hashes ^ (hashes >> np.uint64(33))
    hashes = hashes * np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ (hashes >> np.uint64(33))


def ragged(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``first .. first + count - 1`` of every pair, one after another."""
    total = int(counts.sum())
    shift = np.repeat(firsts - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + shift
