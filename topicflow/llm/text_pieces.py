"""Cut texts into pieces that a tokenizer treats independently of each other.

Tokenizers split text into words first and never merge over a word's border.
Cutting at those borders gives many repeated pieces, so each distinct piece
is tokenised once and its tokens are put in place wherever it occurs.

A cut before a white-space character is safe if a visible character follows:
split patterns then keep that white space either on its own or with what
follows, and never with what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from topicflow.llm.text_buffers import WHITE_SPACE, text_bytes

#: First bytes of the characters beyond ASCII that are white space (U+0085, U+00A0, U+1680, U+2000 and on, U+3000).
_MAY_BE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]
_ALPHANUMERIC, _MARK = np.zeros((2, 256), bool)
_ALPHANUMERIC[48:58] = _ALPHANUMERIC[65:91] = _ALPHANUMERIC[97:123] = True
_MARK[list(b".,;:!?)")] = True


def safe_next_bytes(special_strings: Iterable[str]) -> np.ndarray:
    """For each byte, whether a cut is safe if it comes after the white space.

    Special strings are taken out of a text before it is split, which makes
    white space before them the end of a text; so no cut goes there.
    """
    safe = ~WHITE_SPACE
    safe[_MAY_BE_SPACE] = False
    safe[[s.encode()[0] for s in special_strings if s]] = False
    return safe


def distinct_pieces(texts: pa.Array, safe: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces, the piece at each place, and each row's first place."""
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data), bool)
    cut[:-1] = WHITE_SPACE[data[:-1]] & safe[data[1:]]
    # What follows a text's last character belongs to the next text.
    cut[offsets[offsets > 0] - 1] = False
    cut[1:] |= _ALPHANUMERIC[data[:-1]] & _MARK[data[1:]]
    cut[offsets[offsets < len(data)]] = True
    places = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(
        len(places), pa.py_buffer(np.r_[places, len(data)].astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy(), np.searchsorted(places, offsets)
