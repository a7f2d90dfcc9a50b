"""Range asymmetric numeral system (rANS) coding of token ids.

One static frequency table serves all blocks. Within a block many coder
states work side by side: id ``k`` belongs to state ``k mod LANES``, and all
states share one stream of 32-bit words. A block needs nothing but the table
to be decoded, so blocks can be read in parallel.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


class FrequencyTable:
    """Shares of the ids that occur, in parts of ``2 ** SCALE_BITS``."""

    def __init__(self, shares: np.ndarray):
        self.shares = shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.ids = np.repeat(np.arange(len(shares), dtype=np.uint32), shares.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Every id that occurs gets one part; the rest is shared out by count."""
        used = counts > 0
        spare = (1 << SCALE_BITS) - int(used.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} different ids")
        if not used.any():
            return cls(np.zeros(len(counts), np.int64))
        shares = used + np.floor(counts / counts.sum() * spare * (1 - 1e-12)).astype(np.int64)
        shares[np.argmax(counts)] += (1 << SCALE_BITS) - shares.sum()
        return cls(shares)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that a decoder starts from, and the words that it reads."""
        states = np.full(LANES, _LOW)
        words = []
        for first in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            now = ids[first:first + LANES]
            share, x = self.shares[now], states[:len(now)]
            full = x >= share << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            times, rest = np.divmod(x, share)
            states[:len(now)] = (times << _SCALE) + rest + self.starts[now]
        return states, np.concatenate([np.zeros(0, np.uint32), *words[::-1]])

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        states, out, at = states.copy(), np.empty(n, np.uint32), 0
        for first in range(0, n, LANES):
            x = states[:n - first]
            part = x & np.uint64((1 << SCALE_BITS) - 1)
            now = self.ids[part.astype(np.int64)]
            out[first:first + LANES] = now
            x = self.shares[now] * (x >> _SCALE) + part - self.starts[now]
            low = np.flatnonzero(x < _LOW)
            if at + len(low) > len(words):
                raise ValueError("the words of a block are damaged")
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
            states[:len(now)] = x
        return out
