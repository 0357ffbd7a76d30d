"""Words of whole Arrow text columns, hashed without making Python strings.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8 and
never occur inside a longer character, so words can be found byte by byte.

The hash of a word is a polynomial over its bytes modulo 2**64.  With running
sums of ``table[byte] * BASE**position`` the hash of any span is one
subtraction and one multiplication by the inverse power, so every word of a
batch is hashed in a few array operations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once; bounds the working arrays, not the texts
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last ends.

    A null text has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of a batch in order: byte span of each, and per text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = _BYTES) -> np.ndarray:
    """Hashes of ordered byte spans that do not overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + PIECE, "right")))
        piece = data[base:end[to - 1]]
        up, down = _power_tables(max(len(piece), PIECE))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * up[:len(piece)], out=sums[1:])
        s, e = start[at:to] - base, end[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False,
                breaks: np.ndarray | None = None, spaces: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words of the texts that ``text_bytes`` returned.

    ``lower`` treats A-Z as a-z.  ``breaks`` marks bytes before which a word
    ends even without white space.  ``spaces`` marks the byte values that are
    no part of words."""
    solid = ~spaces[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    if breaks is not None:
        cut[:-1] |= breaks
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    start = np.flatnonzero(after & (cut | ~before))
    end = np.flatnonzero(before & (cut | ~after))
    return Words(start, end, np.searchsorted(start, bounds), span_hashes(data, start, end, _LOWER if lower else _BYTES))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words within one text, and the number of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k:k + n]
    last = np.repeat(words.first[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at]), at
