"""Token ids of whole texts, put together from the ids of their words.

Where a tokenizer never joins characters across certain places, a text can be
cut there, and each distinct piece has to be encoded only once.  Texts repeat
words so often that this saves most of the work.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from encore.llm.words import Words, text_bytes

CACHED_WORDS = 300_000  # in each Python worker; then the cache starts anew


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] numbers, then the same from start[1], and so on."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encode texts with ``cut`` (bytes and bounds of texts to words) and ``encode`` (words to their ids in a row, and how many each has).

    Words are told apart by their 64-bit hashes.  Among the cached words
    two share a hash with a chance of about 1 in 100 million."""

    def __init__(self, cut: Callable[[np.ndarray, np.ndarray], Words], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.cut, self.encode = cut, encode
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.n_ids = {}, 0
        self.ids, self.start, self.size = np.zeros(1 << 16, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, size = self.encode(words)
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.start = np.append(self.start, self.n_ids + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.n_ids += len(ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; none for null."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        data, bounds = text_bytes(texts)
        words = self.cut(data, bounds)
        code, distinct = pd.factorize(words.hash)
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        distinct = distinct.tolist()
        new = [i for i, h in enumerate(distinct) if h not in self.numbers]
        if new:
            self.numbers.update(zip((distinct[i] for i in new), range(len(self.start), len(self.start) + len(new))))
            self._learn([data[words.start[k]:words.end[k]].tobytes().decode() for k in first[new]])
        at = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[code]
        size = self.size[at]
        return self.ids[runs(self.start[at], size)], np.diff(np.concatenate([[0], np.cumsum(size)])[words.first])
