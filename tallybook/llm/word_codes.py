"""Token ids of words from a tokenizer library, which is asked once for most words."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybook.llm.arrays import gather_runs

# Words whose ids a process keeps, and words that the library encodes in one call.
KEPT_WORDS = 200000
WORDS_AT_ONCE = 1 << 12


class WordCodes:
    """Token ids of words; those of words that come again are kept, which changes no result."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode
        self.words: pa.Array | None = None
        self.ids, self.size, self.again = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one word after the other, and the number of each word's."""
        if self.words is None:
            self.words = words[:0]
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(place))
        ids, size = [self.ids], [self.size]
        for begin in range(0, len(new), WORDS_AT_ONCE):
            found = self.encode(new[begin:begin + WORDS_AT_ONCE].to_pylist())
            size.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int32, int(size[-1].sum())))
        ids, size = np.concatenate(ids), np.concatenate(size)
        which = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        self.again[which[which >= 0]] = True
        which[which < 0] = np.arange(len(self.words), len(size))
        self.words, self.ids, self.size = pa.concat_arrays([self.words, new]), ids, size
        self.again = np.append(self.again, np.zeros(len(new), bool))
        if len(size) > KEPT_WORDS:
            self._forget()
        return gather_runs(ids, size, which)

    def _forget(self) -> None:
        """Keep the words that came again since the last time, if they are not too many."""
        kept = np.flatnonzero(self.again)[:KEPT_WORDS // 2]
        self.words = self.words.take(pa.array(kept))
        self.ids, self.size = gather_runs(self.ids, self.size, kept)
        self.again = np.zeros(len(kept), bool)
