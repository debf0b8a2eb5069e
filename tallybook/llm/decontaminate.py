"""Benchmark decontamination with an FM-index over each shard of the training texts.

Every piece of documents that a task reads is indexed: its words become symbols, the
suffixes are sorted, and the Burrows-Wheeler transform goes into a wavelet matrix.  All
test phrases are then searched backwards at the same time, a word per step, with two rank
queries each.  Matches are located by stepping back to the nearest sampled suffix, and
overlapping ones are merged into spans.  No document leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.arrays import (LOWER_ASCII, byte_set, find_words, string_array, text_bytes,
                                  with_columns)
from tallybook.llm.tables import cut

# Digits, letters and all bytes of characters beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

# The search phrases go to every task.  More than about this many are searched in several
# passes over the documents.
PHRASES_AT_ONCE = 250_000

# Every n-th place of a shard keeps its position in the index.
SAMPLE_EVERY = 8

# Words of one index; longer shards are cut into overlapping parts.
INDEX_WORDS = 1 << 22


class WaveletMatrix:
    """Ranks in a sequence of small integers: one row of prefix counts per bit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.bits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        begin = np.zeros_like(place)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - begin


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Begins of all suffixes in lexical order, by sorting on twice the length each time.

    The last symbol must be smaller than all others."""
    order = np.argsort(symbols, kind="stable")
    n, length = len(symbols), 1
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.diff(symbols[order], prepend=symbols[order[0]]) != 0)
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        length *= 2
    return order


class FMIndex:
    """Backward search in a sequence of symbols from 1 to ``n_symbols`` - 1."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        text = np.append(symbols, 0)
        suffixes = sort_suffixes(text)
        self.transform = text[suffixes - 1]
        self.tree = WaveletMatrix(self.transform, n_symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.samples = suffixes[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (rows, right-aligned)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform))
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((length > step) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -1 - step]
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions in the sequence at which these suffixes begin."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        walk = np.flatnonzero(~self.sampled[suffix])
        while len(walk):
            symbol = self.transform[suffix[walk]]
            suffix[walk] = self.before[symbol] + self.tree.rank(symbol, suffix[walk])
            steps[walk] += 1
            walk = walk[~self.sampled[suffix[walk]]]
        return self.samples[self.sample_at[suffix]] + steps


class Phrases(NamedTuple):
    """Test phrases: the distinct words of all of them, a row of word numbers for each
    distinct phrase (right-aligned, from 2 on), its length, and the items that hold it."""

    words: pa.Array
    rows: np.ndarray
    length: np.ndarray
    of_phrase: np.ndarray
    items: np.ndarray


def word_array(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case, the offsets of the texts in them, and their byte places."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, WORD_BYTES)
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
    return string_array(LOWER_ASCII[data[WORD_BYTES[data]]], ends), words.offsets, words.start, words.end


def cut_phrases(benchmark: DataFrame, size: int, item_col: str, text_col: str) -> Iterator[Phrases]:
    """Every run of ``size`` words of every item, in tables of about :data:`PHRASES_AT_ONCE`;
    an item of fewer words is one phrase.  There is at least one table, if an empty one."""
    numbers: dict[str, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}

    def table() -> Phrases:
        rows = np.zeros((len(found), size), np.int64)
        for row, phrase in zip(rows, found):
            row[size - len(phrase):] = phrase
        pairs = [(i, item) for i, of in enumerate(found.values()) for item in of]
        return Phrases(pa.array(numbers, pa.large_string()), rows, np.fromiter(map(len, found), np.int64, len(found)),
                       np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], object))

    texts = benchmark.filter(F.col(text_col).isNotNull() & F.col(item_col).isNotNull())
    for item, text in texts.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if len(found) >= PHRASES_AT_ONCE:
            yield table()
            numbers, found = {}, {}
        words = word_array(pa.array([text], pa.string()))[0].to_pylist()
        coded = [numbers.setdefault(word, len(numbers) + 2) for word in words]
        for at in range(max(1, len(coded) - size + 1) if coded else 0):
            if len(found) >= 2 * PHRASES_AT_ONCE:  # within a very long item
                yield table()
                found = {}
            found.setdefault(tuple(coded[at:at + size]), set()).add(item)
    yield table()


def find_phrases(symbols: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Places of all phrases in a sequence of word numbers, and which phrase is there."""
    # Words that are in no phrase (1) end every match: of a run of them one is kept, and
    # shorter runs of other words than the shortest phrase need no index either.
    known = symbols > 1
    edge = np.flatnonzero(np.diff(known, prepend=False, append=False))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= phrases.length.min()
    begin, end = begin[long], end[long]
    size = end - begin + 1
    origin = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
    text = np.where(np.arange(len(origin)) == np.repeat(np.cumsum(size) - 1, size), 1,
                    symbols[np.minimum(origin, len(symbols) - 1)])
    places, which = [], []
    overlap = phrases.rows.shape[1] - 1
    for at in range(0, len(text), INDEX_WORDS):
        part = text[at:at + INDEX_WORDS + overlap]
        index = FMIndex(part, len(phrases.words) + 2)
        low, high = index.search(phrases.rows, phrases.length)
        count = np.maximum(high - low, 0)
        suffix = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        places.append(origin[at + index.locate(suffix)])
        which.append(np.repeat(np.arange(len(count)), count))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(which)


SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 13, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` plus what it shares with the items of ``benchmark``.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence of a test phrase;
    ``items``, the sorted ids (as strings) of the items with an occurring phrase; ``spans``,
    the merged occurrences as byte ranges of the UTF-8 text, for removal.  A phrase is
    ``size`` consecutive words of an item, or a whole shorter item.  A to Z count as lower
    case.  Null and empty texts have no words; items without a word or an id are not
    searched.  Columns of ``docs`` with these names are replaced.
    """
    found = None
    for phrases in cut_phrases(benchmark, size, item_col, item_text_col):
        # What one pass found is written before the next adds to it.
        found = _search(docs if found is None else cut(found), phrases, text_col, found is not None)
    return found


def _search(docs: DataFrame, phrases: Phrases, text_col: str, again: bool) -> DataFrame:
    """One pass of :func:`find_benchmark_text`; ``again`` adds to the columns of the last one."""
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(phrases))

    def search(piece: pa.RecordBatch) -> list[pa.Array]:
        phrases = Phrases(*shipped.value)
        words, offsets, first, last = word_array(piece.column(text_col))
        n = piece.num_rows
        n_words = np.diff(offsets)
        if len(phrases.rows) and len(words):
            number = pc.fill_null(pc.index_in(words, phrases.words), -1).to_numpy().astype(np.int64) + 2
            # A separator before each text keeps matches within it.
            row = np.repeat(np.arange(n), n_words)
            shifted = np.ones(len(words) + n, np.int64)
            shifted[np.arange(len(words)) + row + 1] = number
            place, which = find_phrases(shifted, phrases)
            row = np.searchsorted(offsets[1:] + np.arange(1, n + 1), place, "right")
            place -= row + 1
        else:
            place = which = row = np.zeros(0, np.int64)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + (phrases.length[which] if len(which) else 0), -1)
        text_begin = text_bytes(piece.column(text_col))[1]
        if again:
            spans = piece.column("spans")
            of_text = np.repeat(text_begin[:-1], pc.list_value_length(spans).to_numpy())
            begin, end = (pc.struct_field(spans.flatten(), side).to_numpy() + of_text for side in ("begin", "end"))
            np.add.at(cover, np.searchsorted(first, begin), 1)
            np.add.at(cover, np.searchsorted(last, end) + 1, -1)
        hit = np.cumsum(cover[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(hit)])
        starts, ends = hit.copy(), hit.copy()
        starts[1:] &= ~hit[:-1]
        ends[:-1] &= ~hit[1:]
        edges = np.unique(offsets[(offsets > 0) & (offsets < len(hit))])
        starts[edges], ends[edges - 1] = hit[edges], hit[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        text_at = text_begin[np.searchsorted(offsets, starts, "right") - 1]
        spans = pa.StructArray.from_arrays(
            [pa.array(first[starts] - text_at, pa.int32()), pa.array(last[ends] - text_at, pa.int32())],
            names=["begin", "end"])
        items: list[list[str]] = piece.column("items").to_pylist() if again else [[] for _ in range(n)]
        if len(which):
            pairs = np.unique(row * len(phrases.rows) + which)
            for r in np.unique(pairs // len(phrases.rows)).tolist():
                own = pairs[np.searchsorted(pairs, r * len(phrases.rows)):
                            np.searchsorted(pairs, (r + 1) * len(phrases.rows))] % len(phrases.rows)
                items[r] = sorted({*items[r], *phrases.items[np.isin(phrases.of_phrase, own)]})
        return [pa.array(n_words), pa.array(total[offsets[1:]] - total[offsets[:-1]]),
                pa.array(items, pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), spans)]

    return with_columns(docs, text_col, [
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", SPANS)], search)


def is_contaminated(percent: int = 5):
    """True for texts of which at least ``percent`` in a hundred words were hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
