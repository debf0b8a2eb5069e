"""Byte-pair encoding and decoding of a text column.

The tokenizer comes from a ``tokenizers`` JSON file of the kind "byte-level BPE with
an end-of-word suffix, lower case, white space dropped".  Texts are cut at white
space, every distinct piece of a batch is encoded once, and the merges run in rounds
over one flat symbol array that holds all pieces at the same time: a round looks up
the rank of each neighbouring pair by binary search in the sorted pair keys and joins,
in every word, the pairs of that word's lowest rank.  Very long words are merged apart,
with the pairs kept by rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallybook.llm.arrays import gather_runs, text_bytes, with_columns

# Texts encoded together: enough to share most words, few enough for their strings.
ENCODE_BYTES = 4 << 20

NO_RANK = np.iinfo(np.int64).max

# Words of more symbols are merged one by one, so that a round costs no more than its merges.
LONG_WORD = 512

# White space that separates words: the Unicode property, without the ASCII file,
# group, record and unit separators that Arrow's and Python's split also cut at.
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
ODD_SEPARATORS = "[\x1c-\x1f]"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if printable in Latin-1, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Tokenizer:
    """Merge tables of one tokenizer file, given as its JSON text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = vocab | self.special
        self.tokens = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token
        symbols = byte_symbols()
        missing = [s for s in symbols if s not in vocab or s + suffix not in vocab]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.words = regex.compile(pattern + r"|\n")
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of many pieces of text, and the piece that each word belongs to.

        The pieces hold no line feed, so all are split as one text with a line feed
        after each.  A special token's name comes out as one word.
        """
        text = "\n".join(chunks.to_pylist()) + "\n"
        found, at = [], 0
        for m in self.specials.finditer(text):
            found += self._plain(text[at:m.start()])
            found.append(m.group())
            at = m.end()
        words = pa.array(found + self._plain(text[at:]), pa.string())
        ends = pc.equal(words, "\n").to_numpy(zero_copy_only=False)
        return words.filter(pa.array(~ends)), np.cumsum(ends)[~ends]

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower case is taken letter by letter, so a final sigma is no exception.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and the number of each piece's ids."""
        words, owner = self.split(chunks)
        if len(words) == 0:
            return np.zeros(0, np.int64), np.zeros(len(chunks), np.int64)
        coded = words.dictionary_encode()
        data, offsets = text_bytes(coded.dictionary)
        last = offsets[1:] - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        length = np.diff(offsets)
        for name, token in self.special.items():
            k = pc.index(coded.dictionary, name).as_py()
            if k >= 0:
                symbols[offsets[k]:offsets[k + 1]] = -1
                symbols[offsets[k]] = token
        length -= np.add.reduceat(symbols < 0, offsets[:-1], dtype=np.int64)
        flat, count = self.merge(symbols[symbols >= 0], length)
        ids, size = gather_runs(flat, count, coded.indices.to_numpy())
        return ids, np.bincount(owner, size, len(chunks)).astype(np.int64)

    def merge(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words at once; ``length`` holds their sizes."""
        word = np.arange(len(length))
        done_symbols, done_words = [], []
        is_long = length > LONG_WORD
        if is_long.any():
            ends = np.cumsum(length)
            for k in np.flatnonzero(is_long):
                done_symbols.append(self.merge_long(symbols[ends[k] - length[k]:ends[k]]))
                done_words.append(np.full(len(done_symbols[-1]), k))
            symbols, word, length = symbols[~np.repeat(is_long, length)], word[~is_long], length[~is_long]
        while len(word):
            first = np.cumsum(length) - length
            key = np.full(len(symbols), -1, np.int64)
            key[:-1] = symbols[:-1] << 32 | symbols[1:]
            key[first[1:] - 1] = -1
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], NO_RANK)
            lowest = np.minimum.reduceat(rank, first)
            open_word = lowest != NO_RANK
            still = np.repeat(open_word, length)
            done_symbols.append(symbols[~still])
            done_words.append(np.repeat(word[~open_word], length[~open_word]))
            symbols, rank = symbols[still], rank[still]
            word, length, lowest = word[open_word], length[open_word], lowest[open_word]
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            if len(hit):
                # In a run like "aaa" the pairs overlap: join every second one.
                count = np.arange(len(hit))
                begins = np.diff(hit, prepend=-2) != 1
                hit = hit[(count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0]
                symbols[hit] = self.merged[rank[hit]]
                keep = np.ones(len(symbols), bool)
                keep[hit + 1] = False
                length = np.add.reduceat(keep, np.cumsum(length) - length, dtype=np.int64)
                symbols = symbols[keep]
        owner = np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owner)


    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of one long word.

        The places of all pairs are kept by rank.  A round takes those of the lowest rank, and
        looks up only the pairs that its merges make with their neighbours.
        """
        n = len(symbols)
        symbols = np.append(symbols, -1)  # the last one stands for what is before and after the word
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n - 1:], before[0] = n, n
        places: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def add(at: np.ndarray) -> None:
            rank = self.rank_of(symbols[at], symbols[after[at]])
            at, rank = at[rank != NO_RANK], rank[rank != NO_RANK]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            begins = np.flatnonzero(np.diff(rank, prepend=-1))
            for value, begin, end in zip(rank[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(at)]):
                if value not in places:
                    places[value] = []
                    heapq.heappush(ranks, value)
                places[value].append(at[begin:end])

        add(np.arange(n - 1))
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(places.pop(rank)))
            # Earlier merges may have changed or removed some of the pairs.
            at = at[self.rank_of(symbols[at], symbols[after[at]]) == rank]
            # In a run like "aaa" the pairs overlap: join every second one.
            count = np.arange(len(at))
            begins = np.append(True, after[at[:-1]] != at[1:])[:len(at)]
            at = at[(count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            add(np.unique(np.concatenate([at, left[left < n]])))
        return symbols[:n][symbols[:n] >= 0]


@lru_cache(maxsize=4)
def load_tokenizer(text: str) -> Tokenizer:
    """The tokenizer of a JSON text, built once per process."""
    return Tokenizer(text)


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, which ``encode`` and ``decode`` take."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_white_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces between white space of all texts, and the n + 1 offsets of the texts."""
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, ODD_SEPARATORS)).as_py():
        split = pa.array([WHITE_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        split = pc.utf8_split_whitespace(texts)
    return split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])


def encode(df: DataFrame, tokenizer: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``df`` plus the token ids of every whole text (``array<int>``).

    ``tokenizer`` is the JSON text from ``read_tokenizer``; it has the size of a
    vocabulary, whatever the size of ``df``.  A null or empty text, or one of white
    space only, has no tokens.  The names of special tokens in a text give the
    special ids.  A column of the name ``out_col`` is replaced.
    """
    shipped = df.sparkSession.sparkContext.broadcast(tokenizer)

    def ids(piece: pa.RecordBatch) -> list[pa.Array]:
        chunks, text_at = split_white_space(piece.column(text_col))
        coded = chunks.dictionary_encode()
        flat, count = load_tokenizer(shipped.value).encode_chunks(coded.dictionary)
        out, size = gather_runs(flat, count, coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(size)])
        return [pa.ListArray.from_arrays(pa.array(ends[text_at], pa.int32()), pa.array(out, pa.int32()))]

    return with_columns(df, text_col, [T.StructField(out_col, T.ArrayType(T.IntegerType()))], ids, ENCODE_BYTES)


def decode(df: DataFrame, tokenizer: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``df`` plus the tokens of each row's ids, joined by one space.

    That is how a tokenizer file without a decoder is decoded, special tokens
    included.  Null or empty ids give an empty text; a column of the name
    ``out_col`` is replaced.
    """
    shipped = df.sparkSession.sparkContext.broadcast(tokenizer)

    def texts(piece: pa.RecordBatch) -> list[pa.Array]:
        tokens = pa.array(load_tokenizer(shipped.value).tokens)
        ids = piece.column(ids_col)
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
        return [pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")]

    return with_columns(df, ids_col, [T.StructField(out_col, T.StringType())], texts)
