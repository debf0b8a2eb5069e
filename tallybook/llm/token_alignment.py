"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Every text is encoded by a byte-level tokenizer (A) and by a piece tokenizer (B).  Where
tokens of both end at the same byte, the text is cut into groups; tokens that overlap are
linked.  How many documents link a pair of tokens tells how well the two correspond.

These counts come from an inverted index.  Texts are handled in chunks, and each chunk writes
one posting per pair: a bitmap of the documents that hold the link, in planes, one for each
binary digit of the number of links.  Only bytes that are not zero are stored.  The planes
joined by OR and counted give the number of documents.  Once the counts of all chunks are
summed, they return along the postings to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.arrays import gather_runs, pieces, string_array, text_bytes
from tallybook.llm.bpe import byte_symbols
from tallybook.llm.word_codes import WordCodes
from tallybook.session import job_dir

# Bytes of text in a chunk, unless a single text is longer.
CHUNK_BYTES = 1 << 20

# A cell of a bitmap: plane, number of the byte in it, and the byte's eight documents.
PLANE_SHIFT, BYTE_SHIFT = 26, 8

SPACE = ord(" ")


def sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sums of runs of ``count`` values each."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(count)
    return total[ends] - total[ends - count]


class Vocabulary:
    """The bytes that each token stands for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.tokens = pa.array(tokens, pa.large_binary())

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all these tokens, one after the other."""
        data = self.tokens.take(pa.array(ids)).buffers()[2]
        return np.frombuffer(data or b"", np.uint8)[:self.length[ids].sum()]

    def spells(self, ids: np.ndarray, count: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text, ``count`` of them, join to its bytes."""
        size, wanted = sums(self.length[ids], count), np.diff(offsets)
        same = size == wanted
        differs = self.join(ids)[np.repeat(same, size)] != data[np.repeat(same, wanted)]
        same[same] = sums(differs, wanted[same]) == 0
        return same


class ByteTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library; names of special tokens are text."""

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_str(spec)
        self.library.encode_special_tokens = True
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        names = {i: token for token, i in self.library.get_vocab().items()}
        special = self.library.get_added_tokens_decoder()
        self.vocabulary = Vocabulary([
            b"" if i in special else bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.words = WordCodes(self.encode)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece model that writes a space before each text and falls back to bytes."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                tokens.append(bytes([int(piece[1:-1], 16)]))
            else:
                tokens.append(b"" if library.is_control(i) or library.is_unknown(i)
                              else piece.replace("▁", " ").encode())
        self.vocabulary = Vocabulary(tokens)
        self.space = [library.piece_to_id("▁")]
        self.words = WordCodes(self.encode)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the model would write itself."""
        found = self.library.encode([text[1:] for text in texts], num_threads=1)
        return [ids if len(text) > 1 else self.space for ids, text in zip(found, texts)]


@lru_cache(maxsize=2)
def _load(spec: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(spec), PieceTokenizer(model)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without a change to their tokens: at a space after a character
    that is surely no white space.  No token of either tokenizer reaches over such a place."""
    begins = data == SPACE
    begins[1:] &= data[:-1] > SPACE
    # Characters from U+0080 to U+00BF and from U+1000 to U+3FFF may be white space.
    begins[2:] &= data[:-2] != 0xC2
    begins[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins)


class Chunk:
    """The tokens of some texts under both tokenizers, aligned.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` have a number for each text; a text whose
    tokens do not spell it has zeros.
    """

    def __init__(self, texts: pa.Array, byte_tokenizer: ByteTokenizer, piece_tokenizer: PieceTokenizer) -> None:
        texts = pc.fill_null(texts, "")
        data, offsets = text_bytes(pc.binary_join_element_wise("", texts, " "))
        begins = _word_starts(data, offsets)
        words = string_array(data, np.append(begins, len(data))).dictionary_encode()
        which = words.indices.to_numpy()
        n_words = np.diff(np.searchsorted(begins, offsets))

        usable, coded = np.diff(offsets) > 1, []
        for tokenizer in (byte_tokenizer, piece_tokenizer):
            ids, size = gather_runs(*tokenizer.words.look_up(words.dictionary), which)
            coded.append((ids, sums(size, n_words)))
            usable &= tokenizer.vocabulary.spells(*coded[-1], data, offsets)
        kept = np.flatnonzero(usable)
        (self.a, n_a), (self.b, n_b) = (gather_runs(ids, count, kept) for ids, count in coded)
        self.n_a, self.n_b, self.n_groups, self.n_links = np.zeros((4, len(texts)), np.int64)
        self.n_a[kept], self.n_b[kept] = n_a, n_b

        # Byte by byte, whether a token of A or B ends there.
        length_a, length_b = byte_tokenizer.vocabulary.length[self.a], piece_tokenizer.vocabulary.length[self.b]
        ends_a, ends_b = np.zeros((2, int(length_a.sum())), bool)
        ends_a[np.cumsum(length_a) - 1] = True
        ends_b[np.cumsum(length_b) - 1] = True
        cuts = np.flatnonzero(ends_a | ends_b)
        last_a, last_b = ends_a[cuts], ends_b[cuts]
        # Each stretch between two cuts is the overlap of one token of A and one of B.
        self.link_a = self.a[np.cumsum(last_a) - last_a]
        self.link_b = self.b[np.cumsum(last_b) - last_b]
        text_ends = np.searchsorted(cuts, np.cumsum(np.diff(offsets)[kept]))
        self.n_links[kept] = np.diff(text_ends, prepend=0)
        self.link_text = np.repeat(np.arange(len(texts)), self.n_links)
        ends = last_a & last_b
        self.n_groups[kept] = sums(ends, self.n_links[kept])
        self.group_a = np.diff(np.cumsum(last_a)[ends], prepend=0)  # tokens of A in each group
        self.group_b = np.diff(np.cumsum(last_b)[ends], prepend=0)

    def groups(self, numerals: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all texts as ``a1,a2|b1;a3|b2,b3``, each followed by a semicolon, and
        the number of bytes of each text's."""
        place_a = np.arange(len(self.a)) + np.repeat(np.cumsum(self.group_b) - self.group_b, self.group_a)
        place_b = np.arange(len(self.b)) + np.repeat(np.cumsum(self.group_a), self.group_b)
        written = np.zeros(len(self.a) + len(self.b), np.int64)
        written[place_a], written[place_b] = 3 * self.a, 3 * self.b
        written[place_a[np.cumsum(self.group_a) - 1]] += 1
        written[place_b[np.cumsum(self.group_b) - 1]] += 2
        return numerals.join(written), sums(numerals.length[written], self.n_a + self.n_b)

    def postings(self, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs ``a * n_b + b``, the number of documents that link each, the number of
        cells of each posting, and all cells."""
        n = max(1, len(self.n_a))
        links = np.sort((self.link_a.astype(np.int64) * n_b + self.link_b) * n + self.link_text)
        first = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(np.append(first, len(links)))
        pair, text = np.divmod(links[first], n)
        cells, owners, plane = [], [], 0
        while (times >> plane).any():
            held = (times >> plane & 1).astype(bool)
            key = pair[held] * n + text[held] // 8  # ascending, so equal ones are neighbours
            begin = np.flatnonzero(np.diff(key, prepend=-1))
            if len(begin):
                bits = np.bitwise_or.reduceat(1 << (text[held] % 8), begin)
                cells.append(plane << PLANE_SHIFT | text[held][begin] // 8 << BYTE_SHIFT | bits)
                owners.append(pair[held][begin])
            plane += 1
        if not cells:
            return (np.zeros(0, np.int64),) * 4
        cells, owners = np.concatenate(cells), np.concatenate(owners)
        # By pair and byte, so that one OR joins the planes of a byte.
        byte = cells >> BYTE_SHIFT & (1 << PLANE_SHIFT - BYTE_SHIFT) - 1
        order = np.lexsort((byte, owners))
        cells, owners, byte = cells[order], owners[order], byte[order]
        new_pair = np.diff(owners, prepend=-1) != 0
        begin = np.flatnonzero(new_pair | (np.diff(byte, prepend=-1) != 0))
        documents = np.bitwise_count(np.bitwise_or.reduceat(cells & 255, begin))
        new_pair = np.flatnonzero(new_pair)
        n_documents = np.add.reduceat(documents, np.searchsorted(begin, new_pair), dtype=np.int64)
        return owners[new_pair], n_documents, np.diff(np.append(new_pair, len(cells))), cells


def read_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell, document and number of links of each bit that is set."""
    which, bit = np.nonzero(cells[:, None] >> np.arange(8) & 1)
    byte = cells[which] >> BYTE_SHIFT & (1 << PLANE_SHIFT - BYTE_SHIFT) - 1
    return which, 8 * byte + bit, 1 << (cells[which] >> PLANE_SHIFT).astype(np.int64)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, with_groups: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    ``byte_tokenizer`` is the JSON text of a byte-level tokenizer without normalizer (A),
    ``piece_model`` the content of a SentencePiece model that adds a space, falls back to bytes
    and changes nothing else (B).  Both encode the text after a space.  The count of a pair is the
    number of documents that link it; ``n_best`` has the links whose pair has the highest count
    among all pairs of its A token, and ``count_sum`` adds up the counts of all links.
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``; that text
    itself is in the column ``groups`` if asked for.

    Texts that are null or empty have no tokens, nor have those that the tokens don't spell, such
    as texts with U+2581: numbers are 0, groups and digest empty.  Repeated rows count as
    documents of their own.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast((byte_tokenizer, piece_model))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    id_type = docs.schema[id_col].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    texts = ["groups_sha256", *["groups"] * with_groups]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _load(*shipped.value)
        numerals = _numerals(max(len(t.vocabulary.length) for t in tools))
        for number, piece in enumerate(pieces(batches, text_col, CHUNK_BYTES)):
            chunk = Chunk(piece.column(text_col), *tools)
            data, size = chunk.groups(numerals)
            ends = np.cumsum(size)
            written = [data[end - n:max(end - 1, end - n)].tobytes() for end, n in zip(ends, size)]
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in written]
            at = pa.scalar(TaskContext.get().partitionId() << 32 | number, pa.int64())
            rows = {"chunk": pa.repeat(at, len(piece)), "place": pa.array(np.arange(len(piece))),
                    "id": piece.column(id_col), "groups_sha256": pa.array(digests, pa.string())}
            types = {"chunk": pa.int64(), "place": pa.int64(), "id": rows["id"].type, **dict.fromkeys(numbers, pa.int64()),
                     **dict.fromkeys(texts, pa.string()), "pair": pa.int64(), "n_documents": pa.int64(),
                     "cells": pa.list_(pa.int32())}
            rows |= {name: pa.array(getattr(chunk, name)) for name in numbers}
            if with_groups:
                rows["groups"] = pa.array(written, pa.binary()).cast(pa.string())
            yield _record(rows, types)
            pair, n_documents, n_cells, cells = chunk.postings(size_b)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_cells)), pa.int32()),
                                             pa.array(cells.astype(np.int32)))
            yield _record({"chunk": pa.repeat(at, len(pair)), "pair": pa.array(pair),
                           "n_documents": pa.array(n_documents), "cells": lists}, types)

    schema = ", ".join(["chunk long", "place long", f"id {id_type}", *[f"{name} long" for name in numbers],
                        *[f"{name} string" for name in texts], "pair long", "n_documents long", "cells array<int>"])
    path = job_dir(spark, "token_alignment")
    docs.select(id_col, text_col).mapInArrow(align, schema).write.parquet(path)
    index = spark.read.parquet(path)

    postings = index.filter("pair is not null")
    counts = postings.groupBy("pair").agg(F.sum("n_documents").alias("count"))
    token = F.floor(F.col("pair") / size_b).alias("a")
    highest = counts.groupBy(token).agg(F.max("count").alias("highest"))  # a row for each token at most
    scores = counts.withColumn("a", token).join(F.broadcast(highest), "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = postings.select("pair", "chunk", "cells").join(scores, "pair").drop("pair")
    rows = index.filter("pair is null").drop("pair", "n_documents", "cells")

    def collect(table: pa.Table) -> pa.Table:
        is_document = table.column("place").is_valid()
        found, scored = table.filter(is_document), table.filter(pc.invert(is_document)).combine_chunks()
        n_best, count_sum = np.zeros((2, found.num_rows), np.int64)
        if scored.num_rows:
            cells = scored.column("cells").combine_chunks()
            owner = np.repeat(np.arange(len(cells)), pc.list_value_length(cells).to_numpy())
            which, text, times = read_cells(cells.flatten().to_numpy())
            count, best = scored.column("count").to_numpy(), scored.column("best").to_numpy()
            owner = owner[which]
            np.add.at(count_sum, text, times * count[owner])
            np.add.at(n_best, text, times * best[owner])
        place = found.column("place").to_numpy()
        columns = {id_col: found.column("id")} | {name: found.column(name) for name in numbers}
        columns |= {"n_best": pa.array(n_best[place]), "count_sum": pa.array(count_sum[place])}
        return pa.table(columns | {name: found.column(name) for name in texts})

    result = ", ".join([f"`{id_col}` {id_type}", *[f"{name} long" for name in (*numbers, "n_best", "count_sum")],
                        *[f"{name} string" for name in texts]])
    return rows.unionByName(returned, allowMissingColumns=True).groupBy("chunk").applyInArrow(collect, result)


def _numerals(n: int) -> Vocabulary:
    """The numbers below ``n``, each followed by a comma, a bar and a semicolon in turn."""
    return Vocabulary([b"%d%c" % (i, mark) for i in range(n) for mark in b",|;"])


def _record(columns: dict[str, pa.Array], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """A record batch with a column for each of ``types``; those not given are null."""
    n = len(columns["chunk"])
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in types.items()],
                                      names=list(types))
