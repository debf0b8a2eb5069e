"""Token ids in compressed files that can be decoded in parallel.

The ids of all documents, in the order of the documents' ids, are coded by a range asymmetric
numeral system with one table of frequencies for the whole corpus.  The files form a folder:

* ``table``: ``(token, frequency)``; the frequencies add up to ``2 ** PRECISION``.
* ``blocks``: Parquet files whose rows are blocks of whole documents, each decodable on its own.
  The ids of a block are dealt to lanes in turn, and each lane has a coder state of its own.
  All lanes write to one stream of 32-bit words.  Every ``CHECKPOINT`` steps the states and the
  place in the stream are kept, so that a block can be entered there.  A checksum covers the ids.
* ``files``: ``(file, before)``, the number of ids before each file's first one.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.arrays import byte_set, gather_runs, string_array, text_bytes, with_columns
from tallybook.llm.word_codes import WordCodes
from tallybook.session import job_dir

# Bytes of text that are encoded together, unless a single text is longer.
TEXT_BYTES = 3 << 20

# Frequencies are shares of 2 ** PRECISION, which must exceed the size of the vocabulary.
PRECISION = 20

# Ids and documents of a block, unless a single document has more, its lanes, and steps between checkpoints.
BLOCK_IDS = 1 << 18
LANES = 1024
CHECKPOINT = 128

# Several blocks are read together, at most this many bytes.
ROW_GROUP_BYTES = 32 << 20

# States stay between 2 ** 31 and 2 ** 63, so that a step writes one word at most.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)

BLOCK_SCHEMA = ("file long, block long, before long, ids array<{}>, n_tokens array<int>, crc32 long, "
                "words binary, states binary, places binary")


class Frequencies:
    """The coder's table: each token's share of the range, and where it begins."""

    def __init__(self, tokens: np.ndarray, frequency: np.ndarray) -> None:
        order = np.argsort(tokens)
        tokens, frequency = tokens[order], frequency[order]
        self.frequency = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.frequency[tokens] = frequency
        self.begin = np.cumsum(self.frequency) - self.frequency
        self.token_at = np.repeat(tokens, frequency.astype(np.int64))


def share_range(tokens: np.ndarray, counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Whole frequencies in proportion to ``counts``, at least 1 each, that add up to ``2 ** precision``."""
    total = 1 << precision
    if len(tokens) > total:
        raise ValueError(f"{len(tokens)} different tokens do not fit a range of {total}")
    if not len(tokens):
        return np.zeros(0, np.int64)
    frequency = 1 + np.floor(counts / counts.sum() * (total - len(tokens))).astype(np.int64)
    frequency[np.lexsort((tokens, -counts))[0]] += total - frequency.sum()
    return frequency


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and the lanes' states and the place in the words at each checkpoint."""
    if not len(ids):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    steps = -(-len(ids) // LANES)
    precision = np.uint64(len(table.token_at).bit_length() - 1)
    frequency, begin = (np.resize(part[ids], steps * LANES).reshape(steps, LANES)
                        for part in (table.frequency, table.begin))
    limit = frequency << (np.uint64(63) - precision)
    state = np.full(LANES, LOWEST)
    words, states, written = [], [], []
    # The decoder reads forwards what is written backwards here.
    for step in range(steps - 1, -1, -1):
        lanes = LANES if step < steps - 1 else len(ids) - step * LANES
        x = state[:lanes]
        full = x >= limit[step, :lanes]
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        share, rest = np.divmod(x, frequency[step, :lanes])
        state[:lanes] = (share << precision) + rest + begin[step, :lanes]
        if step % CHECKPOINT == 0:
            states.append(state.copy())
            written.append(len(words))
    sizes = np.cumsum([len(part) for part in words])
    stream = np.concatenate(words[::-1])
    places = len(stream) - sizes[np.array(written[::-1]) - 1]
    return stream, np.concatenate(states[::-1]), places


def decode_block(words: np.ndarray, states: np.ndarray, places: np.ndarray, n: int, table: Frequencies) -> np.ndarray:
    """The ``n`` ids of a block; all its checkpoints are followed at the same time."""
    if not n:
        return np.zeros(0, np.int64)
    precision = np.uint64(len(table.token_at).bit_length() - 1)
    mask = np.uint64((1 << int(precision)) - 1)
    state, place = states.reshape(-1, LANES).copy(), places.astype(np.int64)
    out = np.zeros((len(place), CHECKPOINT, LANES), np.int64)
    whole, rest = divmod(n, LANES)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    for step in range(min(CHECKPOINT, whole + (rest > 0))):
        # All checkpoints but the last go on to the end; of the last step some lanes are missing.
        live = len(place) - ((len(place) - 1) * CHECKPOINT + step >= whole + (rest > 0))
        x = state[:live]
        slot = x & mask
        token = table.token_at[slot]
        out[:live, step] = token
        x = table.frequency[token] * (x >> precision) + slot - table.begin[token]
        hungry = x < LOWEST
        if rest and (live - 1) * CHECKPOINT + step == whole:
            hungry[-1, rest:] = False
        nth = np.cumsum(hungry, axis=1)
        at = np.minimum(place[:live, None] + nth - 1, len(words) - 1)
        state[:live] = np.where(hungry, x << WORD | words[at], x)
        place[:live] += nth[:, -1]
    return out.reshape(-1)[:n]


# Words of these Latin letters only go straight to the tokenizer's model.  The dotted capital I is missing,
# as its lower case has two characters.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")


def word_encoder(library: tokenizers.Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """A function that gives the library's ids of words.

    Most time of a whole encoding goes into finding the words of a text again.  Words of Latin
    letters are only spelled as the tokenizer does, letter by letter, and left to its model.
    """
    def spelled(letter: str) -> str:
        if library.normalizer:
            letter = library.normalizer.normalize_str(letter)
        return "".join(part for part, _ in library.pre_tokenizer.pre_tokenize_str(letter))

    spelling = {i: spelled(chr(i)) for i in range(0x180) if LATIN.fullmatch(chr(i))}
    tokenize = library.model.tokenize

    def encode(words: list[str]) -> list[list[int]]:
        latin = [LATIN.fullmatch(word) is not None for word in words]
        simple = " ".join(itertools.compress(words, latin)).translate(spelling).split(" ")
        others = library.encode_batch_fast([word for word, is_latin in zip(words, latin) if not is_latin],
                                           add_special_tokens=False)
        simple, others = iter(simple), iter(others)
        return [[token.id for token in tokenize(next(simple))] if is_latin else next(others).ids for is_latin in latin]

    return encode


@lru_cache(maxsize=2)
def _library(spec: str) -> WordCodes:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCodes(word_encoder(tokenizers.Tokenizer.from_str(spec)))


# Texts are cut into words at these bytes, and between a letter and one of these marks.  The marks
# of short forms and of special tokens are missing, as those hold letters, too.
NO_SPACE = ~byte_set((9, 10), (13, 13), (32, 32))
LETTERS = byte_set((65, 90), (97, 122))
MARKS = byte_set((33, 38), (40, 47), (58, 59), (61, 61), (63, 64), (91, 96), (123, 123), (125, 126))


def find_tokenized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of all texts that may be tokenized one by one, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(texts)
    inside, letter, mark = NO_SPACE[data], LETTERS[data], MARKS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = inside[starts]
    at = np.append(np.cumsum(inside) - inside, inside.sum())[np.append(np.flatnonzero(begins), len(data))]
    return string_array(data[inside], at), np.searchsorted(np.flatnonzero(begins), offsets)


def packed_type(tokenizer: str, end_id: int) -> str:
    """The smallest NumPy type in which :func:`token_ids` can pack all ids of ``tokenizer``."""
    highest = max(end_id, *tokenizers.Tokenizer.from_str(tokenizer).get_vocab().values())
    return "<u2" if highest < 1 << 16 else "<u4"


def _pack(ids: np.ndarray, ends: np.ndarray, kind: str) -> pa.Array:
    """A binary value for each run of ``ids``; ``ends`` are the n + 1 offsets of the runs."""
    if ids.max(initial=0) > np.iinfo(kind).max:
        raise ValueError(f"token {ids.max()} does not fit the type {kind}")
    data = np.ascontiguousarray(ids, kind)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def _unpack(values: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids in all binary ``values``, one after the other, and their number in each."""
    data, offsets = text_bytes(values.view(pa.string()))
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, text_col: str = "text",
              out_col: str = "token_ids", packed: str | None = None) -> DataFrame:
    """``docs`` plus the ids that the ``tokenizers`` library gives each whole text, and ``end_id``.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space and never joins letters
    and marks, nor parts a run of letters.  So each word of some texts is encoded once.  A null or
    empty text has the last id only.

    With ``packed``, a NumPy type, the ids of a text are one binary value of such numbers instead of
    an array; Spark passes these on in less time.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(piece: pa.RecordBatch) -> list[pa.Array]:
        words, text_at = find_tokenized_words(piece.column(text_col))
        coded = words.dictionary_encode()
        flat, size = _library(shipped.value).look_up(coded.dictionary)
        which = np.insert(coded.indices.to_numpy(), text_at[1:], len(size))
        ids, size = gather_runs(np.append(flat, np.int32(end_id)), np.append(size, 1), which)
        ends = np.concatenate([[0], np.cumsum(size)])[text_at + np.arange(len(text_at))]
        if packed:
            return [_pack(ids, ends, packed)]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))]

    kind = T.BinaryType() if packed else T.ArrayType(T.IntegerType())
    return with_columns(docs, text_col, [T.StructField(out_col, kind)], encode, TEXT_BYTES)


def write_token_files(tokens: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "token_ids",
                      packed: str | None = None) -> None:
    """Write the token ids of all documents to the new folder ``path``, in ascending order of
    ``id_col``; rows without one come first, rows with equal ids in the order of a hash.

    Token ids are integers from 0 on, in arrays or, with ``packed``, as :func:`token_ids` packs them.
    Null lists count as empty.  Other columns are not written.
    """
    spark = tokens.sparkSession
    stored = job_dir(spark, "token_ids")  # it is read once for the table, once for the ranges and once for the blocks
    id_type = tokens.schema[id_col].dataType.simpleString()
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("tokens"), F.xxhash64(ids_col).alias("tie"))
    kind = packed or "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            values = _pack(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size, dtype=np.int64)]), kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), values, batch.column("tie")], names=["id", "tokens", "tie"])

    if not packed:
        rows = rows.mapInArrow(pack, f"id {id_type}, tokens binary, tie long")
    rows.write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_unpack(batch.column("tokens"), kind)[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    # A row for each entry of the vocabulary at most.
    counts = rows.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("token").toPandas()
    frequency = share_range(counts["token"].to_numpy(), counts["n"].to_numpy())
    (spark.createDataFrame(pa.table({"token": pa.array(counts["token"], pa.int64()), "frequency": frequency}))
     .coalesce(1).write.parquet(f"{path}/table"))
    shipped = spark.sparkContext.broadcast((counts["token"].to_numpy(), frequency))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file = Frequencies(*shipped.value), TaskContext.get().partitionId()
        block = before = 0
        for ids, documents, size in _blocks(batches, kind):
            words, states, places = encode_block(ids, table)
            yield pa.RecordBatch.from_arrays([
                pa.array([file], pa.int64()), pa.array([block], pa.int64()), pa.array([before], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
                pa.array([size], pa.list_(pa.int32())), pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64()),
                *[pa.array([part.astype(kind).tobytes()], pa.binary())
                  for part, kind in ((words, "<u4"), (states, "<u8"), (places, "<u4"))],
            ], names=["file", "block", "before", "ids", "n_tokens", "crc32", "words", "states", "places"])
            block, before = block + 1, before + len(ids)

    (rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "tokens")
     .mapInArrow(encode, BLOCK_SCHEMA.format(id_type)).write
     .option("compression", "none").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/blocks"))
    # One row for each file.
    sizes = (spark.read.parquet(f"{path}/blocks").groupBy("file")
             .agg(F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0), lambda a, b: a + b)).alias("n"))
             .orderBy("file").toPandas())
    starts = pa.table({"file": pa.array(sizes["file"], pa.int64()),
                       "before": pa.array(sizes["n"].cumsum() - sizes["n"], pa.int64())})
    spark.createDataFrame(starts).coalesce(1).write.parquet(f"{path}/files")


def _blocks(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """The token ids of about ``BLOCK_IDS`` each, the documents that they belong to and their sizes."""
    held, n = [], 0

    def whole():
        rows = pa.Table.from_batches(held).combine_chunks()
        ids, size = _unpack(rows.column("tokens").combine_chunks(), kind)
        return ids.astype(np.int64), rows.column("id").combine_chunks(), size

    for batch in batches:
        size = np.cumsum(_unpack(batch.column("tokens"), kind)[1] + 1)
        begin = done = 0
        while begin < batch.num_rows:
            end = min(int(np.searchsorted(size, done + BLOCK_IDS - n)) + 1, batch.num_rows)
            held.append(batch.slice(begin, end - begin))
            n, begin, done = n + int(size[end - 1]) - done, end, int(size[end - 1])
            if n >= BLOCK_IDS:
                yield whole()
                held, n = [], 0
    if held:
        yield whole()


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", ids_col: str = "token_ids",
                     summary: bool = False) -> DataFrame:
    """``(id_col, start, ids_col)`` of every document in the folder that ``write_token_files``
    wrote; ``start`` is the number of token ids of all documents before it.

    With ``summary`` the ids stay in the tasks that decode them.  In their place come their number
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as unsigned 32-bit integers in
    little-endian order.  Raises an error if the ids of a block do not have its checksum.
    """
    table = spark.read.parquet(f"{path}/table").toPandas()
    shipped = spark.sparkContext.broadcast((table["token"].to_numpy(), table["frequency"].to_numpy()))
    names = ["n_tokens", "ids_crc32"] if summary else [ids_col]
    blocks = spark.read.parquet(f"{path}/blocks")
    files = spark.read.parquet(f"{path}/files").toPandas()
    begins = spark.sparkContext.broadcast((files["file"].to_numpy(), files["before"].to_numpy()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (file, begin) = Frequencies(*shipped.value), begins.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                words, states, places = (np.frombuffer(row.column(name)[0].as_buffer(), kind) for name, kind in (
                    ("words", "<u4"), ("states", "<u8"), ("places", "<u4")))
                size = row.column("n_tokens").flatten().to_numpy()
                ids = decode_block(words, states, places, int(size.sum()), table).astype("<u4")
                if zlib.crc32(ids) != row.column("crc32")[0].as_py():
                    raise ValueError(f"block {row.column('block')[0]} of file {row.column('file')[0]} is damaged")
                ends = np.concatenate([[0], np.cumsum(size)])
                before = row.column("before")[0].as_py() + begin[np.searchsorted(file, row.column("file")[0].as_py())]
                if summary:
                    found = [pa.array(size, pa.int64()),
                             pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())]
                else:
                    found = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))]
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), pa.array(ends[:-1] + before), *found], names=[id_col, "start", *names])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    kinds = "n_tokens long, ids_crc32 long" if summary else f"`{ids_col}` array<int>"
    return blocks.mapInArrow(decode, f"`{id_col}` {id_type}, start long, {kinds}")
