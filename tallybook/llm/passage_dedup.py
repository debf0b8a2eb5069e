"""Removal of passages that repeat within or across documents, by sliding sentence spans.

Texts are cut into sentences, and long sentences into parts at words that the text itself
picks, so equal passages are cut alike whatever stands around them.  From each sentence on, and
up to each sentence, the shortest run of sentences with at least ``min_words`` words is hashed,
so the runs within a passage cover it from its first sentence to its last.  All occurrences of
a hash but the first, by document id and place, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallybook.llm.arrays import (LOWER_ASCII, byte_set, find_words, hash_spans, hash_words, mix, pieces,
                                  text_bytes, with_columns)

NOT_SPACE = ~byte_set((32, 32), (9, 13))
SENTENCE_END = byte_set((33, 33), (46, 46), (63, 63))

# A sentence of more words than this is cut after the word with the smallest hash of every
# so many neighbours.
PART_WORDS = 10


def sentence_runs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, first byte, byte after the last, and hash of every run of sentences that
    is the shortest with ``min_words`` words from its first sentence on or up to its last.
    Places are in the text."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, NOT_SPACE)
    n = len(words.start)
    if not n:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    hashes = hash_words(LOWER_ASCII[data], words)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = SENTENCE_END[data[words.end - 1]]
    last[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
    ends_of_texts = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    last[ends_of_texts] = True
    if n >= PART_WORDS:
        order = mix(hashes)
        # The smallest hash of each window that lies within one sentence.
        sentence = np.cumsum(last) - last
        whole = np.flatnonzero(sentence[:n - PART_WORDS + 1] == sentence[PART_WORDS - 1:])
        low, at = order[whole], whole.copy()
        for step in range(1, PART_WORDS):
            other = order[whole + step]
            less = other < low
            low, at = np.where(less, other, low), np.where(less, whole + step, at)
        last[at] = True
    begin = np.flatnonzero(np.concatenate([[True], last[:-1]]))
    end = np.flatnonzero(last) + 1
    ahead, back = np.searchsorted(end, begin + min_words), np.searchsorted(begin, end - min_words, "right") - 1
    every = np.arange(len(end))
    # A run that is the shortest both ways is taken once.
    new = (back >= 0) & (ahead[back] != every)
    fits = ahead < len(end)
    begin, stop = np.concatenate([begin[fits], begin[back[new]]]), np.concatenate([end[ahead[fits]], end[new]])
    text = np.searchsorted(words.offsets, begin, "right") - 1
    inside = stop <= words.offsets[text + 1]
    begin, text, stop = begin[inside], text[inside], stop[inside]
    return (text, words.start[begin] - offsets[text], words.end[stop - 1] - offsets[text],
            hash_spans(hashes, begin, stop))


def repeated_spans(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every run of sentences that has occurred before: ``(id_col, begin, end)`` in bytes.

    Before means in a document with a smaller id, or earlier in the same one."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            text, begin, end, run = sentence_runs(piece.column(text_col), min_words)
            ids = piece.column(id_col).to_numpy()[text]
            # Repeats within the piece are known here already; only the first occurrence of
            # each run has to be compared with those of other pieces.
            order = np.lexsort((begin, ids, run))
            new = np.diff(run[order], prepend=~run[order[:1]]) != 0
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))]
            again = np.zeros(len(run), bool)
            again[order] = (ids[order] != ids[first]) | (begin[order] != begin[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), pa.array(ids), pa.array(begin, pa.int32()),
                 pa.array(end, pa.int32()), pa.array(again)], names=["run", id_col, "begin", "end", "again"])

    found = docs.select(F.col(id_col).cast("long"), text_col).dropna().mapInArrow(runs, T.StructType([
        T.StructField("run", T.LongType()), T.StructField(id_col, T.LongType()),
        T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("again", T.BooleanType())]))
    # Known repeats need no partner: spread over all tasks, they cannot make a hot key.
    key = F.when(F.col("again"), F.xxhash64("run", id_col, "begin")).otherwise(F.col("run"))
    earlier = F.rank().over(Window.partitionBy("key", "again").orderBy(id_col, "begin"))
    return (found.withColumn("key", key).withColumn("place", earlier)
            .filter("again or place > 1").select(id_col, "begin", "end"))


def remove_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage but its first occurrence removed.

    ``text_col`` holds what is left; new columns are ``removed``, the merged passages as byte
    ranges of the UTF-8 text before, and ``n_removed``, the number of their words.  Texts of
    fewer than ``min_words`` words, empty and null ones stay as they are, and so do rows without
    an id.  Ids are integers; repeated rows with the same id count as one document.  Columns of
    ``docs`` with the new names are replaced."""
    spans = (repeated_spans(docs, min_words, id_col, text_col)
             .groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("removed")))

    def cut(piece: pa.RecordBatch) -> list[pa.Array]:
        texts, merged, n_words = piece.column(text_col).to_pylist(), [], []
        for i, found in enumerate(piece.column("removed").to_pylist()):
            own: list[dict] = []
            for span in found or ():
                if own and span["begin"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], span["end"])
                else:
                    own.append(span)
            merged.append(own)
            n = 0
            if own:
                text = texts[i].encode()
                n = sum(len(text[s["begin"]:s["end"]].split()) for s in own)
                for s in reversed(own):
                    text = text[:s["begin"]] + text[s["end"]:]
                texts[i] = text.decode()
            n_words.append(n)
        return [pa.array(texts, pa.string()), pa.array(merged, piece.column("removed").type),
                pa.array(n_words, pa.int64())]

    joined = docs.drop("removed", "n_removed").join(spans, id_col, "left")
    return with_columns(joined, text_col, [
        T.StructField(text_col, T.StringType()), joined.schema["removed"],
        T.StructField("n_removed", T.LongType())], cut)
