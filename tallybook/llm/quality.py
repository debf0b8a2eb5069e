"""Quality classifier: gradient-boosted trees over statistics of a document's text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallybook.llm.arrays import LOWER_ASCII, byte_set, find_words, hash_words, text_bytes, with_columns
from tallybook.llm.sampling import labelled_sample
from tallybook.llm.trees import Trees, boost

# Kinds of bytes whose shares are statistics: other ASCII control characters and
# continuation bytes are 0.
SPACE, NEWLINE, DIGIT, UPPER, LOWER, STOP, PAUSE, SYMBOL, BEYOND_ASCII = range(1, 10)
KIND = np.zeros(256, np.uint8)
for _kind, _bytes in ((SPACE, b" \t\r"), (NEWLINE, b"\n"), (DIGIT, b"0123456789"),
                      (UPPER, bytes(range(65, 91))), (LOWER, bytes(range(97, 123))), (STOP, b".?!"),
                      (PAUSE, b",;:'\"-()"), (SYMBOL, b"#$%&*+/<=>@[\\]^_`{|}~"),
                      (BEYOND_ASCII, bytes(range(0xC2, 0xF5)))):
    KIND[list(_bytes)] = _kind

NOT_SPACE = ~byte_set((32, 32), (9, 13))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each whole text; null and empty texts have the same row."""
    data, offsets = text_bytes(texts)
    n, size = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    counts = np.bincount(row * 10 + KIND[data], minlength=n * 10).reshape(n, 10).astype(float)
    words = find_words(data, offsets, NOT_SPACE)
    n_words = np.diff(words.offsets)
    hashes = hash_words(LOWER_ASCII[data], words)
    length = words.end - words.start
    word_row = np.repeat(np.arange(n), n_words)
    same_text = word_row[1:] == word_row[:-1]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.offsets[:-1], words.offsets[1:])])

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.bincount(word_row[:len(flags)], flags, n)

    letters = counts[:, [UPPER, LOWER, BEYOND_ASCII]].sum(1)
    some_bytes, some_words = np.maximum(size, 1), np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), np.log1p(counts[:, NEWLINE]),
        letters / some_bytes,
        counts[:, DIGIT] / some_bytes,
        counts[:, UPPER] / np.maximum(letters, 1),
        counts[:, BEYOND_ASCII] / np.maximum(letters, 1),
        counts[:, STOP] / some_words,
        counts[:, PAUSE] / some_words,
        counts[:, SYMBOL] / some_words,
        n_words / (counts[:, NEWLINE] + 1),
        per_text(length) / some_words,
        per_text(length <= 3) / some_words,
        per_text(length >= 12) / some_words,
        distinct / some_words,
        per_text((hashes[1:] == hashes[:-1]) & same_text) / some_words,
    ])


class QualityModel(NamedTuple):
    """Log-odds of label 1: a start value and the trees to add."""

    start: float
    trees: Trees | None


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents.

    Only the statistics of that sample reach the driver.  Without rows of both labels the
    model gives every text the same score."""
    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    field = T.StructField("statistics", T.ArrayType(T.DoubleType()))
    rows = with_columns(sample, text_col, [field], lambda piece: [
        pa.array(list(text_statistics(piece.column(text_col))), pa.list_(pa.float64()))
    ]).select("label", "statistics").toPandas()
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), None)
    # Sorted, so that the order in which tasks end has no effect on the sums.
    x = np.column_stack([y, np.stack(rows["statistics"])])
    x = x[np.lexsort(x.T)]
    return QualityModel(*boost(x[:, 1:], x[:, 0]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  out_col: str = "score") -> DataFrame:
    """``docs`` plus the probability of label 1 for every whole text (a null counts as
    empty).  A column of the name ``out_col`` is replaced."""
    start, trees = model.start, model.trees and tuple(model.trees)

    def score(piece: pa.RecordBatch) -> list[pa.Array]:
        margin = np.full(piece.num_rows, start)
        if trees:
            margin += Trees(*trees).sum(text_statistics(piece.column(text_col)))
        return [pa.array(1 / (1 + np.exp(-margin)))]

    return with_columns(docs, text_col, [T.StructField(out_col, T.DoubleType())], score)
