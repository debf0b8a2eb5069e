"""Toxicity classifier: logistic regression on character n-grams, each scaled by its
naive Bayes log-count ratio."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallybook.llm.arrays import LOWER_ASCII, pieces, text_bytes, with_columns
from tallybook.llm.sampling import labelled_sample

# N-grams of these lengths, over text in lower case in which every ASCII character that
# is no letter or digit is a space, each length hashed into 2**BITS features.
LENGTHS = (4, 5, 6)
BITS = 18

PLAIN = np.where((LOWER_ASCII >= 97) & (LOWER_ASCII <= 122) | (LOWER_ASCII >= 128)
                 | (LOWER_ASCII >= 48) & (LOWER_ASCII <= 57), LOWER_ASCII, 32).astype(np.uint32)


def ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the feature that starts at each byte of the texts, and the
    n + 1 offsets of the texts.  Features that would run past a text's end are -1."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([PLAIN[data], np.full(max(LENGTHS), 32, np.uint32)])
    value, n = np.zeros(len(data), np.uint32), 0
    for k, length in enumerate(LENGTHS):
        while n < length:
            value = value * np.uint32(0x01000193) + padded[n:n + len(data)]
            n += 1
        feature = ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32) + (k << BITS)
        for back in range(1, length):
            last = offsets[1:] - back
            feature[last[last >= offsets[:-1]]] = -1
        yield feature, offsets


class ToxicityModel(NamedTuple):
    """A weight for each feature, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float


def _fit(text_features: list[np.ndarray], labels: np.ndarray, max_features: int,
         penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias, from each text's distinct features."""
    n, positive = len(labels), labels.sum()
    bias = float(np.log((positive + 1) / (n - positive + 1)))
    if not 0 < positive < n:
        return np.zeros(0, np.int64), np.zeros(0), bias
    width = len(LENGTHS) << BITS
    counts = np.zeros((2, width))
    for begin in range(0, n, 256):
        for label in (0, 1):
            own = [f for f, y in zip(text_features[begin:begin + 256], labels[begin:begin + 256]) if y == label]
            if own:
                counts[label] += np.bincount(np.concatenate(own), minlength=width)
    clean, toxic = counts
    ratio = np.log((toxic + 1) / (positive + 2)) - np.log((clean + 1) / (n - positive + 2))
    # The features whose counts tell most between the labels, by their G statistic.
    share = positive / n
    total = np.maximum(toxic + clean, 1)
    gain = (toxic * np.log(np.maximum(toxic, 1e-9) / (total * share))
            + clean * np.log(np.maximum(clean, 1e-9) / (total * (1 - share))))
    gain[toxic + clean < 3] = 0
    chosen = np.sort(np.argsort(-gain, kind="stable")[:max_features])
    chosen = chosen[gain[chosen] > 2]
    number = np.full(width, -1)
    number[chosen] = np.arange(len(chosen))
    columns = [c[c >= 0] for c in (number[f] for f in text_features)]
    column, row = np.concatenate(columns), np.repeat(np.arange(n), [len(c) for c in columns])
    scale = ratio[chosen]
    weight, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    weight[-1], square = bias, np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):  # Adam on all rows at once
        margin = np.bincount(row, (weight[:-1] * scale)[column], n) + weight[-1]
        error = (1 / (1 + np.exp(-margin)) - labels) / n
        slope = np.append(np.bincount(column, error[row], len(chosen)) * scale + penalty * weight[:-1] / n,
                          error.sum())
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weight -= 0.02 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return chosen, weight[:-1] * scale, float(weight[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 8_000,
                 id_col: str = "doc_id", text_col: str = "text", max_features: int = 20_000,
                 penalty: float = 1.0, steps: int = 200) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, in one task that keeps only the
    hashed features of that sample.

    Without rows of both labels the model gives every text the same score."""
    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, label = [], []
        for piece in pieces(batches, text_col):
            lengths = list(ngram_features(piece.column(text_col)))
            offsets = lengths[0][1]
            for begin, end in zip(offsets[:-1], offsets[1:]):
                own = np.unique(np.concatenate([feature[begin:end] for feature, _ in lengths]))
                found.append(own[own >= 0])
            label += piece.column("label").to_pylist()
        # In a fixed order, so that how rows arrive has no effect on the sums.
        order = sorted(range(len(label)), key=lambda i: (label[i], len(found[i]), found[i].tobytes()))
        chosen, weights, bias = _fit([found[i] for i in order], np.array(label, float)[order],
                                     max_features, penalty, steps)
        yield pa.RecordBatch.from_arrays(
            [pa.array([chosen], pa.list_(pa.int64())), pa.array([weights], pa.list_(pa.float64())),
             pa.array([bias], pa.float64())], names=["features", "weights", "bias"])

    model = sample.repartition(1).mapInArrow(
        fit, "features array<long>, weights array<double>, bias double").first()
    weights = np.zeros(len(LENGTHS) << BITS, np.float32)
    if model is None:
        return ToxicityModel(weights, 0.0)
    weights[np.array(model["features"], int)] = model["weights"]
    return ToxicityModel(weights, model["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   out_col: str = "score") -> DataFrame:
    """``docs`` plus the probability that each whole text is toxic (a null counts as
    empty).  A column of the name ``out_col`` is replaced."""
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(piece: pa.RecordBatch) -> list[pa.Array]:
        weights, bias = shipped.value
        margin = np.full(piece.num_rows, bias)
        weighted = np.append(weights != 0, False)  # the last for -1
        for feature, offsets in ngram_features(piece.column(text_col)):
            place = np.flatnonzero(weighted[feature])
            text = np.searchsorted(offsets, place, "right") - 1
            pair = np.unique(text * len(weights) + feature[place])  # each n-gram counts once in a text
            margin += np.bincount(pair // len(weights), weights[pair % len(weights)], piece.num_rows)
        return [pa.array(1 / (1 + np.exp(-margin)))]

    return with_columns(docs, text_col, [T.StructField(out_col, T.DoubleType())], score)
