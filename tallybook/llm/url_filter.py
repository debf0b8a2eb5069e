"""URL filter: explicit host and path rules, and a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs, give each URL
a log-likelihood; their difference per character is compared with a threshold that is
calibrated on labelled URLs kept out of the models.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.arrays import LOWER_ASCII, text_bytes, with_columns

# Characters of URLs, each a symbol from 1 on; all others share the last symbol, and 0
# stands before the first character.
ALPHABET = b"abcdefghijklmnopqrstuvwxyz0123456789-._~/:?#=&%+"
SYMBOL = np.full(256, len(ALPHABET) + 1, np.int64)
SYMBOL[list(ALPHABET)] = np.arange(1, len(ALPHABET) + 1)
BASE = len(ALPHABET) + 2

# The longest n-gram.  The models hold at most BASE**ORDER of these, whatever the corpus.
ORDER = 4


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and for paths with this begin."""

    host: str
    path: str
    verdict: str


def host_and_path(url_col: str) -> tuple[Column, Column]:
    """Host (A to Z as lower case) and path of a URL; both are empty without a ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def apply_rules(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, and the ``rule`` that fits with the ``verdict`` it
    gives; both are null where none fits.  The longest fitting rule wins."""
    host, path = host_and_path(url_col)
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                & F.col("path").startswith(r.path))
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"rule": rule, "verdict": verdict})


def _ngrams(urls: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length the code of the n-gram that ends at each character, and the URL of
    each character."""
    data, offsets = text_bytes(urls)
    symbols = SYMBOL[LOWER_ASCII[data]]
    row = np.repeat(np.arange(len(urls)), np.diff(offsets))
    place = np.arange(len(data)) - offsets[row]
    codes = [symbols]
    for back in range(1, ORDER):
        earlier = np.where(place >= back, np.roll(symbols, back), 0)
        codes.append(codes[-1] + earlier * BASE ** back)
    return codes, row


class UrlModel(NamedTuple):
    """For each label (rejected, accepted) and n-gram length: codes, counts, contexts, and
    the contexts' totals and numbers of continuations.  ``threshold`` is for the difference."""

    counts: list[list[tuple[np.ndarray, ...]]]
    threshold: float


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _difference(counts: list[list[tuple[np.ndarray, ...]]], urls: pa.Array) -> np.ndarray:
    """Log-likelihood as accepted less that as rejected, per character."""
    codes, row = _ngrams(urls)
    total = np.zeros(len(urls))
    for sign, orders in zip((-1, 1), counts):
        p = np.full(len(row), 1 / BASE)
        for n, (keys, count, contexts, sums, kinds) in enumerate(orders):
            # A context's own counts are mixed with the shorter context's estimate in
            # proportion to how many different characters have followed it.
            context = codes[n] // BASE
            seen, kind = _lookup(contexts, sums, context), _lookup(contexts, kinds, context)
            p = np.where(seen > 0, (_lookup(keys, count, codes[n]) + kind * p) / np.maximum(seen + kind, 1), p)
        total += sign * np.bincount(row, np.log(p), len(urls))
    return total / np.maximum(np.bincount(row, minlength=len(urls)), 1)


def fit_url_model(labelled: DataFrame, url_col: str = "url", accept_col: str = "accept") -> UrlModel:
    """Count n-grams over all labelled URLs but a fifth, and calibrate on that fifth.

    ``accept_col`` is a boolean; rows with a null URL or label are left out.  Without URLs of
    both labels every URL has the difference 0 and is accepted."""
    labelled = labelled.select(F.col(url_col).alias("url"), F.col(accept_col).alias("accept")).dropna()
    kept_out = F.crc32("url") % 5 == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, row = _ngrams(batch.column("url"))
            accept = batch.column("accept").to_numpy(zero_copy_only=False)[row] if batch.num_rows else row
            for n, code in enumerate(codes):
                for label in (False, True):
                    code_of, times = np.unique(code[accept == label], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(code_of), label)), pa.array(np.full(len(code_of), n)),
                         pa.array(code_of), pa.array(times)], names=["accept", "n", "code", "times"])

    table = (labelled.filter(~kept_out).mapInArrow(count, "accept boolean, n long, code long, times long")
             .groupBy("accept", "n", "code").agg(F.sum("times").alias("times")).toPandas())
    counts = []
    for label in (False, True):
        orders = []
        for n in range(ORDER):
            own = table[(table["accept"] == label) & (table["n"] == n)].sort_values("code")
            code, times = own["code"].to_numpy(np.int64), own["times"].to_numpy(float)
            contexts, which = np.unique(code // BASE, return_inverse=True)
            orders.append((code, times, contexts, np.bincount(which, times, len(contexts)),
                           np.bincount(which, minlength=len(contexts)).astype(float)))
        counts.append(orders)
    if not all(len(orders[0][0]) for orders in counts):
        return UrlModel([[tuple(np.zeros(0) for _ in range(5))] * ORDER] * 2, 0.0)
    steps = (_scored(labelled.filter(kept_out), counts, "url")
             .groupBy(F.round("difference", 2).alias("at"))
             .agg(F.sum(F.col("accept").cast("long")).alias("good"), F.count("*").alias("all"))
             .orderBy("at").toPandas())
    good, bad = steps["good"].to_numpy(float), (steps["all"] - steps["good"]).to_numpy(float)
    if not good.sum() or not bad.sum():
        return UrlModel(counts, 0.0)
    # Accept from the step on that sets the two kinds apart best; halfway to the one before.
    right = good[::-1].cumsum()[::-1] / good.sum() + (bad.cumsum() - bad) / bad.sum()
    best = int(right.argmax())
    return UrlModel(counts, float(steps["at"][max(best - 1, 0):best + 1].mean()))


def _scored(urls: DataFrame, counts: list, url_col: str) -> DataFrame:
    shipped = urls.sparkSession.sparkContext.broadcast(counts)
    return with_columns(urls, url_col, [T.StructField("difference", T.DoubleType())],
                        lambda piece: [pa.array(_difference(shipped.value, piece.column(url_col)))])


def filter_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, the model's ``difference`` and a ``verdict``:
    the rule's, or else "allow" where the difference reaches the model's threshold and "block"
    below it.  A null or empty URL has the difference 0.  Columns with these names are replaced."""
    judged = F.when(F.col("difference") >= model.threshold, "allow").otherwise("block")
    return (_scored(apply_rules(pages, rules, url_col), model.counts, url_col)
            .withColumn("verdict", F.coalesce("verdict", judged)))
