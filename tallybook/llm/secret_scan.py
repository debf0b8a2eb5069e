"""Secret scan: assigned values and long mixed strings in texts, filtered by a random forest.

Candidates are all values assigned to a name of secrets or named so in a sentence, of any length
and characters, passwords within addresses, and long runs of key-like characters that hold
letters and digits.  Most are no secrets:
placeholders, addresses, paths, versions, checksums.  The forest judges each by its length and
character transitions, by how much of it consists of words, also of the same text, and by the
path and the words around it.  It learns from the labelled findings of ``secret_examples`` and
from those of the corpus; ``label_by_form`` labels the ones whose surroundings leave no doubt.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.arrays import byte_set, find_words, pieces, text_bytes, with_columns
from tallybook.llm.secret_examples import labelled_texts
from tallybook.llm.trees import Trees, forest

# Letters, digits and + - . / = _ make up candidates of at least this many bytes.
KEY_BYTES = byte_set((48, 57), (65, 90), (97, 122), (43, 43), (45, 47), (61, 61), (95, 95))
MIN_LENGTH = 16
IS_DIGIT, IS_LETTER = byte_set((48, 57)), byte_set((65, 90), (97, 122))

# Names that values of secrets, and of harmless identifiers, are usually given.
NAME_FORMS = (rb"(token(?!i[sz])|secret(?!ar)|passw(or)?d|pwd|api.?key|access.?key|private.?key"
              rb"|auth(?!or(?!i[sz]))|bearer|credential)")
SECRET_NAME = re.compile(rb"(?i)" + NAME_FORMS)
HARMLESS_NAME = re.compile(rb"(?i)\b(commit|sha\d*|md5|checksum|digest|etag|uuid|revision|version|build|isbn)\b")
ASSIGNED = re.compile(rb"[=:]\s*[\"']?$")
WORD = re.compile(rb"[a-z]{3,}")
LOWER_RUN = re.compile(rb"[A-Z]?[a-z]{3,}")

# An assigned value stands after one of these signs, in quotes or up to a space or quote.
SIGNS = byte_set((58, 58), (61, 61))
UNQUOTED = ~byte_set((9, 13), (32, 32), (34, 34), (39, 39), (96, 96))
NAME_END = re.compile(SECRET_NAME.pattern + rb"[\w.-]{0,40}+[\"'\]]{0,2}+\s{0,8}+$")
QUOTED = re.compile(rb""">?\s{0,8}+(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)')""")
LEAD = re.compile(rb"(?i)>?\s{0,8}+[\"'`]{0,3}+(?:(?:bearer|basic)\s{1,8}+)?")
# A password in an address, as in scheme://user:password@host, and one that a sentence in lower
# case names.
IN_ADDRESS = re.compile(rb"://[^\s/@:\"'<>]{0,64}+:([^\s/\"'<>]{1,256}?)@(?=[\w\[])")
IN_SENTENCE = re.compile(rb"(?<![a-z])" + NAME_FORMS + rb"[\w-]{0,20}+[ \t]{1,4}+(?:is|was|are)[ \t]{1,4}+(?:now |set to )?"
                         rb"[\"'`]?([^\s\"'`]{4,256}+)")
NEXT_FIELD = re.compile(rb"&[\w.-]{1,40}=")
# What is written in place of a secret: a word for none, a mask, a variable or a call.
PLACEHOLDER = re.compile(rb"(?i)(none|null|nil|true|false|undefined|str|string|required|optional|missing|invalid|expired"
                         rb"|changed|your\b.*|<.*>?|\*+|x+|\.+|\$\{.*|\$\(.*|\$[A-Z_]+|\{\{?.*|%\(?\w+\)?s?|[\w.]+[(\[].*"
                         rb"|(self|config|settings|os|process|args)\..*)", re.DOTALL)

FEATURES = ("length", "digits", "upper", "distinct", "changes", "hex", "coverage", "slashes", "dots",
            "lower_runs", "symbols", "spaces", "placeholder", "secret_name", "harmless_name", "assigned", "quoted", "address")
AROUND = slice(13, 18)  # the features that come from the text around a candidate


def _features(text: bytes, begin: int, end: int, words: set[bytes], named: bool) -> list[float]:
    found, before, after = text[begin:end], text[max(0, begin - 32):begin], text[end:end + 2]
    n = len(found)
    kinds = [0 if c < 48 else 1 if c < 58 else 2 if c < 91 else 3 for c in found]
    lower = found.lower()
    return [
        n, kinds.count(1) / n, kinds.count(2) / n, len(set(lower)) / min(n, 36),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        sum(c in b"0123456789abcdef" for c in lower) / n,
        sum(len(w) for w in WORD.findall(lower) if w in words) / n,
        found.count(b"/") / n, found.count(b".") / n,
        sum(map(len, LOWER_RUN.findall(found))) / n, sum(c in b"!#$%&*?@^~" for c in found) / n, found.count(b" ") / n,
        bool(PLACEHOLDER.fullmatch(found)),
        named or bool(SECRET_NAME.search(before)), bool(HARMLESS_NAME.search(before + found[:8])),
        named or bool(ASSIGNED.search(before)), before[-1:] in (b'"', b"'") and after[:1] == before[-1:],
        before[-1:] in (b"@", b":", b"~", b"\\") or after[:1] == b"@" or b"://" in before[-24:],
    ]


def _assigned_values(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """First byte and byte after the last of every value assigned to a name of secrets."""
    signs, runs, raw = find_words(data, offsets, SIGNS), find_words(data, offsets, UNQUOTED), data.tobytes()
    row = np.searchsorted(offsets, signs.start, "right") - 1
    values: list[tuple[int, int]] = []
    for a, b, low, high in zip(signs.start.tolist(), signs.end.tolist(), offsets[row].tolist(),
                               offsets[row + 1].tolist()):
        if not NAME_END.search(raw[max(low, a - 64):a]):
            continue
        if quoted := QUOTED.match(raw, b, high):
            values.append(quoted.span(quoted.lastindex))
            continue
        begin = LEAD.match(raw, b, high).end()
        if begin == high or not UNQUOTED[data[begin]]:
            continue
        end = int(runs.end[np.searchsorted(runs.end, begin, "right")])
        if field := NEXT_FIELD.search(raw, begin, end):
            end = field.start()
        while end > begin and raw[end - 1] in b",;.)]}>":
            end -= 1
        if end == begin:
            continue
        # Of many names within one value, the first and the last one's values cover all.
        if len(values) > 1 and values[-1][1] == values[-2][1] == end:
            values.pop()
        values.append((begin, end))
    return values


def _named_values(raw: bytes) -> list[tuple[int, int]]:
    """First byte and byte after the last of passwords in addresses and sentences."""
    found = [m.span(1) for m in IN_ADDRESS.finditer(raw)]
    for m in IN_SENTENCE.finditer(raw.lower()):
        begin, end = m.span(m.lastindex)
        found.append((begin, begin + len(raw[begin:end].rstrip(b",;:.)]}")) or end))
    return found


def _key_runs(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """First byte and byte after the last of every long run of key characters with letters
    and digits.  A name and its value, joined by the first ``=``, are two runs."""
    runs = find_words(data, offsets, KEY_BYTES)
    long = runs.end - runs.start >= MIN_LENGTH
    found = []
    for a, b in zip(runs.start[long].tolist(), runs.end[long].tolist()):
        run = data[a:b].tobytes()
        name = len(run) - len(run.lstrip(b"=.-"))
        cut = run.find(b"=", name)
        parts = [(0, cut), (cut + 1, len(run))] if cut >= 0 and run[cut:].strip(b"=.-") else [(0, len(run))]
        for low, high in parts:
            part = run[low:high]
            low, high = low + len(part) - len(part.lstrip(b"=.-")), high - len(part) + len(part.rstrip(b".-"))
            piece = data[a + low:a + high]
            if high - low >= MIN_LENGTH and IS_DIGIT[piece].any() and IS_LETTER[piece].any():
                found.append((a + low, a + high))
    return found


def _candidates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and byte after the last in it, and features of each candidate."""
    data, offsets = text_bytes(texts)
    named = set(_assigned_values(data, offsets))
    # No such value reaches over a line feed, which parts the texts here.
    bounds = offsets[1:-1]
    feeds = bounds + np.arange(len(bounds))
    for a, b in _named_values(np.insert(data, bounds, 10).tobytes()):
        before = int(np.searchsorted(feeds, a))
        named.add((a - before, b - before))
    spans = sorted(named.union(_key_runs(data, offsets)))
    rows = np.searchsorted(offsets, np.array([a for a, _ in spans], np.int64), "right") - 1
    begins, ends, features = [], [], []
    text, lower, words, last = b"", b"", Counter(), -1
    for row, span in zip(rows.tolist(), spans):
        if row != last:
            text, last = data[offsets[row]:offsets[row + 1]].tobytes(), row
            lower = text.lower()
            words = Counter(WORD.findall(lower))
        a, b = span[0] - int(offsets[row]), span[1] - int(offsets[row])
        begins.append(a)
        ends.append(b)
        # Words that occur in the text only as a part of the candidate are no help.
        known = {w for w in set(WORD.findall(lower[a:b])) if words[w] != 1}
        features.append(_features(text, a, b, known, span in named))
    return (rows, np.array(begins, np.int64), np.array(ends, np.int64),
            np.array(features, float).reshape(-1, len(FEATURES)))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates: ``(id_col, begin, end, features)`` with byte places in the UTF-8 text."""
    id_field = docs.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            row, begin, end, features = _candidates(piece.column(text_col))
            yield pa.RecordBatch.from_arrays(
                [piece.column(id_col).take(pa.array(row)), pa.array(begin, pa.int32()), pa.array(end, pa.int32()),
                 pa.array(list(features), pa.list_(pa.float64()))], names=[id_col, "begin", "end", "features"])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([
        id_field, T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType()))]))


def label_by_form(candidates: DataFrame) -> DataFrame:
    """The candidates that their surroundings decide, with a ``label``.

    1: a long quoted value with letters and digits, but no spaces, assigned to a name of secrets.  0: part of an address, or named as a
    checksum, version or the like.  All others are left out."""
    value = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    secret = (value["secret_name"] > 0) & (value["assigned"] > 0) & (value["quoted"] > 0)
    secret &= ((value["length"] >= MIN_LENGTH) & (value["digits"] > 0) & (value["digits"] < 1)
               & (value["spaces"] == 0) & (value["placeholder"] == 0))
    harmless = (value["secret_name"] == 0) & ((value["address"] > 0) | (value["harmless_name"] > 0))
    return candidates.withColumn("label", F.when(secret, 1).when(harmless, 0)).filter("label is not null")


@cache
def known_findings() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the candidates in the labelled example texts."""
    texts, labels = zip(*labelled_texts())
    row, _, _, features = _candidates(pa.array(texts))
    return features, np.array(labels, float)[row]


def fit_secret_filter(findings: DataFrame, max_rows: int = 10_000) -> Trees:
    """Fit on the known findings and on ``(features, label)`` of at most ``max_rows`` labelled
    ones, those with the smallest hashes of their features.

    The known findings weigh about as much as the others, so the model knows both labels and
    all forms of secrets whatever the corpus holds.  Every finding is learned twice, once
    without its surroundings, so that the model also knows a secret by its look."""
    sample = (findings.select("features", "label").dropna()
              .orderBy(F.xxhash64("features"), "label").limit(max_rows).toPandas())
    rows, labels = known_findings()
    times = max(1, len(sample) // len(labels))
    rows, labels = np.tile(rows, (times, 1)), np.tile(labels, times)
    if len(sample):
        rows = np.concatenate([rows, np.stack(sample["features"])])
        labels = np.concatenate([labels, sample["label"].to_numpy(float)])
    bare = rows.copy()
    bare[:, AROUND] = 0
    return forest(np.concatenate([rows, bare]), np.concatenate([labels, labels]))


def scan_secrets(docs: DataFrame, model: Trees, threshold: float = 0.5, mark: str = "<secret>",
                 text_col: str = "text") -> DataFrame:
    """``docs`` plus the secrets of every whole text and the text without them.

    New columns: ``n_candidates``; ``secrets``, those with a score of at least ``threshold``
    as ``(begin, end, score)`` with byte places in the UTF-8 text, overlapping ones as one; ``redacted``, the text with
    ``mark`` in their place.  A null text has no candidates and stays null.  Columns of
    ``docs`` with these names are replaced."""
    trees = tuple(model)

    def scan(piece: pa.RecordBatch) -> list[pa.Array]:
        row, begin, end, features = _candidates(piece.column(text_col))
        score = Trees(*trees).sum(features)
        texts = piece.column(text_col).to_pylist()
        secrets: list[list[dict]] = [[] for _ in texts]
        for k in np.flatnonzero(score >= threshold).tolist():
            own = secrets[row[k]]
            if own and begin[k] < own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], int(end[k]))
                own[-1]["score"] = max(own[-1]["score"], float(score[k]))
            else:
                own.append({"begin": int(begin[k]), "end": int(end[k]), "score": float(score[k])})
        for i, found in enumerate(secrets):
            if found:
                text = texts[i].encode()
                for s in reversed(found):
                    text = text[:s["begin"]] + mark.encode() + text[s["end"]:]
                texts[i] = text.decode()
        return [pa.array(np.bincount(row, minlength=len(texts))),
                pa.array(secrets, pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32(), "score": pa.float64()}))),
                pa.array(texts, pa.string())]

    span = T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("score", T.DoubleType())])
    return with_columns(docs, text_col, [
        T.StructField("n_candidates", T.LongType()), T.StructField("secrets", T.ArrayType(span)),
        T.StructField("redacted", T.StringType())], scan)
