"""Document fingerprints: a Merkle tree over phrases, paragraphs and sections.

A node's hash covers its children's hashes, so equal roots mean equal texts, and two texts
are compared by going down only where hashes differ.  A fingerprint is a string: the root,
a colon, and the tree, with ``/`` between sections, ``,`` between paragraphs and eight hex
digits for each phrase.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm.arrays import with_columns

# A paragraph's sentences, in parts of at most this many characters.
PHRASE = re.compile(r"[^.!?]{1,48}[.!?]*|[.!?]+")

# A section ends at a blank line, or after a paragraph whose hash says so: on average after
# this many, and at the same places however the text before them changes.
SECTION_PARAGRAPHS = 8


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def merkle_tree(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    sections, section, hashes, section_hashes = [], [], b"", b""
    for paragraph in (text or "").split("\n"):
        phrases = [_digest(p.encode()) for p in PHRASE.findall(paragraph)]
        node = _digest(b"".join(phrases))
        section.append("".join([p[:4].hex() for p in phrases]))
        hashes += node
        if not phrases or node[0] % SECTION_PARAGRAPHS == 0:
            sections.append(",".join(section))
            section_hashes += _digest(hashes)
            section, hashes = [], b""
    if section:
        sections.append(",".join(section))
        section_hashes += _digest(hashes)
    return f"{_digest(section_hashes).hex()}:{'/'.join(sections)}"


def _different(a: str, b: str, separator: str) -> tuple[list[str], list[str], int]:
    """The parts of two nodes that the other lacks, and the phrases in the common parts."""
    left, right = Counter(a.split(separator)), Counter(b.split(separator))
    common = left & right
    same = sum(n * (len(part) - part.count(",")) for part, n in common.items()) // 8
    return list((left - common).elements()), list((right - common).elements()), same


def tree_likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1 for equal texts."""
    if a[:32] == b[:32]:
        return 1.0
    a, b = a[33:], b[33:]
    total = (len(a) - a.count(",") - a.count("/") + len(b) - b.count(",") - b.count("/")) // 8
    left, right, same = _different(a, b, "/")
    left, right, more = _different(",".join(left), ",".join(right), ",")
    phrases = [Counter(part[i:i + 8] for part in side for i in range(0, len(part), 8)) for side in (left, right)]
    return 2 * (same + more + (phrases[0] & phrases[1]).total()) / total if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``a`` that ``b`` does not have."""
    if a[:32] == b[:32]:
        return []
    kept = Counter(b[33:].replace("/", ",").split(","))
    changed = []
    for i, paragraph in enumerate(a[33:].replace("/", ",").split(",")):
        if kept[paragraph]:
            kept[paragraph] -= 1
        else:
            changed.append(i)
    return changed


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` plus the fingerprints of whole texts; ``columns`` names the text column of each
    new one.  Null and empty texts share one fingerprint.  A column of ``df`` with the name of
    a new one is replaced."""
    fields = [T.StructField(name, T.StringType()) for name in columns]
    return with_columns(df, next(iter(columns.values())), fields, lambda piece: [
        pa.array(map(merkle_tree, piece.column(text_col).to_pylist()), pa.string())
        for text_col in columns.values()])


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null if one of them is."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else tree_likeness(x, y)
                          for x, y in zip(left, right)], dtype=float)

    return F.pandas_udf(compare, "double")(a, b)


def edits(a: str | Column, b: str | Column) -> Column:
    """Numbers of the paragraphs of the first fingerprint that the second lacks."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else changed_paragraphs(x, y)
                          for x, y in zip(left, right)], dtype=object)

    return F.pandas_udf(compare, "array<int>")(a, b)
