"""Decoding of Python dict literals, with JSON objects accepted too.

Product metadata arrives as ``repr`` output of Python dicts: single quotes,
``u''`` prefixes, ``\\xe9`` escapes, ``None``/``True``/``False``.  No built-in Spark
parser accepts that grammar, so this is the one Arrow-batched Python step of the
product jobs; it runs per partition on the executors and returns only the two
fields the jobs read.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = T.StructType([
    T.StructField("parsed", T.BooleanType(), False),
    T.StructField("asin", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
])


def decode_record(line: str | None) -> dict | None:
    """The dict a line holds as a Python literal or a JSON object, else None."""
    if line is None:
        return None
    try:
        value = json.loads(line)  # first, since only JSON joins "\\ud83d\\ude00" and reads "\\/" as a slash
    except (ValueError, RecursionError):
        try:
            value = ast.literal_eval(line)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return value if isinstance(value, dict) else None


def _string_or_none(value):
    """A string in valid Unicode: halves of a surrogate pair are joined, single ones replaced."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _record_fields_batch(lines: pd.Series) -> pd.DataFrame:
    parsed, asins, titles = [], [], []
    for line in lines:
        record = decode_record(line)
        parsed.append(record is not None)
        asins.append(_string_or_none(record.get("asin")) if record is not None else None)
        titles.append(_string_or_none(record.get("title")) if record is not None else None)
    return pd.DataFrame({"parsed": parsed, "asin": asins, "title": titles})


# Marked non-deterministic only so that the optimizer evaluates it once per row:
# a filter on its result is otherwise pushed below the projection by inlining,
# which runs the Python decoder a second time.
_record_fields = F.pandas_udf(_record_fields_batch, RECORD_FIELDS).asNondeterministic()


def record_fields(line: Column) -> Column:
    """struct(parsed, asin, title): ``parsed`` tells whether the line is a dict
    literal or JSON object; ``asin`` and ``title`` are set only when they are
    strings in the record."""
    return _record_fields(line)


RECORD_CATEGORIES = T.StructType([
    T.StructField("parsed", T.BooleanType(), False),
    T.StructField("asin", T.StringType(), True),
    T.StructField("categories", T.ArrayType(T.StringType()), True),
])


def _category_names(record: dict) -> list[str]:
    """The distinct strings in the lists within the record's ``categories`` list."""
    paths = record.get("categories")
    paths = paths if isinstance(paths, (list, tuple)) else ()
    names = (_string_or_none(name) for path in paths if isinstance(path, (list, tuple)) for name in path)
    return list(dict.fromkeys(name for name in names if name is not None))


def _record_categories_batch(lines: pd.Series) -> pd.DataFrame:
    records = [decode_record(line) for line in lines]
    return pd.DataFrame({
        "parsed": [record is not None for record in records],
        "asin": [None if record is None else _string_or_none(record.get("asin")) for record in records],
        "categories": [None if record is None else _category_names(record) for record in records]})


_record_categories = F.pandas_udf(_record_categories_batch, RECORD_CATEGORIES).asNondeterministic()


def record_categories(line: Column) -> Column:
    """struct(parsed, asin, categories) of a record, as in :func:`record_fields`."""
    return _record_categories(line)


RECORD_PURCHASES = T.StructType([
    *RECORD_FIELDS.fields,
    T.StructField("also_bought", T.ArrayType(T.StringType()), True),
])


def _also_bought(record: dict) -> list[str]:
    """The distinct strings in the ``also_bought`` list within the record's ``related``."""
    related = record.get("related")
    others = related.get("also_bought") if isinstance(related, dict) else None
    names = map(_string_or_none, others if isinstance(others, (list, tuple)) else ())
    return list(dict.fromkeys(name for name in names if name is not None))


def _record_purchases_batch(lines: pd.Series) -> pd.DataFrame:
    records = [decode_record(line) for line in lines]
    return pd.DataFrame({
        "parsed": [record is not None for record in records],
        **{name: [None if record is None else _string_or_none(record.get(name)) for record in records]
           for name in ("asin", "title")},
        "also_bought": [None if record is None else _also_bought(record) for record in records]})


_record_purchases = F.pandas_udf(_record_purchases_batch, RECORD_PURCHASES).asNondeterministic()


def record_purchases(line: Column) -> Column:
    """struct(parsed, asin, title, also_bought) of a record, as in :func:`record_fields`."""
    return _record_purchases(line)
