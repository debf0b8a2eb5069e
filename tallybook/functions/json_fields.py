"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses on the JVM and keeps each value's JSON type, so a
rating written as the string ``"4.0"`` can be told apart from the number 4.0,
which a schema-driven ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json(text: Column) -> Column:
    """An array of one VARIANT: that of ``text`` when all of it is one JSON value, else null.

    The parser stops after the first value, so the text is read as the first of two
    elements of an array; anything after its value breaks that form.  The second is a hash of
    the text, which the text itself cannot hold.  Both are looked up within ``transform``,
    which parses the text once for them.
    """
    end = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    return F.transform(F.array(both), lambda pair: F.when(
        F.try_variant_get(pair, "$[1]", "string") == end, F.variant_get(pair, "$[0]", "variant")))


def with_parsed(df: DataFrame, text_col: str, name: str = "_v") -> DataFrame:
    """Adds column ``name``: the VARIANT of ``text_col``, parsed once per row.

    The parse sits in a one-element generator, which filters on values derived
    from it cannot be pushed below; otherwise the optimizer would inline (and
    re-run) the parse inside every pushed-down predicate.  Of a repeated key the last
    value counts, which is a setting of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.explode(parse_json(F.col(text_col))).alias(name))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and its top-level value is an object."""
    return parsed.isNotNull() & text.rlike(r"^\s*\{")


def field(parsed: Column, path: str) -> Column:
    """The VARIANT at JSONPath ``path``; SQL null when absent."""
    return F.variant_get(parsed, path, "variant")


def field_type(parsed: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..> or VOID for a JSON null; SQL null
    when the path is absent."""
    return F.schema_of_variant(field(parsed, path))


def is_present(parsed: Column, path: str) -> Column:
    """The path exists and its value is not JSON null."""
    v = field(parsed, path)
    return v.isNotNull() & ~F.is_variant_null(v)


INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_number_type(type_name: Column) -> Column:
    """A JSON number, integral or not."""
    return (type_name.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE")
            | type_name.startswith("DECIMAL"))


def typed(parsed: Column, path: str, sql_type: str) -> Column:
    """Value at ``path`` cast to ``sql_type``; null when absent or not castable."""
    return F.try_variant_get(parsed, path, sql_type)
