"""CSV and text writers and readers.

Writers produce headerless RFC 4180 CSV: a field is quoted only when it holds a
comma, a quote or a line break, inner quotes are doubled, spaces are kept and
doubles are written in full precision.  ``single_file`` gathers the output into
one part file through a final one-task stage: meant for bounded results such as a
search, since the upstream stages stay fully parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions.text import RFC4180_OPTIONS

# Records end with a line feed.  Fixing it also stops the multi-line reader
# from guessing the separator from a carriage return inside a quoted field.
LINE_SEP = "\n"


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Headerless RFC 4180 CSV at ``path``; ``mode='overwrite'`` replaces an
    earlier output there (jobs use it only for their own output folders)."""
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).options(**RFC4180_OPTIONS).option("lineSep", LINE_SEP)
        .option("header", "false").option("emptyValue", '""').csv(path))


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Writes one text line per row, unchanged; ``mode`` as for :func:`write_csv`."""
    df.select(col).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per text line: (line).

    By default a line ends at LF, CRLF or CR.  With ``line_sep`` only that
    separator ends a line, and one trailing CR (from CRLF files) is removed.
    """
    if line_sep is None:
        return spark.read.text(path).withColumnRenamed("value", "line")
    return (spark.read.option("lineSep", line_sep).text(path)
            .select(F.regexp_replace("value", "\r$", "").alias("line")))


# Null token for reading files that hold no nulls: it cannot occur in text, so
# a quoted empty field reads back as an empty string rather than null.
NO_NULLS = "\u0000"


def read_headerless_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless RFC 4180 CSV written by :func:`write_csv`, bound to ``schema``
    (values are never null; ``""`` reads back as an empty string)."""
    return (spark.read.schema(schema).options(**RFC4180_OPTIONS).option("lineSep", LINE_SEP)
            .option("header", "false").option("mode", "FAILFAST")
            .option("nullValue", NO_NULLS).option("emptyValue", "")
            .option("multiLine", "true").csv(path))


def parse_csv_lines(lines: DataFrame, schema: str, line_col: str = "line") -> DataFrame:
    """Parses each text line as one CSV record by CSV rules (quotes honoured),
    keeping the line itself; fields come out under ``schema``'s names."""
    names = [f.name for f in T.StructType.fromDDL(schema).fields]
    options = dict(RFC4180_OPTIONS, nullValue=NO_NULLS, emptyValue="")
    return (lines.withColumn("_rec", F.from_csv(F.col(line_col), schema, options))
            .select(*[F.col(f"_rec.{n}").alias(n) for n in names], *lines.columns))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record with its text: (line).

    Unlike a text line, a record goes on over line breaks within quotes.  The CSV reader
    finds the records; declared to have one field, it hands back every longer one as it
    stands.  A file is read by one task, so large files without such fields are better
    read by lines.
    """
    records = (spark.read.schema("only STRING, record STRING").options(**RFC4180_OPTIONS)
               .option("lineSep", LINE_SEP).option("multiLine", "true").option("mode", "PERMISSIVE")
               .option("nullValue", NO_NULLS).option("columnNameOfCorruptRecord", "record").csv(path))
    return records.select(F.coalesce("record", "only").alias("line"))


# Stands before a quoted field that reads like the null token, to tell it from an unquoted one.
QUOTED = "\u0001"


def read_headered_csv(spark: SparkSession, path: str, schema: str, header: str,
                      null_token: str = "null", multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Headered CSV with ``schema`` bound by position; malformed lines dropped.

    Returns ``(rows, dropped)``.  Each text line, or with ``multi_line`` each record
    of :func:`read_records`, is parsed by CSV rules into the
    declared types; a line with too few or too many fields, or a field that does
    not convert, is malformed and goes to ``dropped`` as ``(line)``.  An unquoted
    ``null_token`` is null, a quoted one is text.  The header
    line (equal to ``header``) is skipped.  Because the malformed test is an
    explicit filter on the parse result, the rows kept are the same whichever
    columns a later step reads, and ``count()`` agrees with ``collect()``.
    """
    options = dict(RFC4180_OPTIONS, mode="PERMISSIVE", nullValue=null_token,
                   columnNameOfCorruptRecord="_malformed")
    lines = read_records(spark, path) if multi_line else read_lines(spark, path, LINE_SEP)
    lines = lines.where(F.col("line") != F.lit(header))
    # Quotes within a field are doubled, so this finds whole fields only.
    marked = F.regexp_replace("line", f'(^|,)"{re.escape(null_token)}"(?=,|\\r?$)', f'$1"{QUOTED}{null_token}"')
    parsed = lines.withColumn("_rec", F.from_csv(marked, schema + ", _malformed STRING", options))
    fields = {f.name: F.col(f"_rec.{f.name}") for f in T.StructType.fromDDL(schema).fields}
    texts = {f.name for f in T.StructType.fromDDL(schema).fields if isinstance(f.dataType, T.StringType)}
    rows = parsed.where(F.col("_rec._malformed").isNull()).select(*[
        (F.when(c == QUOTED + null_token, null_token).otherwise(c) if n in texts else c).alias(n)
        for n, c in fields.items()])
    dropped = parsed.where(F.col("_rec._malformed").isNotNull()).select("line")
    return rows, dropped


MOVIES_CSV_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
MOVIES_CSV_HEADER = "movieId,title,genres"
RATINGS_CSV_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, timestamp BIGINT"
RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"


def read_movies_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Film catalogue CSV (``movieId,title,genres``): ``(movies, dropped records)``.
    Titles may hold line breaks."""
    return read_headered_csv(spark, path, MOVIES_CSV_SCHEMA, MOVIES_CSV_HEADER, multi_line=True)


def read_ratings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Ratings CSV (``userId,movieId,rating,timestamp``): ``(ratings, dropped)``."""
    return read_headered_csv(spark, path, RATINGS_CSV_SCHEMA, RATINGS_CSV_HEADER)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_inferred(spark: SparkSession, path: str,
                      if_empty: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Headered CSV with names from the header and types from all values: ``(rows, types)``.

    A column of whole numbers is BIGINT, one of other numbers DOUBLE, any other STRING.
    Empty fields are null and have no say; a column without values takes its type from
    ``if_empty``, or is a STRING."""
    text = spark.read.options(**RFC4180_OPTIONS).option("nullValue", "").option("header", "true").csv(path)
    columns = {name: F.col(f"`{name}`") for name in text.columns}
    whole = [F.bool_and(F.when(c.isNotNull(), c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()))
             for c in columns.values()]
    number = [F.bool_and(c.rlike(NUMBER)) for c in columns.values()]
    found = text.agg(F.array(*whole), F.array(*number)).first() if columns else ([], [])
    types = {}
    for name, is_whole, is_number in zip(columns, *found):
        types[name] = ((if_empty or {}).get(name, "STRING") if is_number is None
                       else "BIGINT" if is_whole else "DOUBLE" if is_number else "STRING")
    return text.select(*[c.cast(types[name]).alias(name) for name, c in columns.items()]), types
