"""Review lines: JSON objects with a string ``asin`` and a numeric ``overall``.

Validation runs on the JVM over the VARIANT form of each line, so invalid lines
are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import json_fields as J

# Reasons, in the order the checks are applied.
NOT_JSON = "not_json"
NO_ASIN = "no_asin"
NO_RATING = "no_rating"
BAD_RATING = "bad_rating"
BAD_TIME = "bad_time"

# Review times are whole epoch seconds up to the end of the year 2099.
LAST_TIME = 4_102_444_799


def check_reviews(lines: DataFrame, line_col: str = "line", timed: bool = False) -> DataFrame:
    """Adds ``asin``, ``overall`` and ``reason`` (null for a valid line).

    reason is the first failing check: ``not_json`` (empty, truncated or not an
    object), ``no_asin`` (missing, null or not a string), ``no_rating`` (missing
    or null), ``bad_rating`` (not a JSON number; integers are numbers).  With ``timed``
    a line also needs ``unixReviewTime``, a JSON integer from 0 to :data:`LAST_TIME`, which
    comes out as ``review_time``; else it fails with ``bad_time``.
    """
    text = F.col(line_col)
    v = F.col("_v")
    asin_type = J.field_type(v, "$.asin")
    rating_type = J.field_type(v, "$.overall")
    reason = (F.when(~J.is_json_object(text, v), F.lit(NOT_JSON))
              .when(asin_type.isNull() | (asin_type != "STRING"), F.lit(NO_ASIN))
              .when(rating_type.isNull() | (rating_type == "VOID"), F.lit(NO_RATING))
              .when(~J.is_number_type(rating_type), F.lit(BAD_RATING)))
    extra = {}
    if timed:
        seconds = F.when(J.field_type(v, "$.unixReviewTime").isin(*J.INTEGER_TYPES),
                         J.typed(v, "$.unixReviewTime", "bigint"))
        reason = reason.when(~F.coalesce(seconds.between(0, LAST_TIME), F.lit(False)), F.lit(BAD_TIME))
        extra = {"review_time": F.when(F.col("reason").isNull(), seconds)}
    return (J.with_parsed(lines, line_col)
            .withColumn("reason", reason)
            .withColumn("asin", F.when(F.col("reason").isNull(),
                                       J.typed(F.col("_v"), "$.asin", "string")))
            .withColumn("overall", F.when(F.col("reason").isNull(),
                                          J.typed(F.col("_v"), "$.overall", "double")))
            .withColumns(extra)
            .drop("_v"))


def valid_reviews(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(asin, overall) of every valid review line; repeated lines each count."""
    return (check_reviews(lines.select(line_col), line_col)
            .where(F.col("reason").isNull())
            .select("asin", "overall"))


def review_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with their reason; every input column is kept."""
    cols = lines.columns
    return (check_reviews(lines, line_col)
            .where(F.col("reason").isNotNull())
            .select(*cols, "reason"))
