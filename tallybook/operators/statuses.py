"""Status feed: decoding, classification, routing and follow filtering.

Payloads are parsed once into typed columns (``decode``); all later steps are
column expressions and joins with the tracked accounts, which Spark broadcasts while
they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions import json_fields as J
from tallybook.functions.timefmt import parse_status_time

# Kinds, in the order they are tested (first match wins).
MALFORMED = "malformed"
NO_USER = "no_user"
REPLY = "reply"
OWN_RETWEET = "own_retweet"
FOREIGN_RETWEET = "foreign_retweet"
RETWEET = "retweet"
TWEET = "tweet"

TWEETS_TOPIC = "Tweets"
RETWEETS_TOPIC = "Retweets"

DECODED_COLUMNS = ["msg_id", "received_at", "status_id", "created_at", "user_id", "screen_name",
                   "reply_to_status_id", "reply_to_user_id", "retweeted_status_id",
                   "retweeted_user_id", "text", "full_text"]


def decode(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed columns of each message's payload, plus flags.

    Adds ``is_object`` (the payload is a JSON object), ``has_user`` and
    ``has_retweet`` (present and not JSON null), ``retweeted_id_str`` and all of
    :data:`DECODED_COLUMNS`.  Absent or null fields are null; ids are 64-bit.
    """
    text = F.col(payload_col)
    return (J.with_parsed(feed, payload_col)
            .select(*feed.columns,
                    J.is_json_object(text, F.col("_v")).alias("is_object"),
                    J.typed(F.col("_v"), "$.id", "bigint").alias("status_id"),
                    parse_status_time(J.typed(F.col("_v"), "$.created_at", "string")).alias("created_at"),
                    J.is_present(F.col("_v"), "$.user").alias("has_user"),
                    J.typed(F.col("_v"), "$.user.id", "bigint").alias("user_id"),
                    J.typed(F.col("_v"), "$.user.screen_name", "string").alias("screen_name"),
                    J.typed(F.col("_v"), "$.in_reply_to_status_id", "bigint").alias("reply_to_status_id"),
                    J.typed(F.col("_v"), "$.in_reply_to_user_id", "bigint").alias("reply_to_user_id"),
                    J.is_present(F.col("_v"), "$.retweeted_status").alias("has_retweet"),
                    J.typed(F.col("_v"), "$.retweeted_status.id", "bigint").alias("retweeted_status_id"),
                    J.typed(F.col("_v"), "$.retweeted_status.id_str", "string").alias("retweeted_id_str"),
                    J.typed(F.col("_v"), "$.retweeted_status.user.id", "bigint").alias("retweeted_user_id"),
                    J.typed(F.col("_v"), "$.text", "string").alias("text"),
                    J.typed(F.col("_v"), "$.extended_tweet.full_text", "string").alias("full_text"))
            .withColumn("has_user", F.col("is_object") & F.coalesce(F.col("has_user"), F.lit(False)))
            .withColumn("has_retweet", F.col("is_object") & F.coalesce(F.col("has_retweet"), F.lit(False))))


def member_ids(members: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct member keys; Spark broadcasts them in joins while they are small."""
    return members.select(key).where(F.col(key).isNotNull()).distinct()


def flag_members(df: DataFrame, key: Column, ids: DataFrame, flag: str) -> DataFrame:
    """Adds boolean ``flag``: ``key`` is one of the values in the one-column,
    duplicate-free ``ids`` (false for null keys)."""
    tag = f"_{flag}_id"
    marked = ids.select(F.col(ids.columns[0]).alias(tag))
    return (df.join(marked, key == F.col(tag), "left")
            .withColumn(flag, F.col(tag).isNotNull())
            .drop(tag))


def with_tracking(decoded: DataFrame, tracked_ids: DataFrame) -> DataFrame:
    """Adds ``author_tracked``, ``original_tracked`` and ``reply_tracked``."""
    out = flag_members(decoded, F.col("user_id"), tracked_ids, "author_tracked")
    out = flag_members(out, F.col("retweeted_user_id"), tracked_ids, "original_tracked")
    return flag_members(out, F.col("reply_to_user_id"), tracked_ids, "reply_tracked")


def is_reply(reply_to: Column) -> Column:
    return reply_to.isNotNull() & (reply_to != 0)


def kind_of() -> Column:
    """The message kind; first match wins."""
    return (F.when(~F.col("is_object"), F.lit(MALFORMED))
            .when(~F.col("has_user"), F.lit(NO_USER))
            .when(is_reply(F.col("reply_to_status_id")), F.lit(REPLY))
            .when(F.col("has_retweet") & F.col("author_tracked"), F.lit(OWN_RETWEET))
            .when(F.col("has_retweet") & ~F.col("original_tracked"), F.lit(FOREIGN_RETWEET))
            .when(F.col("has_retweet"), F.lit(RETWEET))
            .otherwise(F.lit(TWEET)))


def classify(decoded_tracked: DataFrame) -> DataFrame:
    """Adds ``kind`` to decoded messages that carry the tracking flags."""
    return decoded_tracked.withColumn("kind", kind_of())


def plain_posts(decoded: DataFrame) -> DataFrame:
    """Plain posts: a JSON object with a user, not a reply, not a repost.

    These are routed whoever the author is, so no tracking flags are needed.
    """
    return decoded.where(F.col("has_user") & ~is_reply(F.col("reply_to_status_id"))
                         & ~F.col("has_retweet"))


def routed_reposts(classified: DataFrame) -> DataFrame:
    """Reposts of tracked accounts' posts by untracked users, with ``post_id``
    (the original's ``id_str`` as a 64-bit integer)."""
    return (classified.where(F.col("kind") == RETWEET)
            .withColumn("post_id", F.col("retweeted_id_str").try_cast("bigint")))


def route(classified: DataFrame) -> DataFrame:
    """(topic, value) for plain posts (author screen name to ``Tweets``) and
    routed reposts (original post id to ``Retweets``); other kinds drop out."""
    topic = (F.when(F.col("kind") == TWEET, F.lit(TWEETS_TOPIC))
             .when(F.col("kind") == RETWEET, F.lit(RETWEETS_TOPIC)))
    value = F.when(F.col("kind") == TWEET, F.col("screen_name")).otherwise(F.col("retweeted_id_str"))
    return (classified.where(F.col("kind").isin(TWEET, RETWEET))
            .withColumn("topic", topic).withColumn("value", value))


def unknown_authors(classified: DataFrame) -> DataFrame:
    """Plain posts by untracked authors (they are still routed)."""
    return classified.where((F.col("kind") == TWEET) & ~F.col("author_tracked"))


# A leading mention: '@' and a name of letters, digits and underscores.
LEADING_MENTION = r"^@([\p{L}\p{Nd}_]+)"


def follow_reasons(decoded_tracked: DataFrame, tracked: DataFrame) -> DataFrame:
    """Messages a follow filter on the tracked accounts delivers, with ``reason``:
    ``author``, ``reply``, ``repost`` or ``mention`` (first that applies)."""
    names = member_ids(tracked.select(F.lower("screen_name").alias("name")), "name")
    mention = F.lower(F.regexp_extract(F.col("text"), LEADING_MENTION, 1))
    df = flag_members(decoded_tracked.where(F.col("has_user")), F.when(mention != "", mention),
                      names, "mention_tracked")
    reason = (F.when(F.col("author_tracked"), F.lit("author"))
              .when(F.col("reply_tracked"), F.lit("reply"))
              .when(F.col("original_tracked"), F.lit("repost"))
              .when(F.col("mention_tracked"), F.lit("mention")))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per status id: its earliest delivery (ties by smaller msg_id)."""
    first = F.min(F.struct("received_at", "msg_id"))
    return (decoded.where(F.col("is_object") & F.col("status_id").isNotNull())
            .groupBy("status_id").agg(first.alias("_first"))
            .select("status_id", "_first.msg_id", "_first.received_at"))


def engagement(decoded: DataFrame, tracked: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Posts of each tracked account per UTC day of arrival, with the reposts and replies
    that untracked users made of them and the number of these people.

    Only the first delivery of a status counts.  There is a row for each account and day
    from ``first_day`` to ``last_day`` (days since 1970), zeros included.
    """
    first = F.min(F.struct("received_at", "msg_id", "user_id", "reply_to_status_id", "reply_to_user_id",
                           "has_retweet", "retweeted_user_id"))
    statuses = (decoded.where(F.col("has_user") & F.col("status_id").isNotNull())
                .groupBy("status_id").agg(first.alias("_first")).select("_first.*"))
    reply = F.coalesce(is_reply(F.col("reply_to_status_id")), F.lit(False))
    post = ~reply & ~F.col("has_retweet")
    about = (F.when(reply, F.col("reply_to_user_id")).when(F.col("has_retweet"), F.col("retweeted_user_id"))
             .otherwise(F.col("user_id")))
    accounts = tracked.dropDuplicates(["user_id"]).select(F.col("user_id").alias("account"), "screen_name")
    events = (statuses.select(F.floor(F.unix_seconds("received_at") / 86400).cast("int").alias("day"),
                              about.alias("account"), "user_id", reply.alias("reply"), post.alias("post"))
              .join(accounts.select("account"), "account"))
    counted = (flag_members(events, F.col("user_id"), member_ids(tracked), "author_tracked")
               .where(F.col("post") | ~F.col("author_tracked"))
               .groupBy("day", "account")
               .agg(F.count_if("post").alias("n_posts"),
                    F.count_if(~F.col("post") & ~F.col("reply")).alias("n_reposts"),
                    F.count_if("reply").alias("n_replies"),
                    F.count_distinct(F.when(~F.col("post"), F.col("user_id"))).alias("n_people")))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    return (accounts.select(days, "account", "screen_name").join(counted, ["day", "account"], "left")
            .select(F.date_from_unix_date("day").alias("day"), F.col("account").alias("user_id"), "screen_name",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_posts", "n_reposts", "n_replies", "n_people")]))


def late_arrivals(decoded: DataFrame, max_delay_seconds: float = 60) -> DataFrame:
    """Messages received more than ``max_delay_seconds`` after creation."""
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (decoded.where(F.col("is_object") & F.col("status_id").isNotNull()
                          & F.col("created_at").isNotNull())
            .withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > F.lit(float(max_delay_seconds))))
