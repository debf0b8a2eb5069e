"""Status feed queries: decoding, classification, routing, windowed author
counts, repost totals and reports, producer log checks.

Every function reads the ``status_feed`` (and where needed ``tracked_accounts``,
``post_archive`` or ``producer_log``) table from ``tables_dir``.  The same
transformations run on streaming DataFrames in :mod:`tallybook.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import logs as L
from tallybook.operators import reposts as R
from tallybook.operators import statuses as S
from tallybook.operators import windows as W
from tallybook.operators.positions import with_positions
from tallybook.session import job_dir
from tallybook.tables import load_table


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "status_feed").select("msg_id", "received_at", "payload")


def tracked_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "tracked_accounts").select("user_id", "screen_name", "name")


def classified_feed(feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Decoded messages with tracking flags and ``kind``."""
    return S.classify(S.with_tracking(S.decode(feed), S.member_ids(tracked)))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_feed(feed_table(spark, tables_dir), tracked_table(spark, tables_dir))


def routed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded plain posts of the feed (routed whoever the author is)."""
    return S.plain_posts(S.decode(feed_table(spark, tables_dir)))


def routed_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded reposts of tracked accounts' posts by untracked users."""
    return S.routed_reposts(_classified(spark, tables_dir))


# ---------------------------------------------------------------------------
# Decoding and classification


def decode_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of every message whose payload is a JSON object."""
    decoded = S.decode(feed_table(spark, tables_dir))
    return decoded.where(F.col("is_object")).select(*S.DECODED_COLUMNS)


def status_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not a JSON object, unchanged."""
    decoded = S.decode(feed_table(spark, tables_dir))
    return decoded.where(~F.col("is_object")).select("msg_id", "received_at", "payload")


def classify_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of every message."""
    return _classified(spark, tables_dir).select("msg_id", "kind")


def unknown_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain posts by authors outside the tracked accounts."""
    return S.unknown_authors(_classified(spark, tables_dir)).select("msg_id", "user_id", "screen_name")


def follow_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a follow filter on the tracked accounts delivers, with reason."""
    tracked = tracked_table(spark, tables_dir)
    flagged = S.with_tracking(S.decode(feed_table(spark, tables_dir)), S.member_ids(tracked))
    return S.follow_reasons(flagged, tracked).select("msg_id", "reason")


def tracked_screen_names(spark: SparkSession, tables_dir: str,
                         ids: Sequence[int] | None = None) -> DataFrame:
    """Given tracked ids (default: all) with their screen names, numbered by
    screen name in binary order, ties by id."""
    tracked = tracked_table(spark, tables_dir)
    if ids is not None:
        tracked = tracked.where(F.col("user_id").isin(list(dict.fromkeys(ids))))
    found = tracked.select("user_id", "screen_name").dropDuplicates(["user_id"])
    return with_positions(found, [F.col("screen_name").asc(), F.col("user_id").asc()]).select(
        "user_id", "screen_name", "position")


def distinct_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each status id."""
    return S.first_deliveries(S.decode(feed_table(spark, tables_dir)))


def status_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival hour and kind."""
    return (_classified(spark, tables_dir)
            .groupBy(W.bucket_start(F.col("received_at"), 3600).alias("hour_start"), "kind")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def late_status_arrivals(spark: SparkSession, tables_dir: str,
                         max_delay_seconds: float = 60) -> DataFrame:
    """Messages received more than ``max_delay_seconds`` after creation."""
    return (S.late_arrivals(S.decode(feed_table(spark, tables_dir)), max_delay_seconds)
            .select("msg_id", "status_id", "created_at", "received_at", "delay_seconds"))


def routed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, received_at, topic, value) for plain posts and routed reposts."""
    return S.route(_classified(spark, tables_dir)).select("msg_id", "received_at", "topic", "value")


def account_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked account and day: its posts, the reposts and replies they drew from
    others, and how many people these were."""
    feed, tracked = feed_table(spark, tables_dir), tracked_table(spark, tables_dir)
    day = [F.floor(F.unix_seconds(bound("received_at")) / 86400).cast("int") for bound in (F.min, F.max)]
    first, last = feed.agg(*day).first()
    if first is None:
        return _empty(spark, "day date, user_id bigint, screen_name string, n_posts bigint, n_reposts bigint, "
                             "n_replies bigint, n_people bigint")
    return S.engagement(S.decode(feed), tracked, first, last)


# ---------------------------------------------------------------------------
# Author counts


def author_counts_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 30) -> DataFrame:
    """Plain posts per author in each ``seconds`` batch interval of arrival."""
    return W.tumbling_counts(routed_posts(spark, tables_dir), "received_at", "screen_name",
                             seconds, "n_posts", start_name="batch_start", end_name="batch_end")


def author_counts(spark: SparkSession, tables_dir: str, minutes: int = 1,
                  offset_minutes: int = 0) -> DataFrame:
    """Plain posts per author in tumbling windows of ``minutes`` of arrival."""
    return W.tumbling_counts(routed_posts(spark, tables_dir), "received_at", "screen_name",
                             minutes * 60, "n_posts", offset_seconds=offset_minutes * 60)


def author_counts_1min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_counts(spark, tables_dir, 1)


def author_counts_10min(spark: SparkSession, tables_dir: str, offset_minutes: int = 0) -> DataFrame:
    return author_counts(spark, tables_dir, 10, offset_minutes)


def author_counts_sliding(spark: SparkSession, tables_dir: str,
                          sizes_minutes: Sequence[int] = (1, 10), slide_seconds: int = 30) -> DataFrame:
    """Plain posts per author over the last 1 and 10 minutes, every 30 seconds."""
    posts = routed_posts(spark, tables_dir)
    parts = [W.sliding_counts(posts, "received_at", "screen_name", m * 60, slide_seconds, "n_posts")
             .select(F.lit(m).cast("int").alias("window_minutes"), "*") for m in sizes_minutes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_author_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Top n authors per 1-minute window by count, ties by screen name."""
    counts = author_counts(spark, tables_dir, 1)
    return (W.top_n_per_window(counts, "window_start", "n_posts", "screen_name", n)
            .select("window_start", "rank", "screen_name", "n_posts"))


def author_counts_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain posts per author in 1-minute windows of creation time."""
    posts = routed_posts(spark, tables_dir).where(F.col("created_at").isNotNull())
    return W.tumbling_counts(posts, "created_at", "screen_name", 60, "n_posts")


def author_window_counts(posts: DataFrame, sizes_minutes: Sequence[int] = (1, 10)) -> DataFrame:
    """(window_minutes, window_start, window_end, screen_name, n_posts) for
    tumbling windows of each size."""
    parts = [W.tumbling_counts(posts, "received_at", "screen_name", m * 60, "n_posts")
             .select(F.lit(m).cast("int").alias("window_minutes"), "*") for m in sizes_minutes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reposts


def repost_counts_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Routed reposts per original post in each ``seconds`` batch of arrival."""
    return W.tumbling_counts(routed_reposts(spark, tables_dir), "received_at", "post_id", seconds,
                             "n_reposts", start_name="batch_start", end_name="batch_end")


def repost_window_counts(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Routed reposts per post within each window, counted afresh."""
    return W.tumbling_counts(routed_reposts(spark, tables_dir), "received_at", "post_id",
                             minutes * 60, "n_reposts")


def _reposts_and_last_tick(spark: SparkSession, tables_dir: str):
    feed = feed_table(spark, tables_dir)
    bounds = R.tick_bounds(feed)
    reposts = S.routed_reposts(classified_feed(feed, tracked_table(spark, tables_dir)))
    return reposts, (bounds[1] if bounds else None)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def repost_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute tick, the all-time repost total of every reposted post."""
    reposts, last = _reposts_and_last_tick(spark, tables_dir)
    if last is None:
        return _empty(spark, "snapshot_at timestamp, post_id bigint, total bigint")
    return R.running_totals(reposts, last)


def repost_leaderboard(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per minute tick, the n posts with the highest totals."""
    reposts, last = _reposts_and_last_tick(spark, tables_dir)
    if last is None:
        return _empty(spark, "snapshot_at timestamp, rank int, post_id bigint, total bigint")
    return R.leaderboard_from_reposts(reposts, last, n)


def repost_window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 15-minute window, each post's largest running total."""
    reposts, last = _reposts_and_last_tick(spark, tables_dir)
    if last is None:
        return _empty(spark, "window_start timestamp, window_end timestamp, post_id bigint, max_total bigint")
    return R.window_max(reposts, last)


def top_posts_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Every 15 minutes, the n most reposted posts with author and text."""
    reposts, last = _reposts_and_last_tick(spark, tables_dir)
    if last is None:
        return _empty(spark, "window_start timestamp, window_end timestamp, rank int, post_id bigint, "
                             "total bigint, screen_name string, text string, deleted boolean")
    archive = load_table(spark, tables_dir, "post_archive").select("post_id", "screen_name", "text", "full_text")
    return R.top_posts_from_reposts(reposts, last, archive, n)


def top_posts_text(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The posts of :func:`top_posts_report` as readable messages, one per post."""
    return top_posts_report(spark, tables_dir, n).select(
        "window_start", "window_end", "rank", R.post_message().alias("message"))


def approx_distinct_reposters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reposting accounts per post and 15-minute window."""
    return R.distinct_reposters(routed_reposts(spark, tables_dir))


def approx_top_reposted_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most reposted tracked posts over the whole feed."""
    return R.most_reposted(routed_reposts(spark, tables_dir), k)


# ---------------------------------------------------------------------------
# Producer log


def _log_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.post_lines(load_table(spark, tables_dir, "producer_log").select("line_id", "line"))


def producer_log_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post lines from which no author screen name can be read."""
    return L.unnamed_post_lines(_log_posts(spark, tables_dir)).select("line_id", "line")


def producer_log_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post lines per screen name, numbered by name descending; post lines
    without a name are written to ``out_dir/unmatched``."""
    out_dir = out_dir or job_dir(spark, "producer_log_check")
    posts = _log_posts(spark, tables_dir)
    L.unnamed_post_lines(posts).select("line_id", "line").write.mode("overwrite").parquet(f"{out_dir}/unmatched")
    counts = L.author_line_counts(posts)
    return with_positions(counts, [F.col("screen_name").desc()]).select("screen_name", "n_lines", "position")


def log_count_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts in the producer log against routed posts of the feed, per author and ten-minute
    window.  Post lines without a name or a time are written to ``out_dir/unreadable``."""
    out_dir = out_dir or job_dir(spark, "log_count_check")
    lines = L.with_time(_log_posts(spark, tables_dir))
    readable = F.col("has_name") & F.col("logged_at").isNotNull()
    lines.where(~readable).select("line_id", "line").write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    return L.compare_counts(
        lines.where(readable).select(F.col("logged_at").alias("at"), "screen_name"),
        routed_posts(spark, tables_dir).select(F.col("received_at").alias("at"), "screen_name"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) with the default parameters; used by the
# tests as an independent statement of the results.

_DECODED_SQL = """
WITH msgs AS (
  SELECT msg_id, received_at, payload,
         coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' AS is_object
  FROM status_feed
), decoded AS (
  SELECT msg_id, received_at, payload, is_object,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) END AS status_id,
    CASE WHEN is_object THEN try_strptime(json_extract_string(payload, '$.created_at'),
                                          '%a %b %d %H:%M:%S %z %Y') END AS created_at,
    CASE WHEN is_object THEN coalesce(json_type(payload, '$.user'), 'NULL') <> 'NULL' ELSE false END AS has_user,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.user.screen_name') END AS screen_name,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.in_reply_to_status_id') AS BIGINT) END AS reply_to_status_id,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.in_reply_to_user_id') AS BIGINT) END AS reply_to_user_id,
    CASE WHEN is_object THEN coalesce(json_type(payload, '$.retweeted_status'), 'NULL') <> 'NULL' ELSE false END AS has_retweet,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.retweeted_status.id') AS BIGINT) END AS retweeted_status_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.retweeted_status.id_str') END AS retweeted_id_str,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(payload, '$.retweeted_status.user.id') AS BIGINT) END AS retweeted_user_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.text') END AS text,
    CASE WHEN is_object THEN json_extract_string(payload, '$.extended_tweet.full_text') END AS full_text
  FROM msgs
), tracked AS (SELECT DISTINCT user_id FROM tracked_accounts
), kinds AS (
  SELECT d.*,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN NOT has_user THEN 'no_user'
         WHEN coalesce(reply_to_status_id, 0) <> 0 THEN 'reply'
         WHEN has_retweet AND user_id IN (SELECT user_id FROM tracked) THEN 'own_retweet'
         WHEN has_retweet AND NOT coalesce(retweeted_user_id IN (SELECT user_id FROM tracked), false) THEN 'foreign_retweet'
         WHEN has_retweet THEN 'retweet'
         ELSE 'tweet' END AS kind
  FROM decoded d
), reposts AS (
  SELECT msg_id, received_at, user_id, TRY_CAST(retweeted_id_str AS BIGINT) AS post_id
  FROM kinds WHERE kind = 'retweet'
), posts AS (
  SELECT msg_id, received_at, created_at, screen_name FROM kinds WHERE kind = 'tweet'
)
"""


def _bucket_sql(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


DECODE_STATUSES_SQL = _DECODED_SQL + """
SELECT msg_id, received_at, status_id, created_at, user_id, screen_name, reply_to_status_id,
       reply_to_user_id, retweeted_status_id, retweeted_user_id, text, full_text
FROM decoded WHERE is_object
"""

STATUS_PAYLOAD_QUARANTINE_SQL = _DECODED_SQL + """
SELECT msg_id, received_at, payload FROM msgs WHERE NOT is_object
"""

CLASSIFY_STATUSES_SQL = _DECODED_SQL + "SELECT msg_id, kind FROM kinds"

ROUTED_MESSAGES_SQL = _DECODED_SQL + """
SELECT msg_id, received_at,
       CASE WHEN kind = 'tweet' THEN 'Tweets' ELSE 'Retweets' END AS topic,
       CASE WHEN kind = 'tweet' THEN screen_name ELSE retweeted_id_str END AS value
FROM kinds WHERE kind IN ('tweet', 'retweet')
"""

UNKNOWN_AUTHORS_SQL = _DECODED_SQL + """
SELECT msg_id, user_id, screen_name FROM kinds
WHERE kind = 'tweet' AND NOT coalesce(user_id IN (SELECT user_id FROM tracked), false)
"""

FOLLOW_TRACKED_SQL = _DECODED_SQL + """
, flagged AS (
  SELECT msg_id,
    coalesce(user_id IN (SELECT user_id FROM tracked), false) AS by_author,
    coalesce(reply_to_user_id IN (SELECT user_id FROM tracked), false) AS by_reply,
    coalesce(retweeted_user_id IN (SELECT user_id FROM tracked), false) AS by_repost,
    coalesce(lower(nullif(regexp_extract(text, '^@([\\p{L}\\p{Nd}_]+)', 1), ''))
             IN (SELECT lower(screen_name) FROM tracked_accounts), false) AS by_mention
  FROM decoded WHERE has_user)
SELECT msg_id, CASE WHEN by_author THEN 'author' WHEN by_reply THEN 'reply'
                    WHEN by_repost THEN 'repost' ELSE 'mention' END AS reason
FROM flagged WHERE by_author OR by_reply OR by_repost OR by_mention
"""

TRACKED_SCREEN_NAMES_SQL = """
SELECT user_id, screen_name,
       CAST(row_number() OVER (ORDER BY screen_name, user_id) AS INT) AS position
FROM (SELECT DISTINCT user_id, screen_name FROM tracked_accounts)
"""

DISTINCT_STATUSES_SQL = _DECODED_SQL + """
SELECT status_id, arg_min(msg_id, (received_at, msg_id)) AS msg_id, min(received_at) AS received_at
FROM decoded WHERE is_object AND status_id IS NOT NULL GROUP BY status_id
"""

STATUS_KIND_COUNTS_SQL = _DECODED_SQL + """
SELECT date_trunc('hour', received_at) AS hour_start, kind, count(*) AS n_messages
FROM kinds GROUP BY 1, 2
"""

LATE_STATUS_ARRIVALS_SQL = _DECODED_SQL + """
SELECT msg_id, status_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM decoded
WHERE is_object AND status_id IS NOT NULL AND created_at IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 > 60
"""


def _author_counts_sql(col: str, seconds: int, start: str = "window_start", end: str = "window_end") -> str:
    return _DECODED_SQL + f"""
SELECT {_bucket_sql(col, seconds)} AS {start},
       {_bucket_sql(col, seconds)} + INTERVAL {seconds} SECOND AS {end},
       screen_name, count(*) AS n_posts
FROM posts WHERE {col} IS NOT NULL GROUP BY 1, 2, 3
"""


AUTHOR_COUNTS_1MIN_SQL = _author_counts_sql("received_at", 60)
AUTHOR_COUNTS_10MIN_SQL = _author_counts_sql("received_at", 600)
AUTHOR_COUNTS_PER_BATCH_SQL = _author_counts_sql("received_at", 30, "batch_start", "batch_end")
AUTHOR_COUNTS_EVENT_TIME_SQL = _author_counts_sql("created_at", 60)

AUTHOR_COUNTS_SLIDING_SQL = _DECODED_SQL + f"""
, sizes(window_minutes) AS (VALUES (1), (10))
, spread AS (
  SELECT s.window_minutes, p.screen_name,
         {_bucket_sql('p.received_at', 30)} - INTERVAL 30 SECOND * k.k AS window_start
  FROM posts p CROSS JOIN sizes s,
       LATERAL (SELECT unnest(generate_series(0, s.window_minutes * 2 - 1)) AS k) k)
SELECT CAST(window_minutes AS INT) AS window_minutes, window_start,
       window_start + INTERVAL 1 MINUTE * window_minutes AS window_end, screen_name, count(*) AS n_posts
FROM spread GROUP BY 1, 2, 3, 4
"""

POST_RESPONSES_SQL = _DECODED_SQL + """
, firsts AS (
  SELECT status_id, created_at, user_id, screen_name,
         CASE WHEN coalesce(reply_to_status_id, 0) <> 0 THEN 'reply' WHEN has_retweet THEN 'repost' ELSE 'post' END AS kind,
         CASE WHEN coalesce(reply_to_status_id, 0) <> 0 THEN reply_to_status_id ELSE retweeted_status_id END AS about,
         coalesce(user_id IN (SELECT user_id FROM tracked), false) AS is_tracked
  FROM decoded
  WHERE has_user AND status_id IS NOT NULL AND received_at::TIMESTAMP <= created_at::TIMESTAMP + INTERVAL 2 HOUR
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, msg_id) = 1)
SELECT p.status_id AS post_id, p.screen_name, p.created_at,
       count(*) FILTER (r.kind = 'repost') AS n_reposts, count(*) FILTER (r.kind = 'reply') AS n_replies,
       min(r.created_at) AS first_reaction_at
FROM firsts p LEFT JOIN firsts r ON r.about = p.status_id AND r.kind <> 'post' AND NOT r.is_tracked
  AND r.created_at >= p.created_at AND r.created_at < p.created_at + INTERVAL 60 MINUTE
WHERE p.kind = 'post' AND p.is_tracked GROUP BY 1, 2, 3
"""

RANKED_AUTHOR_COUNTS_SQL = _DECODED_SQL + f"""
, counts AS (SELECT {_bucket_sql('received_at', 60)} AS window_start, screen_name, count(*) AS n_posts
             FROM posts GROUP BY 1, 2)
SELECT window_start, rank, screen_name, n_posts FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, screen_name) AS INT) AS rank,
         screen_name, n_posts FROM counts)
WHERE rank <= 100
"""

REPOST_COUNTS_PER_BATCH_SQL = _DECODED_SQL + f"""
SELECT {_bucket_sql('received_at', 60)} AS batch_start,
       {_bucket_sql('received_at', 60)} + INTERVAL 60 SECOND AS batch_end, post_id, count(*) AS n_reposts
FROM reposts GROUP BY 1, 2, 3
"""

REPOST_WINDOW_COUNTS_SQL = _DECODED_SQL + f"""
SELECT {_bucket_sql('received_at', 900)} AS window_start,
       {_bucket_sql('received_at', 900)} + INTERVAL 15 MINUTE AS window_end, post_id, count(*) AS n_reposts
FROM reposts GROUP BY 1, 2, 3
"""

_TOTALS_SQL = _DECODED_SQL + f"""
, bounds AS (SELECT date_trunc('minute', min(received_at)) + INTERVAL 1 MINUTE AS first_tick,
                    date_trunc('minute', max(received_at)) + INTERVAL 1 MINUTE AS last_tick
             FROM status_feed)
, ticks AS (SELECT unnest(generate_series(first_tick, last_tick, INTERVAL 1 MINUTE)) AS snapshot_at FROM bounds)
, totals AS (SELECT t.snapshot_at, r.post_id, count(*) AS total
             FROM ticks t JOIN reposts r ON r.received_at < t.snapshot_at GROUP BY 1, 2)
, maxima AS (SELECT {_bucket_sql("snapshot_at - INTERVAL 1 MINUTE", 900)} AS window_start, post_id,
                    max(total) AS max_total FROM totals GROUP BY 1, 2)
"""

REPOST_RUNNING_TOTALS_SQL = _TOTALS_SQL + "SELECT snapshot_at, post_id, total FROM totals"

REPOST_LEADERBOARD_SQL = _TOTALS_SQL + """
SELECT snapshot_at, rank, post_id, total FROM (
  SELECT snapshot_at, CAST(row_number() OVER (PARTITION BY snapshot_at ORDER BY total DESC, post_id) AS INT) AS rank,
         post_id, total FROM totals)
WHERE rank <= 10
"""

REPOST_WINDOW_MAX_SQL = _TOTALS_SQL + """
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, post_id, max_total FROM maxima
"""

TOP_POSTS_REPORT_SQL = _TOTALS_SQL + """
, ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY max_total DESC, post_id) AS INT) AS rank,
         post_id, max_total FROM maxima)
SELECT r.window_start, r.window_start + INTERVAL 15 MINUTE AS window_end, r.rank, r.post_id,
       r.max_total AS total, a.screen_name, coalesce(a.full_text, a.text) AS text, a.post_id IS NULL AS deleted
FROM ranked r LEFT JOIN post_archive a ON a.post_id = r.post_id
WHERE r.rank <= 5
"""

TOP_POSTS_TEXT_SQL = f"""
SELECT window_start, window_end, rank,
       CASE WHEN deleted THEN 'Tweet #' || post_id || ' was deleted'
            ELSE chr(10) || '@' || screen_name || ' tweeted in #' || post_id || ':' || chr(10) || repeat(chr(34), 3) || chr(10)
                 || text || chr(10) || repeat(chr(34), 3) || chr(10) END AS message
FROM ({TOP_POSTS_REPORT_SQL})
"""

REPOST_SNAPSHOTS_SQL = _TOTALS_SQL + """
SELECT t.snapshot_at, x.post_id, coalesce(x.total, 0) AS total
FROM ticks t LEFT JOIN totals x ON x.snapshot_at = t.snapshot_at
"""

ACCOUNT_ENGAGEMENT_SQL = _DECODED_SQL + """
, firsts AS (
  SELECT *, CAST(received_at AS DATE) AS day, coalesce(reply_to_status_id, 0) <> 0 AS is_reply,
         coalesce(user_id IN (SELECT user_id FROM tracked), false) AS by_tracked
  FROM decoded WHERE has_user AND status_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, msg_id) = 1)
, days AS (SELECT CAST(unnest(generate_series(CAST(min(received_at) AS DATE), CAST(max(received_at) AS DATE),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM status_feed)
, answers AS (
  SELECT day, user_id AS person, is_reply,
         CASE WHEN is_reply THEN reply_to_user_id ELSE retweeted_user_id END AS account
  FROM firsts WHERE NOT by_tracked AND (is_reply OR has_retweet))
SELECT d.day, a.user_id, a.screen_name,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day AND f.user_id = a.user_id
                                        AND NOT f.is_reply AND NOT f.has_retweet) AS n_posts,
       (SELECT count(*) FROM answers x WHERE x.day = d.day AND x.account = a.user_id AND NOT x.is_reply) AS n_reposts,
       (SELECT count(*) FROM answers x WHERE x.day = d.day AND x.account = a.user_id AND x.is_reply) AS n_replies,
       (SELECT count(DISTINCT person) FROM answers x WHERE x.day = d.day AND x.account = a.user_id) AS n_people
FROM days d CROSS JOIN (SELECT DISTINCT user_id, screen_name FROM tracked_accounts) a
"""

APPROX_TOP_REPOSTED_POSTS_SQL = _DECODED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY est_total DESC, post_id) AS INT) AS rank, post_id, est_total
FROM (SELECT post_id, count(*) AS est_total FROM reposts GROUP BY post_id)
ORDER BY est_total DESC, post_id LIMIT 10
"""

_LOG_SQL = """
WITH posts AS (
  SELECT line_id, line, regexp_matches(line, '@.*\\[') AS has_name,
         regexp_extract(line, '^[^@]*@(.*)\\[', 1) AS screen_name
  FROM producer_log WHERE regexp_matches(line, 'tweet from|tweet #[0-9]+ from'))
"""

PRODUCER_LOG_UNMATCHED_SQL = _LOG_SQL + "SELECT line_id, line FROM posts WHERE NOT has_name"

PRODUCER_LOG_CHECK_SQL = _LOG_SQL + """
SELECT screen_name, n_lines, CAST(row_number() OVER (ORDER BY screen_name DESC) AS INT) AS position
FROM (SELECT screen_name, count(*) AS n_lines FROM posts WHERE has_name GROUP BY screen_name)
"""

LOG_COUNT_CHECK_SQL = _DECODED_SQL + f"""
, logged AS (
  SELECT regexp_extract(line, '^[^@]*@(.*)\\[', 1) AS screen_name,
         try_strptime(regexp_extract(line, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d,\\d{{3}}') || ' +0000',
                      '%Y-%m-%d %H:%M:%S,%g %z') AS ts
  FROM producer_log WHERE regexp_matches(line, 'tweet from|tweet #[0-9]+ from') AND regexp_matches(line, '@.*\\['))
, both_sides AS (
  SELECT ts, screen_name, 1 AS logged, 0 AS counted FROM logged WHERE ts IS NOT NULL
  UNION ALL SELECT received_at, screen_name, 0, 1 FROM posts)
SELECT {_bucket_sql("ts", 600)} AS window_start, {_bucket_sql("ts", 600)} + INTERVAL 10 MINUTE AS window_end, screen_name,
       CAST(sum(logged) AS BIGINT) AS n_logged, CAST(sum(counted) AS BIGINT) AS n_counted,
       sum(logged) = sum(counted) AS agrees
FROM both_sides GROUP BY 1, 2, 3
"""

ORACLES = {
    "top_posts_text": TOP_POSTS_TEXT_SQL,
    "account_engagement_job": ACCOUNT_ENGAGEMENT_SQL,
    "log_count_check_job": LOG_COUNT_CHECK_SQL,
    "decode_statuses": DECODE_STATUSES_SQL,
    "status_payload_quarantine": STATUS_PAYLOAD_QUARANTINE_SQL,
    "classify_statuses": CLASSIFY_STATUSES_SQL,
    "routed_messages": ROUTED_MESSAGES_SQL,
    "unknown_authors": UNKNOWN_AUTHORS_SQL,
    "follow_tracked": FOLLOW_TRACKED_SQL,
    "tracked_screen_names": TRACKED_SCREEN_NAMES_SQL,
    "distinct_statuses": DISTINCT_STATUSES_SQL,
    "status_kind_counts": STATUS_KIND_COUNTS_SQL,
    "late_status_arrivals": LATE_STATUS_ARRIVALS_SQL,
    "author_counts_1min": AUTHOR_COUNTS_1MIN_SQL,
    "author_counts_10min": AUTHOR_COUNTS_10MIN_SQL,
    "author_counts_per_batch": AUTHOR_COUNTS_PER_BATCH_SQL,
    "author_counts_event_time": AUTHOR_COUNTS_EVENT_TIME_SQL,
    "author_counts_sliding": AUTHOR_COUNTS_SLIDING_SQL,
    "ranked_author_counts": RANKED_AUTHOR_COUNTS_SQL,
    "repost_counts_per_batch": REPOST_COUNTS_PER_BATCH_SQL,
    "repost_window_counts": REPOST_WINDOW_COUNTS_SQL,
    "repost_running_totals": REPOST_RUNNING_TOTALS_SQL,
    "repost_leaderboard": REPOST_LEADERBOARD_SQL,
    "repost_window_max": REPOST_WINDOW_MAX_SQL,
    "top_posts_report": TOP_POSTS_REPORT_SQL,
    "approx_top_reposted_posts": APPROX_TOP_REPOSTED_POSTS_SQL,
    "producer_log_unmatched": PRODUCER_LOG_UNMATCHED_SQL,
    "producer_log_check_job": PRODUCER_LOG_CHECK_SQL,
}
