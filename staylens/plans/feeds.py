"""Batch jobs over the landed message feeds: decoding, reject monitoring and
arrival-order monitoring.

The same decoder serves the streaming jobs, so a batch run over a landed
feed states exactly what the stream accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.feeds import decode_calendar_messages, decode_review_messages
from staylens.functions.words import STOP_WORDS
from staylens.plans import sql_fragments as q
from staylens.sources.tables import Tables


def decode_review_feed(feed: DataFrame) -> DataFrame:
    """One row per review message: verdict and typed fields (NULL when rejected)."""
    return decode_review_messages(feed).select(
        "msg_id", "ingest_ts", "ok", "listing_id", "id", "date", "reviewer_name", "comments")


def decode_calendar_feed(feed: DataFrame) -> DataFrame:
    """One row per calendar message: verdict and typed fields (NULL when rejected)."""
    return decode_calendar_messages(feed).select(
        "msg_id", "ingest_ts", "ok", "listing_id", "date", "available", "price")


def feed_reject_report(review_feed: DataFrame, calendar_feed: DataFrame) -> DataFrame:
    """Rejected messages per feed and first failing reason."""
    def rejected(name: str, decoded: DataFrame) -> DataFrame:
        return decoded.where(F.col("reason").isNotNull()).select(F.lit(name).alias("feed"), "reason")
    both = rejected("review_feed", decode_review_messages(review_feed)).unionByName(
        rejected("calendar_feed", decode_calendar_messages(calendar_feed)))
    return both.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n"))


def late_arrivals(feed: DataFrame, name: str, block: int = 100_000) -> DataFrame:
    """Per hour: messages, late messages and the largest lag in seconds.

    A message is late when its ``ingest_ts`` is before the largest stamp of
    any message with a smaller ``msg_id``.  The running maximum is computed
    without a single global ordering: messages are cut into blocks of
    ``block`` consecutive ids (ids are unique, so a block holds at most that
    many rows), each block's maximum is found in parallel, a prefix maximum
    over the small block table gives the stamp to beat at each block's
    start, and a window within each block finishes the job.
    """
    rows = feed.select("msg_id", "ingest_ts", F.expr(f"msg_id div {int(block)}").alias("blk"))
    blocks = rows.groupBy("blk").agg(F.max("ingest_ts").alias("blk_max"))
    before = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("blk", F.max("blk_max").over(before).alias("carry"))
    inside = Window.partitionBy("blk").orderBy("msg_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = rows.join(carried, "blk").select(
        "msg_id", "ingest_ts",
        F.greatest(F.max("ingest_ts").over(inside), F.col("carry")).alias("prior_max"))
    lag = (F.unix_micros("prior_max") - F.unix_micros("ingest_ts")) / F.lit(1e6)
    # Hours are cut on the UTC clock, whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingest_ts") / F.lit(3600)) * F.lit(3600))
    flagged = prior.select(hour.alias("hour"),
                           F.when(F.col("ingest_ts") < F.col("prior_max"), lag).alias("lag"))
    return flagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("late"),
        F.coalesce(F.max("lag"), F.lit(0.0)).cast("double").alias("max_lag_s")).select(
        F.lit(name).alias("feed"), "hour", "messages", "late", "max_lag_s")


def stream_late_arrivals(review_feed: DataFrame, calendar_feed: DataFrame) -> DataFrame:
    """Messages arriving behind the stream's progress, per feed and hour."""
    return late_arrivals(review_feed, "review_feed").unionByName(late_arrivals(calendar_feed, "calendar_feed"))


# --- wrappers that read the tables from a data folder -----------------------

def run_decode_review_feed(spark: SparkSession, root: str) -> DataFrame:
    return decode_review_feed(Tables(spark, root).review_feed())


def run_decode_calendar_feed(spark: SparkSession, root: str) -> DataFrame:
    return decode_calendar_feed(Tables(spark, root).calendar_feed())


def run_feed_reject_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_reject_report(t.review_feed(), t.calendar_feed())


def run_stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stream_late_arrivals(t.review_feed(), t.calendar_feed())


# --- the same results stated in SQL (DuckDB, over views named after the tables)

def _is_object(j: str = "j") -> str:
    return f"coalesce(json_type({j}) = 'OBJECT', false)"


def _json_int(field: str, j: str = "j") -> str:
    return (f"(CASE WHEN json_type({j}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({j}, '$.{field}') AS BIGINT) END)")


def _json_text(field: str, j: str = "j") -> str:
    return f"(CASE WHEN json_type({j}, '$.{field}') = 'VARCHAR' THEN json_extract_string({j}, '$.{field}') END)"


def _json_any_text(field: str, j: str = "j") -> str:
    return f"(CASE WHEN json_type({j}, '$.{field}') <> 'NULL' THEN json_extract_string({j}, '$.{field}') END)"


def _present(field: str, j: str = "j") -> str:
    return f"(coalesce(json_type({j}, '$.{field}'), 'NULL') <> 'NULL')"


def _reason(calendar: bool) -> str:
    extra = (f" WHEN NOT ({_present('date')} AND {_present('available')}) THEN 'missing_field'"
             if calendar else "")
    return (f"(CASE WHEN NOT {_is_object()} THEN 'not_json' "
            f"WHEN NOT {_present('listing_id')} THEN 'no_listing_id' "
            f"WHEN {_json_int('listing_id')} IS NULL THEN 'bad_listing_id'{extra} END)")


# Payloads that are not valid JSON become NULL before any JSON function sees them.
def _parsed(table: str) -> str:
    return (f"(SELECT *, {_reason(table == 'calendar_feed')} AS r FROM "
            f"(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM {table}))")


REVIEW_MESSAGES = f"""
(SELECT msg_id, timezone('UTC', ingest_ts) AS ingest_ts, r IS NULL AS ok,
        CASE WHEN r IS NULL THEN {_json_int('listing_id')} END AS listing_id,
        CASE WHEN r IS NULL THEN {_json_int('id')} END AS id,
        CASE WHEN r IS NULL THEN {_json_text('date')} END AS date,
        CASE WHEN r IS NULL THEN {_json_text('reviewer_name')} END AS reviewer_name,
        CASE WHEN r IS NULL THEN {_json_text('comments')} END AS comments, r AS reason
 FROM {_parsed('review_feed')})
"""

CALENDAR_MESSAGES = f"""
(SELECT msg_id, timezone('UTC', ingest_ts) AS ingest_ts, r IS NULL AS ok,
        CASE WHEN r IS NULL THEN {_json_int('listing_id')} END AS listing_id,
        CASE WHEN r IS NULL THEN {_json_any_text('date')} END AS date,
        CASE WHEN r IS NULL THEN {_json_any_text('available')} END AS available,
        CASE WHEN r IS NULL THEN {_json_any_text('price')} END AS price, r AS reason
 FROM {_parsed('calendar_feed')})
"""

DECODE_REVIEW_FEED_SQL = f"""
SELECT msg_id, ingest_ts, ok, listing_id, id, date, reviewer_name, comments FROM {REVIEW_MESSAGES}
"""

DECODE_CALENDAR_FEED_SQL = f"""
SELECT msg_id, ingest_ts, ok, listing_id, date, available, price FROM {CALENDAR_MESSAGES}
"""

FEED_REJECT_REPORT_SQL = f"""
SELECT 'review_feed' AS feed, reason, count(*) AS n FROM {REVIEW_MESSAGES} WHERE reason IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'calendar_feed', reason, count(*) FROM {CALENDAR_MESSAGES} WHERE reason IS NOT NULL GROUP BY 2
"""

_LATE = """
SELECT '{name}' AS feed, date_trunc('hour', timezone('UTC', ingest_ts)) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE ingest_ts < prior) AS late,
       coalesce(max(CASE WHEN ingest_ts < prior THEN (epoch_us(prior) - epoch_us(ingest_ts)) / 1e6 END), 0.0)
         ::DOUBLE AS max_lag_s
FROM (SELECT *, max(ingest_ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM {name})
GROUP BY 2
"""

STREAM_LATE_ARRIVALS_SQL = _LATE.format(name="review_feed") + "UNION ALL" + _LATE.format(name="calendar_feed")


def _window(size_s: int) -> str:
    return f"make_timestamp((epoch_us(ingest_ts) // {size_s * 1_000_000}) * {size_s * 1_000_000})"


STREAM_AVAILABILITY_SQL = f"""
SELECT {_window(5)} AS window_start, {q.month_of('m.date')} AS month, l.room_type AS listing_type,
       count(*) AS n
FROM {CALENDAR_MESSAGES} m JOIN {q.LATEST_LISTINGS} l ON m.listing_id = l.listing_id
WHERE m.ok AND m.available = 't' AND {q.real_day('m.date')}
GROUP BY 1, 2, 3
"""

STREAM_BOOKED_WINDOWS_SQL = f"""
SELECT {_window(5)} AS window_start, l.city, count(*) AS n
FROM {CALENDAR_MESSAGES} m JOIN {q.LATEST_LISTINGS} l ON m.listing_id = l.listing_id
WHERE m.ok AND m.available = 'f'
GROUP BY 1, 2
"""

STREAM_CITY_REVIEW_WINDOWS_SQL = f"""
SELECT {_window(15)} AS window_start, l.city, count(*) AS n
FROM {REVIEW_MESSAGES} m JOIN {q.LATEST_LISTINGS} l ON m.listing_id = l.listing_id
WHERE m.ok
GROUP BY 1, 2
"""

STREAM_RUNNING_CITY_TOTALS_SQL = f"""
SELECT l.city, {q.month_of('m.date')} AS month, count(*) AS n
FROM {REVIEW_MESSAGES} m JOIN {q.LATEST_LISTINGS} l ON m.listing_id = l.listing_id
WHERE m.ok AND {q.real_day('m.date')}
GROUP BY 1, 2
"""

STREAM_TOP_CITY_SQL = f"""
WITH c AS (
  SELECT {_window(15)} AS window_start, {q.month_of('m.date')} AS month, l.city, count(*) AS n
  FROM {REVIEW_MESSAGES} m JOIN {q.LATEST_LISTINGS} l ON m.listing_id = l.listing_id
  WHERE m.ok AND {q.real_day('m.date')} AND l.city IS NOT NULL
  GROUP BY 1, 2, 3),
t AS (
  SELECT window_start, month, city,
         sum(n) OVER (PARTITION BY city, month ORDER BY window_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM c)
SELECT window_start, month, city, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, month ORDER BY n DESC, city) AS rk FROM t)
WHERE rk = 1
"""

STREAM_TOP_WORDS_SQL = f"""
WITH w AS (
  SELECT {_window(100)} AS window_start, listing_id,
         unnest(regexp_split_to_array(lower(replace(comments, '"', '')), '[ \\t\\n\\r\\f\\v]')) AS word
  FROM {REVIEW_MESSAGES} WHERE ok AND comments IS NOT NULL),
c AS (
  SELECT window_start, listing_id, word, count(*) AS n FROM w
  WHERE word <> '' AND word NOT IN ({", ".join("'" + w + "'" for w in STOP_WORDS)})
  GROUP BY 1, 2, 3)
SELECT window_start, listing_id, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, listing_id ORDER BY n DESC, word) AS rk FROM c)
WHERE rk <= 5
"""
