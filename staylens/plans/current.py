"""Dumps brought up to date with what has arrived on the live feeds since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_key
from staylens.functions.feeds import decode_messages, decode_review_messages
from staylens.functions.ids import digit_id
from staylens.functions.money import money_to_decimal
from staylens.llm.storage import stored
from staylens.session import job_dir
from staylens.sources.tables import Tables

CALENDAR_CHANGE = "listing_id bigint, date string, available string, price money"


def decode_calendar_changes(feed: DataFrame) -> DataFrame:
    """Calendar messages with ``ok``; a change needs its date and flag as JSON text."""
    decoded = decode_messages(feed, CALENDAR_CHANGE, ("date", "available"))
    return decoded.withColumn("ok", F.col("ok") & F.col("date").isNotNull() & F.col("available").isNotNull())


def refreshed_calendar(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """The calendar after the accepted ``changes``, one row per changed night.

    The change with the largest ``msg_id`` replaces all calendar rows of its
    listing and date, or adds the night.  Other rows stay as often as they
    occur.  ``source`` tells where a row comes from.
    """
    latest = changes.groupBy("listing_id", "date").agg(
        F.max_by(F.struct("available", "price"), "msg_id").alias("last"))
    kept = calendar.join(latest, ["listing_id", "date"], "left_anti").select(
        "listing_id", "date", "available", money_to_decimal("price").alias("price"), F.lit("dump").alias("source"))
    return kept.unionByName(latest.select("listing_id", "date", "last.*", F.lit("feed").alias("source")))


def current_city_popularity(reviews: DataFrame, messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct reviews per city and month over the dump and the feed.

    ``messages`` are accepted review messages.  ``from_feed`` counts the
    reviews whose id no dump row has.  Repeats are removed before the join
    with the listings, so redelivered messages cost one row.
    """
    columns = ["listing_id", "id", month_key("date").alias("month")]
    dumped = reviews.select("id").where("id is not null").distinct().withColumn("dumped", F.lit(True))
    sent = messages.where("id is not null").select(*columns).distinct().join(dumped, "id", "left").select(
        "listing_id", "id", "month", F.col("dumped").isNull().alias("is_new"))
    known = reviews.select(*columns).distinct().withColumn("is_new", F.lit(False))
    cities = listings.select(digit_id("id").alias("known_listing"), "city").where("known_listing is not null").distinct()
    placed = known.unionByName(sent).where("month is not null").join(cities, F.col("listing_id") == F.col("known_listing"))
    return placed.groupBy("city", "month", "id").agg(F.max("is_new").alias("is_new")).groupBy("city", "month").agg(
        F.count("id").alias("n"), F.count_if("is_new").alias("from_feed"))


def run_refresh_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Write the refreshed calendar and the rejected messages; returns the calendar.

    Messages are decoded once, into a table that both results read.
    """
    t, out = Tables(spark, root), job_dir(spark, "refresh_calendar", root)
    decode_calendar_changes(t.calendar_feed()).write.mode("overwrite").parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    messages.where("not ok").select("msg_id", "ingest_ts", "payload").write.mode("overwrite").parquet(f"{out}/rejected")
    refreshed_calendar(t.calendar(), messages.where("ok")).write.mode("overwrite").parquet(f"{out}/calendar")
    return spark.read.parquet(f"{out}/calendar")


def run_current_city_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per city and month over the dump and the feed.

    The decoded messages are stored first, since Spark moves filters on decoded
    columns down to the payloads, where they parse each of them many times.
    """
    t = Tables(spark, root)
    messages = stored(decode_review_messages(t.review_feed()).select("ok", "listing_id", "id", "date"))
    return current_city_popularity(t.reviews(), messages.where("ok"), t.listings())
