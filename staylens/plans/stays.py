"""Reports that follow something through time: prices, stays and guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import real_date
from staylens.functions.ids import digit_id
from staylens.functions.money import money_to_decimal
from staylens.plans.sql_fragments import VALID_LISTINGS, real_day
from staylens.sources.tables import Tables, read_table

# DuckDB statements of the same results.
LISTING_PRICE_CHANGES_SQL = r"""
WITH p AS (
  SELECT listing_id, date, last_scraped, replace(replace(price, '$', ''), ',', '') AS t FROM calendar_scrapes
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS date) IS NOT NULL),
s AS (
  SELECT listing_id, date, last_scraped, min(CAST(t AS decimal(12, 2))) AS price FROM p
  WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY listing_id, date ORDER BY last_scraped) AS old FROM s)
SELECT listing_id, date, last_scraped, old, price FROM c WHERE old <> price
"""
BOOKED_STAYS_SQL = """
WITH b AS (
  SELECT DISTINCT listing_id, try_cast(date AS date) AS d FROM calendar
  WHERE available = 'f' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS date) IS NOT NULL),
r AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY d) AS int) AS run FROM b)
SELECT listing_id, min(d), max(d), count(*) FROM r GROUP BY listing_id, run
"""
LATEST = f"""
latest AS (
  SELECT listing_id, {{0}} FROM {VALID_LISTINGS}
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped DESC NULLS LAST, {{0}} NULLS LAST) = 1)
"""
BOOKED_REVENUE_SQL = f"""
WITH {LATEST.format("city")},
s AS (SELECT *, replace(replace(price, '$', ''), ',', '') AS t FROM calendar_scrapes WHERE {real_day("date")}),
p AS (SELECT listing_id, date, last_scraped, bool_or(available IS NOT DISTINCT FROM 'f') AS booked,
  min(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(t AS decimal(12, 2)) END) AS price
  FROM s GROUP BY ALL),
n AS (SELECT listing_id, date, arg_max(booked, last_scraped) AS booked,
  arg_max(price, last_scraped) FILTER (price IS NOT NULL) AS price FROM p GROUP BY ALL)
SELECT city, substr(date, 1, 7), count(*), count(price), sum(price) FROM n JOIN latest USING (listing_id) WHERE booked GROUP BY ALL
"""
BOOKING_LEAD_TIMES_SQL = f"""
WITH {LATEST.format("room_type")},
s AS (SELECT listing_id, date, last_scraped, bool_or(available = 'f') AS booked FROM calendar_scrapes
  WHERE {real_day("date")} AND {real_day("last_scraped")} AND available IN ('t', 'f') GROUP BY ALL),
c AS (SELECT *, lag(booked) OVER (PARTITION BY listing_id, date ORDER BY last_scraped) AS before FROM s),
l AS (SELECT *, CASE WHEN booked THEN CAST(date AS date) - CAST(last_scraped AS date) END AS lead FROM c WHERE booked <> before)
SELECT room_type, substr(date, 1, 7), count(lead), count(*) - count(lead), quantile_disc(lead, 0.5)
FROM l JOIN latest USING (listing_id) GROUP BY ALL
"""


def listing_price_changes(scrapes: DataFrame) -> DataFrame:
    """Each change of a listing's price for the same night from one scrape to the next.

    Scrapes without a readable price are skipped; of several prices in one
    scrape the lowest counts.
    """
    prices = scrapes.where(real_date("date").isNotNull()).withColumn("price", money_to_decimal("price"))
    per_scrape = prices.where("price is not null").groupBy("listing_id", "date", "last_scraped").agg(F.min("price").alias("new_price"))
    night = Window.partitionBy("listing_id", "date").orderBy("last_scraped")
    return per_scrape.withColumn("old_price", F.lag("new_price").over(night)).where("old_price <> new_price").select(
        "listing_id", "date", F.col("last_scraped").alias("changed_on"), "old_price", "new_price")


def booked_stays(calendar: DataFrame) -> DataFrame:
    """Runs of consecutive booked nights of each listing.

    Within a run, a night's date less its rank is constant.  Nights are made
    distinct first, so a listing contributes at most one row per day.
    """
    nights = calendar.where(F.col("available") == "f").select("listing_id", real_date("date").alias("night")).where(
        "night is not null").distinct()
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy("night"))
    return nights.withColumn("run", F.date_sub("night", rank)).groupBy("listing_id", "run").agg(
        F.min("night").alias("first_night"), F.max("night").alias("last_night"), F.count("*").alias("nights")).drop("run")


def guest_city_flows(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Moves of guests between the cities of their consecutive reviews.

    City names are compared in lower case without outer spaces.  A listing's
    city is the one of its latest dump that names a city.
    """
    city = F.trim(F.lower("city"))
    known = listings.select(digit_id("id").alias("id"), city.alias("city"), "last_scraped").where("id is not null and city <> ''")
    latest = known.groupBy("id", "last_scraped").agg(F.min("city").alias("city")).groupBy("id").agg(
        F.max_by("city", F.coalesce("last_scraped", F.lit(""))).alias("city"))
    visits = reviews.select("reviewer_id", "listing_id", F.col("id").alias("review_id"), real_date("date").alias("day")).where(
        "reviewer_id is not null and day is not null").distinct()
    placed = visits.join(latest, visits["listing_id"] == latest["id"])
    before = F.lag("city").over(Window.partitionBy("reviewer_id").orderBy("day", "review_id", "listing_id"))
    return placed.withColumn("from_city", before).where("from_city <> city").groupBy("from_city", "reviewer_id", F.col(
        "city").alias("to_city")).agg(F.count("*").alias("n")).groupBy("from_city", "to_city").agg(
        F.sum("n").alias("moves"), F.count("*").alias("guests"))


def latest_attribute(listings: DataFrame, name: str) -> DataFrame:
    """(known_id, name): an attribute from each listing's latest row; of several, the smallest value, null last."""
    rows = listings.select(digit_id("id").alias("known_id"), "last_scraped", name).where("known_id is not null")
    return rows.groupBy("known_id", "last_scraped").agg(F.min(name).alias(name)).groupBy("known_id").agg(
        F.max(F.struct("last_scraped", name))[name].alias(name))


def booked_revenue(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Booked nights per city and month, and their income at the last price asked for each night.

    A night is booked if its latest scrape says so.  Booked nights mostly show
    no price, so the latest scrape with one counts, at its lowest price.
    Nights are added up per listing before they meet the listings table.
    """
    price = money_to_decimal("price")
    nights = scrapes.where(real_date("date").isNotNull()).groupBy("listing_id", "date").agg(
        F.max(F.struct("last_scraped", F.col("available").eqNullSafe("f").alias("booked")))["booked"].alias("booked"),
        F.max(F.when(price.isNotNull(), F.struct("last_scraped", (-price).alias("negative"))))["negative"].alias("negative"))
    per_listing = nights.where("booked").groupBy("listing_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count("*").alias("nights"), F.count("negative").alias("priced"), (-F.sum("negative")).alias("revenue"))
    cities = latest_attribute(listings, "city")
    return per_listing.join(cities, per_listing["listing_id"] == cities["known_id"]).groupBy("city", "month").agg(
        F.sum("nights").alias("nights"), F.sum("priced").alias("priced"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def booking_lead_times(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Nights that became booked or free again between two scrapes, per room type and month of the stay.

    ``median_lead`` is the days from the scrape that first shows a booking to
    the night: the smallest that at least half of the bookings don't exceed.
    """
    seen = scrapes.where(real_date("date").isNotNull() & real_date("last_scraped").isNotNull() & F.col("available").isin("t", "f"))
    states = seen.groupBy("listing_id", "date", "last_scraped").agg(F.max(F.col("available") == "f").alias("booked"))
    before = F.lag("booked").over(Window.partitionBy("listing_id", "date").orderBy("last_scraped"))
    changes = states.withColumn("before", before).where("booked <> before").select(
        "listing_id", F.substring("date", 1, 7).alias("month"),
        F.when(F.col("booked"), F.datediff(real_date("date"), real_date("last_scraped"))).alias("lead"))
    types = latest_attribute(listings, "room_type")
    return changes.join(types, changes["listing_id"] == types["known_id"]).groupBy("room_type", "month").agg(
        F.count("lead").alias("bookings"), F.count_if(F.col("lead").isNull()).alias("releases"),
        F.expr("percentile_disc(0.5) within group (order by lead)").cast("int").alias("median_lead"))


def run_booked_revenue(spark: SparkSession, root: str) -> DataFrame:
    return booked_revenue(read_table(spark, root, "calendar_scrapes"), Tables(spark, root).listings())


def run_booking_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return booking_lead_times(read_table(spark, root, "calendar_scrapes"), Tables(spark, root).listings())


def run_listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return listing_price_changes(read_table(spark, root, "calendar_scrapes"))


def run_booked_stays(spark: SparkSession, root: str) -> DataFrame:
    return booked_stays(Tables(spark, root).calendar())


def run_guest_city_flows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return guest_city_flows(t.reviews(), t.listings())
