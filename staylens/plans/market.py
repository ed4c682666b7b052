"""Market structure: nightly prices by city and room type, calendar price
trends, hosts' portfolios and reviewers' activity.

Prices come from the listings' money text (``$1,250.00``), parsed the same
way as the cleaning jobs do; rows whose price does not parse are left out.
Quartiles use Spark's mergeable percentile sketch (``percentile_approx``),
so a city with a quarter of all listings needs no more memory than any
other; the rank error is below 1/``accuracy`` of the city's listing count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_key
from staylens.functions.money import money_to_decimal
from staylens.operators.relational import join_listings, listing_dim
from staylens.plans import sql_fragments as q
from staylens.sources.tables import Tables


def price_by_city_room_type(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Listings, mean and quartiles of the nightly list price per city and
    room type (valid listing ids, parseable prices)."""
    priced = (listing_dim(listings, "city", "room_type", money_to_decimal("price").cast("double").alias("price"))
              .where(F.col("price").isNotNull()))
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("city", "room_type")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("price").alias("mean_price"),
                 quartiles.alias("_q"))
            .select("city", "room_type", "listings", "mean_price",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75")))


def host_portfolio(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per host: distinct valid listings, distinct cities, and reviews their
    listings received (each listing counted once even if it appears in
    several city dumps).

    Reviews are counted per listing first, so the join meets one row per
    listing, and the host aggregation is partial on the map side.
    """
    owned = listing_dim(listings, "host_id", "city").where(F.col("host_id").isNotNull())
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    listing_hosts = owned.select("host_id", "listing_id").distinct()
    reviewed = join_listings(per_listing, listing_hosts).groupBy("host_id").agg(
        F.sum("n").cast("bigint").alias("reviews"))
    portfolio = owned.groupBy("host_id").agg(
        F.count_distinct("listing_id").cast("bigint").alias("listings"),
        F.count_distinct("city").cast("bigint").alias("cities"))
    return (portfolio.join(reviewed, "host_id", "left")
            .select("host_id", "listings", "cities", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def calendar_price_trend(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Open nights with a parseable nightly price per city and month: how
    many, and their mean, lowest and highest price.

    Nights are summed per listing and month first (sum, count, min, max
    combine exactly), so only those rows meet the listings dimension.
    """
    nights = calendar.select("listing_id", month_key("date").alias("month"),
                             money_to_decimal("price").alias("price"), "available")
    nights = nights.where((F.col("available") == F.lit("t")) & F.col("month").isNotNull() & F.col("price").isNotNull())
    per_listing = nights.groupBy("listing_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"),
        F.min("price").alias("low"), F.max("price").alias("high"))
    return (join_listings(per_listing, listing_dim(listings, "city"))
            .groupBy("city", "month")
            .agg(F.sum("n").cast("bigint").alias("nights"),
                 (F.sum("total").cast("double") / F.sum("n")).alias("mean_price"),
                 F.min("low").alias("min_price"), F.max("high").alias("max_price")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews written (repeated rows each time), distinct
    listings reviewed, and first and last review month (real dates only)."""
    rows = reviews.where(F.col("reviewer_id").isNotNull()).select(
        "reviewer_id", "listing_id", month_key("date").alias("month"))
    return rows.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("listing_id").cast("bigint").alias("listings"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))


def run_calendar_price_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar_price_trend(t.calendar(), t.listings())


def run_reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_activity(Tables(spark, root).reviews())


def run_price_by_city_room_type(spark: SparkSession, root: str) -> DataFrame:
    return price_by_city_room_type(Tables(spark, root).listings())


def run_host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return host_portfolio(t.listings(), t.reviews())


# --- the same results stated in SQL (DuckDB, over views named after the tables)

HOST_PORTFOLIO_SQL = f"""
WITH owned AS (SELECT listing_id, host_id, city FROM {q.VALID_LISTINGS} WHERE host_id IS NOT NULL),
pairs AS (SELECT DISTINCT host_id, listing_id FROM owned),
reviewed AS (
  SELECT p.host_id, count(*) AS reviews FROM reviews r JOIN pairs p ON r.listing_id = p.listing_id GROUP BY 1)
SELECT o.host_id, count(DISTINCT o.listing_id) AS listings, count(DISTINCT o.city) AS cities,
       coalesce(max(rv.reviews), 0) AS reviews
FROM owned o LEFT JOIN reviewed rv ON o.host_id = rv.host_id
GROUP BY 1
"""

_PRICE = ("TRY_CAST(CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), "
          "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN replace(replace(price, '$', ''), ',', '') END "
          "AS DECIMAL(12,2))")

CALENDAR_PRICE_TREND_SQL = f"""
WITH n AS (
  SELECT l.city, {q.month_of('c.date')} AS month, {_PRICE.replace('price', 'c.price')} AS price
  FROM calendar c JOIN {q.VALID_LISTINGS} l ON c.listing_id = l.listing_id
  WHERE c.available = 't' AND {q.real_day('c.date')})
SELECT city, month, count(*) AS nights, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM n WHERE price IS NOT NULL GROUP BY 1, 2
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings,
       min({q.month_of('date')}) AS first_month, max({q.month_of('date')}) AS last_month
FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY 1
"""
