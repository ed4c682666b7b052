"""Availability and booking reports over the calendar of nights.

``available`` is ``t`` for an open night and ``f`` for a booked one; any other
value (``T``, empty, NULL) is neither.  As in the popularity reports, nights
are first reduced per listing (and month) with map-side partial aggregation,
and only those small per-listing rows meet the listings dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_key
from staylens.functions.money import money_to_decimal
from staylens.operators.relational import (
    conditional_count,
    flag_count,
    join_listings,
    listing_dim,
    order_by_count,
)
from staylens.plans import sql_fragments as q
from staylens.sources.tables import Tables


def is_open():
    return F.col("available") == F.lit("t")


def is_booked():
    return F.col("available") == F.lit("f")


def nights_per_listing_month(calendar: DataFrame, where=None) -> DataFrame:
    """Per listing and real month: rows, open nights, booked nights (NULL if none)."""
    nights = calendar.select("listing_id", "available", month_key("date").alias("month"))
    nights = nights.where(F.col("month").isNotNull())
    if where is not None:
        nights = nights.where(where)
    return nights.groupBy("listing_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        flag_count(is_open()).alias("open"),
        conditional_count(is_booked()).alias("booked"))


def availability_by_type(calendar: DataFrame, listings: DataFrame, type_col: str = "room_type") -> DataFrame:
    """Open nights per month and listing type (``room_type`` by default)."""
    per_listing = nights_per_listing_month(calendar, where=is_open())
    dim = listing_dim(listings, F.col(type_col).alias("listing_type"))
    return (join_listings(per_listing, dim)
            .groupBy("month", "listing_type")
            .agg(F.sum("open").cast("bigint").alias("n")))


def booked_listing_count(calendar: DataFrame) -> DataFrame:
    """Number of listings (non-negative ids) with at least one booked night."""
    return (calendar.where(is_booked() & (F.col("listing_id") >= 0))
            .agg(F.count_distinct("listing_id").cast("bigint").alias("n")))


def booked_nights(calendar: DataFrame) -> DataFrame:
    """Booked nights per listing; NULL for listings never booked."""
    counts = (calendar.where(F.col("listing_id") >= 0)
              .groupBy("listing_id").agg(conditional_count(is_booked()).alias("n")))
    return order_by_count(counts, "n", "listing_id")


def nights_by_flag(calendar: DataFrame) -> DataFrame:
    """Open, booked and unclassified nights per listing."""
    return calendar.groupBy("listing_id").agg(
        flag_count(is_open()).alias("open"),
        flag_count(is_booked()).alias("booked"),
        flag_count(~F.coalesce(is_open() | is_booked(), F.lit(False))).alias("other"))


REPORT_ATTRS = ("name", "room_type", "property_type", "neighborhood_overview", "city")


def booked_nights_by(calendar: DataFrame, listings: DataFrame, *by: str) -> DataFrame:
    """Booked nights (NULL if none) per any grouping of listing attributes,
    ``id`` and ``month``.

    With ``month`` in the grouping, nights without a real date are left out.
    Nights are reduced per listing (and month) before the listings join.
    """
    keys = ["listing_id"] + (["month"] if "month" in by else [])
    nights = calendar.select("listing_id", "available", month_key("date").alias("month"))
    if "month" in by:
        nights = nights.where(F.col("month").isNotNull())
    per_listing = nights.groupBy(*keys).agg(conditional_count(is_booked()).alias("n"))
    attrs = [c for c in by if c not in ("id", "month")]
    joined = join_listings(per_listing, listing_dim(listings, *attrs))
    groups = [F.col("listing_id").alias("id") if c == "id" else F.col(c) for c in by]
    return joined.groupBy(*groups).agg(F.sum("n").cast("bigint").alias("n"))


def booked_nights_report(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Booked nights per listing row's descriptive attributes (NULL if none)."""
    return booked_nights_by(calendar, listings, "id", *REPORT_ATTRS)


def booked_nights_by_city_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Booked nights per city and month; NULL where the month has none booked."""
    return booked_nights_by(calendar, listings, "city", "month")


def city_month_occupancy(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Booked share of classified nights per city and month."""
    per_listing = nights_per_listing_month(calendar, where=is_open() | is_booked())
    sums = (join_listings(per_listing, listing_dim(listings, "city"))
            .groupBy("city", "month")
            .agg(F.sum("open").cast("bigint").alias("open"),
                 F.coalesce(F.sum("booked"), F.lit(0)).cast("bigint").alias("booked")))
    return sums.withColumn("occupancy", F.col("booked").cast("double") / (F.col("open") + F.col("booked")))


def approx_booked_listing_count(calendar: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct listings with a booked night, per month.

    A HyperLogLog sketch per month (about 1% relative error at
    ``lg_config_k=14``) is merged across tasks instead of shuffling every
    distinct id; small months stay exact because the sketch keeps a list of
    hashes until it fills.
    """
    nights = calendar.select("listing_id", "available", month_key("date").alias("month"))
    return (nights.where(is_booked() & F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", lg_config_k)).cast("bigint").alias("n")))


def popularity_vs_availability(reviews: DataFrame, calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city and month: reviews received next to open and booked nights.

    Both fact tables are projected to a common shape and unioned, so one
    aggregation (partial on each side) replaces a full outer join.
    """
    zero = F.lit(0).cast("bigint")
    review_side = (reviews.select("listing_id", month_key("date").alias("month"),
                                  F.lit(1).cast("bigint").alias("reviews"),
                                  zero.alias("open_nights"), zero.alias("booked_nights")))
    night_side = (calendar.select("listing_id", month_key("date").alias("month"), zero.alias("reviews"),
                                  F.when(is_open(), 1).otherwise(0).cast("bigint").alias("open_nights"),
                                  F.when(is_booked(), 1).otherwise(0).cast("bigint").alias("booked_nights")))
    facts = review_side.unionByName(night_side).where(F.col("month").isNotNull())
    per_listing = facts.groupBy("listing_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "open_nights", "booked_nights")])
    return (join_listings(per_listing, listing_dim(listings, "city"))
            .groupBy("city", "month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("reviews", "open_nights", "booked_nights")]))


def listing_activity(listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """One summary row per valid listing id.

    The three inputs are projected to one shape and unioned; a single
    ``groupBy(id)`` (partial on every side) computes all measures, and the
    ``known`` marker keeps only ids present in the listings dump.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("string")
    ids = listing_dim(listings, key="id").select(
        "id", F.lit(1).alias("known"), zero.alias("r"), none.alias("m"), zero.alias("o"), zero.alias("b"))
    review_side = reviews.select(
        F.col("listing_id").alias("id"), F.lit(0).alias("known"), F.lit(1).cast("bigint").alias("r"),
        month_key("date").alias("m"), zero.alias("o"), zero.alias("b"))
    night_side = calendar.select(
        F.col("listing_id").alias("id"), F.lit(0).alias("known"), zero.alias("r"), none.alias("m"),
        F.when(is_open(), 1).otherwise(0).cast("bigint").alias("o"),
        F.when(is_booked(), 1).otherwise(0).cast("bigint").alias("b"))
    summary = ids.unionByName(review_side).unionByName(night_side).groupBy("id").agg(
        F.max("known").alias("known"),
        F.sum("r").cast("bigint").alias("reviews"),
        F.min("m").alias("first_month"),
        F.max("m").alias("last_month"),
        F.sum("o").cast("bigint").alias("open_nights"),
        F.sum("b").cast("bigint").alias("booked_nights"))
    return summary.where(F.col("known") == 1).drop("known")


def calendar_with_listing(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Each night with its listing's city, room type and both prices as decimals."""
    dim = listing_dim(listings, F.col("price").alias("list_text"), "city", "room_type")
    nights = calendar.select("listing_id", "date", "available", F.col("price").alias("night_text"))
    return join_listings(nights, dim).select(
        "listing_id", "date", "available",
        money_to_decimal("night_text").alias("night_price"),
        money_to_decimal("list_text").alias("list_price"),
        "city", "room_type")


# --- wrappers that read the tables from a data folder -----------------------

def run_availability_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability_by_type(t.calendar(), t.listings())


def run_booked_listing_count(spark: SparkSession, root: str) -> DataFrame:
    return booked_listing_count(Tables(spark, root).calendar())


def run_booked_nights(spark: SparkSession, root: str) -> DataFrame:
    return booked_nights(Tables(spark, root).calendar())


def run_nights_by_flag(spark: SparkSession, root: str) -> DataFrame:
    return nights_by_flag(Tables(spark, root).calendar())


def run_booked_nights_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return booked_nights_report(t.calendar(), t.listings())


def run_booked_nights_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return booked_nights_by_city_month(t.calendar(), t.listings())


def run_city_month_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_month_occupancy(t.calendar(), t.listings())


def run_approx_booked_listing_count(spark: SparkSession, root: str) -> DataFrame:
    return approx_booked_listing_count(Tables(spark, root).calendar())


def run_popularity_vs_availability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return popularity_vs_availability(t.reviews(), t.calendar(), t.listings())


def run_listing_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return listing_activity(t.listings(), t.reviews(), t.calendar())


def run_calendar_with_listing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar_with_listing(t.calendar(), t.listings())


# --- the same results stated in SQL (DuckDB, over views named after the tables)

_NIGHTS_JOINED = (
    f"(SELECT c.*, l.city, l.room_type, l.name, l.property_type, l.neighborhood_overview, "
    f"l.price AS list_price_text FROM calendar c JOIN {q.VALID_LISTINGS} l ON c.listing_id = l.listing_id)"
)

AVAILABILITY_BY_TYPE_SQL = f"""
SELECT {q.month_of('date')} AS month, room_type AS listing_type, count(*) AS n
FROM {_NIGHTS_JOINED}
WHERE available = 't' AND {q.real_day('date')}
GROUP BY 1, 2
"""

BOOKED_LISTING_COUNT_SQL = """
SELECT count(DISTINCT listing_id) AS n FROM calendar WHERE available = 'f' AND listing_id >= 0
"""

BOOKED_NIGHTS_SQL = """
SELECT listing_id, CAST(sum(CASE WHEN available = 'f' THEN 1 END) AS BIGINT) AS n
FROM calendar WHERE listing_id >= 0 GROUP BY 1
"""

NIGHTS_BY_FLAG_SQL = """
SELECT listing_id,
       count(*) FILTER (WHERE available = 't') AS open,
       count(*) FILTER (WHERE available = 'f') AS booked,
       count(*) FILTER (WHERE available IS NULL OR available NOT IN ('t', 'f')) AS other
FROM calendar GROUP BY 1
"""

BOOKED_NIGHTS_REPORT_SQL = f"""
SELECT listing_id AS id, name, room_type, property_type, neighborhood_overview, city,
       CAST(sum(CASE WHEN available = 'f' THEN 1 END) AS BIGINT) AS n
FROM {_NIGHTS_JOINED}
GROUP BY 1, 2, 3, 4, 5, 6
"""

BOOKED_NIGHTS_BY_CITY_MONTH_SQL = f"""
SELECT city, {q.month_of('date')} AS month, CAST(sum(CASE WHEN available = 'f' THEN 1 END) AS BIGINT) AS n
FROM {_NIGHTS_JOINED}
WHERE {q.real_day('date')}
GROUP BY 1, 2
"""

CITY_MONTH_OCCUPANCY_SQL = f"""
SELECT city, {q.month_of('date')} AS month,
       count(*) FILTER (WHERE available = 't') AS open,
       count(*) FILTER (WHERE available = 'f') AS booked,
       (count(*) FILTER (WHERE available = 'f'))::DOUBLE / count(*) AS occupancy
FROM {_NIGHTS_JOINED}
WHERE {q.real_day('date')} AND available IN ('t', 'f')
GROUP BY 1, 2
"""

POPULARITY_VS_AVAILABILITY_SQL = f"""
WITH r AS (
  SELECT l.city, {q.month_of('r.date')} AS month, count(*) AS reviews
  FROM reviews r JOIN {q.VALID_LISTINGS} l ON r.listing_id = l.listing_id
  WHERE {q.real_day('r.date')} GROUP BY 1, 2),
c AS (
  SELECT city, {q.month_of('date')} AS month,
         count(*) FILTER (WHERE available = 't') AS open_nights,
         count(*) FILTER (WHERE available = 'f') AS booked_nights
  FROM {_NIGHTS_JOINED} WHERE {q.real_day('date')} GROUP BY 1, 2)
SELECT coalesce(r.city, c.city) AS city, coalesce(r.month, c.month) AS month,
       coalesce(r.reviews, 0) AS reviews, coalesce(c.open_nights, 0) AS open_nights,
       coalesce(c.booked_nights, 0) AS booked_nights
FROM r FULL OUTER JOIN c ON r.city IS NOT DISTINCT FROM c.city AND r.month = c.month
"""

LISTING_ACTIVITY_SQL = f"""
WITH ids AS (SELECT DISTINCT listing_id AS id FROM {q.VALID_LISTINGS}),
r AS (SELECT listing_id AS id, count(*) AS reviews, min({q.month_of('date')}) AS first_month,
             max({q.month_of('date')}) AS last_month FROM reviews GROUP BY 1),
c AS (SELECT listing_id AS id, count(*) FILTER (WHERE available = 't') AS open_nights,
             count(*) FILTER (WHERE available = 'f') AS booked_nights FROM calendar GROUP BY 1)
SELECT ids.id, coalesce(r.reviews, 0) AS reviews, r.first_month, r.last_month,
       coalesce(c.open_nights, 0) AS open_nights, coalesce(c.booked_nights, 0) AS booked_nights
FROM ids LEFT JOIN r ON ids.id = r.id LEFT JOIN c ON ids.id = c.id
"""

_MONEY = "TRY_CAST(CASE WHEN regexp_full_match(replace(replace({0}, '$', ''), ',', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN replace(replace({0}, '$', ''), ',', '') END AS DECIMAL(12,2))"

CALENDAR_WITH_LISTING_SQL = f"""
SELECT listing_id, date, available, {_MONEY.format('price')} AS night_price,
       {_MONEY.format('list_price_text')} AS list_price, city, room_type
FROM {_NIGHTS_JOINED}
"""
