"""Popularity reports: reviews counted per city, state, room type and time.

Popularity is the number of reviews.  Every report follows one plan:

1. keep reviews with a real ``yyyy-MM-dd`` date and derive the month or year;
2. count reviews per listing and period (partial aggregation on the map
   side collapses a hot listing to one row per period and task);
3. join the small per-listing counts to the pruned listings dimension
   (duplicate listing rows each join, multiplying counts as a row join would);
4. sum per report key.

Step 2 before step 3 is what keeps the join cheap and skew-free at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_key, month_no, year_of
from staylens.operators.relational import group_leader, join_listings, listing_dim, order_by_count
from staylens.plans import sql_fragments as q
from staylens.sources.tables import Tables


def reviews_per_listing(reviews: DataFrame, period: str = "month") -> DataFrame:
    """Reviews per ``(listing_id, period)``; rows without a real date drop out."""
    derive = {"month": month_key, "year": year_of, "month_no": month_no}[period]
    return (reviews
            .select("listing_id", derive("date").alias(period))
            .where(F.col(period).isNotNull())
            .groupBy("listing_id", period)
            .agg(F.count(F.lit(1)).alias("n")))


def reviews_by(reviews: DataFrame, listings: DataFrame, period: str, *attrs: str) -> DataFrame:
    """Reviews per listing attributes and period, through the listings join."""
    per_listing = reviews_per_listing(reviews, period)
    joined = join_listings(per_listing, listing_dim(listings, *attrs))
    return joined.groupBy(*attrs, period).agg(F.sum("n").cast("bigint").alias("n"))


def top_city_per_month(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """The most-reviewed city of each month; ties go to the smaller city name."""
    counts = reviews_by(reviews, listings, "month", "city").where(F.col("city").isNotNull())
    return group_leader(counts, ["month"], "n", "city").select("month", "city", "n")


def state_popularity(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews per state and month, most popular first."""
    counts = reviews_by(reviews, listings, "month", "state")
    return order_by_count(counts.select("state", "month", "n"), "n", "state", "month")


def city_popularity(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews per city, state and month, most popular first."""
    counts = reviews_by(reviews, listings, "month", "city", "state")
    return order_by_count(counts.select("city", "state", "month", "n"), "n", "city", "state", "month")


def room_type_trend(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews (not listings) per room type and year."""
    counts = reviews_by(reviews, listings, "year", "room_type")
    return order_by_count(counts.select("room_type", "year", "n"), "n", "room_type", "year")


def month_of_year_popularity(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews per state and calendar month number 1-12, pooling years."""
    return reviews_by(reviews, listings, "month_no", "state").select("state", "month_no", "n")


def city_review_growth(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews per city and year, with the previous year's count and the change.

    The previous year is looked up by value (``year - 1``), not by position,
    so a gap year gives NULL.  The window is per city over its years only.
    """
    counts = reviews_by(reviews, listings, "year", "city")
    w = Window.partitionBy("city").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_n = F.lag("n").over(w)
    with_prev = counts.select("city", "year", "n",
                              F.when(prev_year == F.col("year") - 1, prev_n).alias("prev_n"))
    return with_prev.withColumn("growth", (F.col("n") - F.col("prev_n")).cast("bigint"))


def cumulative_city_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city and month: that month's reviews and the running total so far."""
    counts = reviews_by(reviews, listings, "month", "city")
    w = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("city", "month", "n", F.sum("n").over(w).cast("bigint").alias("total"))


def reviews_with_listing(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review with its listing's city, state and room type (inner join)."""
    dim = listing_dim(listings, "city", "state", "room_type")
    return (join_listings(reviews.select("id", "listing_id", "date"), dim)
            .select("id", "listing_id", "date", "city", "state", "room_type"))


def export_popularity_report(reviews: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """Write the state-by-month ranking as one ordered CSV file with a header
    and return the rows read back from it."""
    from staylens.sources.csv import read_report, write_report

    ranked = state_popularity(reviews, listings)
    write_report(ranked, path)
    return read_report(reviews.sparkSession, path, "state string, month string, n bigint")


def partition_reviews_by_city(reviews: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """Write reviews with city and month as a table partitioned by city and
    return the table read back.

    Rows are range-partitioned on ``(city, id)`` before the write: the
    sampled range boundaries cut a city holding a quarter of all reviews
    into as many writer tasks as its size needs, while small cities share a
    task, so files stay few and evenly sized.  Folders are named by
    ``city_key``, which is ``city:`` and the city's name, so that an empty name and
    a missing city have folders of their own.
    """
    rows = reviews_with_listing(reviews, listings).select(
        "id", "listing_id", "city", month_key("date").alias("month"))
    (rows.repartitionByRange(F.col("city"), F.col("id")).withColumn("city_key", F.concat(F.lit("city:"), "city"))
         .write.mode("overwrite").partitionBy("city_key").parquet(path))
    spark = reviews.sparkSession
    back = spark.read.schema("id bigint, listing_id bigint, city string, month string, city_key string").parquet(path)
    return back.select("id", "listing_id", "city", "month")


# --- wrappers that read the tables from a data folder -----------------------

def run_top_city_per_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_city_per_month(t.reviews(), t.listings())


def run_state_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state_popularity(t.reviews(), t.listings())


def run_city_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_popularity(t.reviews(), t.listings())


def run_room_type_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return room_type_trend(t.reviews(), t.listings())


def run_month_of_year_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return month_of_year_popularity(t.reviews(), t.listings())


def run_city_review_growth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_review_growth(t.reviews(), t.listings())


def run_cumulative_city_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cumulative_city_reviews(t.reviews(), t.listings())


def run_reviews_with_listing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews_with_listing(t.reviews(), t.listings())


def run_export_popularity_report(spark: SparkSession, root: str) -> DataFrame:
    from staylens.session import job_dir

    t = Tables(spark, root)
    return export_popularity_report(t.reviews(), t.listings(), job_dir(spark, "popularity_report", root))


def run_partition_reviews_by_city(spark: SparkSession, root: str) -> DataFrame:
    from staylens.session import job_dir

    t = Tables(spark, root)
    return partition_reviews_by_city(t.reviews(), t.listings(), job_dir(spark, "reviews_by_city", root))


# --- the same results stated in SQL (DuckDB, over views named after the tables)

_REVIEWS_JOINED = (
    f"(SELECT r.*, l.city, l.state, l.room_type FROM reviews r JOIN {q.VALID_LISTINGS} l "
    f"ON r.listing_id = l.listing_id)"
)

TOP_CITY_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT {q.month_of('date')} AS month, city, count(*) AS n
  FROM {_REVIEWS_JOINED}
  WHERE {q.real_day('date')} AND city IS NOT NULL
  GROUP BY 1, 2)
SELECT month, city, n FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, city) AS rk FROM c)
WHERE rk = 1
"""

STATE_POPULARITY_SQL = f"""
SELECT state, {q.month_of('date')} AS month, count(*) AS n
FROM {_REVIEWS_JOINED}
WHERE {q.real_day('date')}
GROUP BY 1, 2
"""

CITY_POPULARITY_SQL = f"""
SELECT city, state, {q.month_of('date')} AS month, count(*) AS n
FROM {_REVIEWS_JOINED}
WHERE {q.real_day('date')}
GROUP BY 1, 2, 3
"""

ROOM_TYPE_TREND_SQL = f"""
SELECT room_type, {q.year_of('date')} AS year, count(*) AS n
FROM {_REVIEWS_JOINED}
WHERE {q.real_day('date')}
GROUP BY 1, 2
"""

MONTH_OF_YEAR_POPULARITY_SQL = f"""
SELECT state, {q.month_no_of('date')} AS month_no, count(*) AS n
FROM {_REVIEWS_JOINED}
WHERE {q.real_day('date')}
GROUP BY 1, 2
"""

CITY_REVIEW_GROWTH_SQL = f"""
WITH c AS (
  SELECT city, {q.year_of('date')} AS year, count(*) AS n
  FROM {_REVIEWS_JOINED} WHERE {q.real_day('date')} GROUP BY 1, 2)
SELECT c.city, c.year, c.n, p.n AS prev_n, c.n - p.n AS growth
FROM c LEFT JOIN c p ON c.city IS NOT DISTINCT FROM p.city AND p.year = c.year - 1
"""

CUMULATIVE_CITY_REVIEWS_SQL = f"""
WITH c AS (
  SELECT city, {q.month_of('date')} AS month, count(*) AS n
  FROM {_REVIEWS_JOINED} WHERE {q.real_day('date')} GROUP BY 1, 2)
SELECT city, month, n,
       CAST(sum(n) OVER (PARTITION BY city ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM c
"""

REVIEWS_WITH_LISTING_SQL = f"""
SELECT id, listing_id, date, city, state, room_type FROM {_REVIEWS_JOINED}
"""

EXPORT_POPULARITY_REPORT_SQL = STATE_POPULARITY_SQL

PARTITION_REVIEWS_BY_CITY_SQL = f"""
SELECT id, listing_id, city, {q.month_of('date')} AS month FROM {_REVIEWS_JOINED}
"""
