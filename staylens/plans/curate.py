"""One consistent set of tables from the raw dumps, and the reports rebuilt on it.

Every row of the three dumps gets exactly one outcome.  Each table is written
once, partitioned by outcome: ``kept`` rows form the curated table, all others
its quarantine, so the two can never disagree.  Rows equal in every column are
stored once with their number of ``copies``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.ids import digit_id
from staylens.plans import calendar, popularity, words
from staylens.session import checkpoint_root, job_dir
from staylens.sources.tables import Tables

KEPT = "kept"
KEYS = {"reviews": ["id"], "calendar": ["listing_id", "date"]}


def classify_listings(listings: DataFrame) -> DataFrame:
    """The rows with ``outcome`` and ``copies`` (always 1).

    ``bad_id``: the id is no decimal number that fits a bigint.  ``superseded``:
    another row of the same id was scraped later, or as late.  Else ``kept``.
    """
    checkpoint_root(listings.sparkSession)
    rows = listings.withColumns({"_id": digit_id("id"), "_row": F.monotonically_increasing_id()}).checkpoint()
    latest = rows.where("_id IS NOT NULL").groupBy("_id").agg(
        F.max(F.struct("last_scraped", "_row"))["_row"].alias("_latest"))
    outcome = (F.when(F.col("_id").isNull(), "bad_id").when(F.col("_row") == F.col("_latest"), KEPT)
               .otherwise("superseded"))
    return rows.join(latest, "_id", "left").select(*listings.columns, F.lit(1).cast("bigint").alias("copies"),
                                                   outcome.alias("outcome"))


def classify_facts(facts: DataFrame, listings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows about listings with ``outcome`` and ``copies``.

    ``orphan``: the listing is not among the (curated) ``listings``.
    ``repeated``: all but one of rows equal in every column.  ``conflict``: of
    the remaining rows, all that share their ``key`` with another.  Else ``kept``.

    Equal rows are counted before they are shuffled, and keys in conflict are
    found by 128-bit hashes of their rows and joined back, so neither a row nor
    a key that fills a third of the table gathers in one task.
    """
    known = listings.select(digit_id("id").alias("listing_id"), F.lit(True).alias("_known"))
    rows = (facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n")).join(known, "listing_id", "left"))
    values = [v for c in facts.columns for v in (F.col(c), F.col(c).isNull())]
    row = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
    shared = facts.join(known, "listing_id", "left_semi").groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(
        (F.min(row) < F.max(row)).alias("_shared")).where("_shared")
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    first = F.when(F.col("_known").isNull(), "orphan").when(F.col("_shared"), "conflict").otherwise(KEPT)
    copies = F.when(F.col("_known").isNull(), F.col("_n")).otherwise(F.lit(1).cast("bigint"))
    parts = F.array(F.struct(copies.alias("copies"), first.alias("outcome")),
                    F.struct((F.col("_n") - copies).alias("copies"), F.lit("repeated").alias("outcome")))
    return rows.join(shared, same_key, "left").select(*facts.columns, F.inline(parts)).where("copies > 0")


def curate_dumps(listings: DataFrame, reviews: DataFrame, nights: DataFrame, out: str) -> DataFrame:
    """Write the classified tables under ``out``, replacing earlier ones; return the rows per table and outcome."""
    spark = listings.sparkSession

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}").groupBy("outcome").agg(F.sum("copies").alias("n")).select(
            F.lit(name).alias("table_name"), "outcome", "n")

    counts = [written("listings", classify_listings(listings))]
    kept = read_curated(spark, out, "listings", listings.schema)
    for name, facts in (("reviews", reviews), ("calendar", nights)):
        counts.append(written(name, classify_facts(facts, kept, KEYS[name])))
    return reduce(DataFrame.union, counts)


def _classified(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, *T.StructType.fromDDL("copies bigint, outcome string")])).parquet(f"{out}/{name}")


def read_curated(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """The kept rows of one table, which has the ``schema`` of its dump."""
    return _classified(spark, out, name, schema).where(F.col("outcome") == KEPT).select(*schema.names)


def read_curated_quarantine(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """All other rows of one table, with their ``outcome`` and number of ``copies``."""
    return _classified(spark, out, name, schema).where(F.col("outcome") != KEPT)


def run_curate_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Curate the three dumps; one row per table and outcome with its number of rows."""
    t = Tables(spark, root)
    return curate_dumps(t.listings(), t.reviews(), t.calendar(), job_dir(spark, "curated", root))


# The main batch reports, from listings, reviews and calendar.
REPORTS = {
    "top_words_per_listing": lambda listings, reviews, nights: words.top_words_per_listing(reviews),
    "top_city_per_month": lambda listings, reviews, nights: popularity.top_city_per_month(reviews, listings),
    "state_popularity": lambda listings, reviews, nights: popularity.state_popularity(reviews, listings),
    "city_popularity": lambda listings, reviews, nights: popularity.city_popularity(reviews, listings),
    "room_type_trend": lambda listings, reviews, nights: popularity.room_type_trend(reviews, listings),
    "availability_by_type": lambda listings, reviews, nights: calendar.availability_by_type(nights, listings),
    "booked_nights": lambda listings, reviews, nights: calendar.booked_nights(nights),
}


def curated_reports(listings: DataFrame, reviews: DataFrame, nights: DataFrame, out: str) -> DataFrame:
    """Rebuild the main reports from curated tables and publish them together.

    A run writes its reports to a folder of its own and then names that folder
    in ``<out>/current``, so readers see all reports of one run.  Returns
    (report, rows, n, raw_n): the sum of each report's ``n``, and what it would
    be with the tables as they are.
    """
    spark, raw = listings.sparkSession, (listings, reviews, nights)
    curate_dumps(*raw, f"{out}/tables")
    kept = [read_curated(spark, f"{out}/tables", name, table.schema) for name, table in zip(("listings", *KEYS), raw)]
    run = uuid.uuid4().hex

    def total(rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))

    summary = []
    for name, report in REPORTS.items():
        path = f"{out}/runs/{run}/{name}"
        report(*kept).write.parquet(path)
        before = total(report(*raw)).select(F.col("n").alias("raw_n"))
        summary.append(total(spark.read.parquet(path)).join(F.broadcast(before)).select(
            F.lit(name).alias("report"), "rows", "n", "raw_n"))
    spark.createDataFrame([(run,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/current")
    return reduce(DataFrame.union, summary)


def read_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One report of the run published last."""
    return spark.read.parquet(f"{out}/runs/{spark.read.text(f'{out}/current').first()[0]}/{name}")


def run_curated_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sums of the main reports on curated tables, beside their sums on the raw ones."""
    t = Tables(spark, root)
    return curated_reports(t.listings(), t.reviews(), t.calendar(), job_dir(spark, "curated_reports", root))


CURATE_DUMPS_SQL = """
WITH l AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS listing_id, last_scraped FROM listings),
lo AS (
  SELECT CASE WHEN listing_id IS NULL THEN 'bad_id'
              WHEN row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped DESC NULLS LAST) = 1 THEN 'kept'
              ELSE 'superseded' END AS outcome FROM l),
r AS (
  SELECT id, count(*) AS n, listing_id IN (SELECT listing_id FROM l WHERE listing_id IS NOT NULL) AS known FROM reviews
  GROUP BY listing_id, id, date, reviewer_id, reviewer_name, comments),
rk AS (SELECT *, count(*) FILTER (WHERE known) OVER (PARTITION BY id) AS same FROM r),
c AS (
  SELECT listing_id, date, count(*) AS n, listing_id IN (SELECT listing_id FROM l WHERE listing_id IS NOT NULL) AS known
  FROM calendar GROUP BY listing_id, date, available, price),
ck AS (SELECT *, count(*) FILTER (WHERE known) OVER (PARTITION BY listing_id, date) AS same FROM c),
f AS (SELECT 'reviews' AS table_name, n, known, same FROM rk UNION ALL SELECT 'calendar', n, known, same FROM ck)
SELECT 'listings' AS table_name, outcome, count(*) AS n FROM lo GROUP BY 2
UNION ALL
SELECT table_name, CASE WHEN NOT known THEN 'orphan' WHEN same > 1 THEN 'conflict' ELSE 'kept' END AS outcome,
       CAST(sum(CASE WHEN known THEN 1 ELSE n END) AS BIGINT) AS n FROM f GROUP BY 1, 2
UNION ALL
SELECT table_name, 'repeated', CAST(sum(n - 1) AS BIGINT) FROM f WHERE known AND n > 1 GROUP BY 1
"""
