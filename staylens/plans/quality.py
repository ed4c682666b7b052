"""Data-quality, cleaning, lookup and sampling jobs over the dumps.

These prepare the dumps for the reports: validate listing ids, parse money,
fill missing values for export, profile columns, find duplicate and orphan
keys, build the one-row-per-listing lookup used to enrich streams, and take
repeatable keyed samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_key
from staylens.functions.ids import digit_id, is_digit_id
from staylens.functions.money import MONEY_COLUMNS, money_to_decimal
from staylens.operators.cleaning import fill_missing, inspect_records, keep_short_values, null_profile
from staylens.operators.relational import count_rows, enrich_with_fallback, latest_listing, listing_dim
from staylens.operators.sampling import sample_rows
from staylens.plans import sql_fragments as q
from staylens.sources.tables import LISTINGS_SCHEMA, Tables, read_table


def table_row_counts(listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows, rows meeting the table's predicate, and rows with a NULL first
    column, for each dump table; one aggregation pass per table."""
    def one(name: str, df: DataFrame, flagged) -> DataFrame:
        first = df.columns[0]
        counts = count_rows(df, flagged=flagged, null_first=F.col(first).isNull())
        return counts.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                             F.col("flagged").cast("bigint"), F.col("null_first").cast("bigint"))
    return (one("listings", listings, is_digit_id("id"))
            .unionByName(one("reviews", reviews, F.col("comments").isNotNull()))
            .unionByName(one("calendar", calendar, F.col("available") == F.lit("f"))))


def table_profile(listings: DataFrame) -> DataFrame:
    """Column position, name, type, NULL and empty-text counts of a table."""
    return null_profile(listings)


def record_inspection(listings: DataFrame, ids: Sequence[str] | None = None) -> DataFrame:
    """Every column of the chosen listings as name, type and value rows.

    By default the chosen ids are the first and last all-digit id texts in
    code-point order, found with scalar subqueries (no round trip through
    the driver).
    """
    if ids is None:
        digit_ids = listings.where(is_digit_id("id"))
        first = digit_ids.agg(F.min("id")).scalar()
        last = digit_ids.agg(F.max("id")).scalar()
        chosen = (F.col("id") == first) | (F.col("id") == last)
    else:
        chosen = F.col("id").isin(list(ids))
    return inspect_records(listings, "id", chosen, ["last_scraped", "listing_url"])


def duplicate_listing_ids(listings: DataFrame) -> DataFrame:
    """Valid ids on more than one listings row, with the cities they appear under."""
    dim = listing_dim(listings, "city", key="id")
    return (dim.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("city")).alias("cities"))
            .where(F.col("rows") > 1))


def calendar_conflicts(calendar: DataFrame) -> DataFrame:
    """Listing-night pairs that occur more than once in the calendar, with
    their row count and the distinct flags and prices they carry (sorted,
    NULL left out), so flipped flags and repriced nights stand out."""
    return (calendar.groupBy("listing_id", "date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("available")).alias("flags"),
                 F.array_sort(F.collect_set("price")).alias("prices"))
            .where(F.col("rows") > 1))


def orphan_listing_refs(reviews: DataFrame, calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews and calendar rows whose listing id is not a known listing.

    Each side is counted per listing id first; only those counts meet the
    known ids in an anti join.
    """
    known = listing_dim(listings).select("listing_id").distinct()

    def orphans(name: str, df: DataFrame) -> DataFrame:
        per_id = df.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
        return per_id.join(known, "listing_id", "left_anti").select(
            F.lit(name).alias("source"), "listing_id", "n")
    return orphans("reviews", reviews).unionByName(orphans("calendar", calendar))


def valid_listing_ids(listings: DataFrame) -> DataFrame:
    """Listings rows whose id is a plain unsigned decimal number."""
    return listing_dim(listings, "city", "name", key="id")


def short_name_listings(listings: DataFrame, col: str = "name", limit: int = 16) -> DataFrame:
    """Valid-id listings whose ``col`` is shorter than ``limit`` characters."""
    return keep_short_values(listing_dim(listings, col, key="id"), col, limit).select("id", col)


def listing_prices(listings: DataFrame) -> DataFrame:
    """Money text columns as ``decimal(12,2)``, id kept as text."""
    return listings.select("id", *[money_to_decimal(c).alias(c) for c in MONEY_COLUMNS])


def clean_listings(listings: DataFrame) -> DataFrame:
    """Valid listings with bigint ids and decimal money columns."""
    return (listings
            .select(digit_id("id").alias("id"), "name", "city", "state", "room_type", "property_type",
                    *[money_to_decimal(c).alias(c) for c in MONEY_COLUMNS])
            .where(F.col("id").isNotNull()))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with NULL numbers as 0 and NULL text as ``"0"``."""
    return fill_missing(reviews.select("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"))


def listing_lookup(listings: DataFrame) -> DataFrame:
    """One current row per listing id: city, state and room type."""
    return latest_listing(listings, "city", "state", "room_type", key="id")


def reviews_with_fallback(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Month and room type per review, with placeholders for unknown listings."""
    facts = reviews.select("id", "listing_id", month_key("date").alias("month"))
    lookup = latest_listing(listings, "room_type")
    joined = enrich_with_fallback(facts, lookup, {"month": "0000-00", "room_type": "no type"})
    return joined.select("id", "listing_id", "month", "room_type",
                         F.when(F.col("found"), 1).otherwise(0).cast("int").alias("weight"))


def room_type_codes(coded: DataFrame, code: str = "code") -> DataFrame:
    """Numeric room type codes with their labels (other codes give NULL)."""
    from staylens.functions.labels import decode_room_type

    return coded.select("id", code, decode_room_type(code).alias("label"))


def sample_reviews(reviews: DataFrame, percent: float = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of reviews keyed by review id."""
    return sample_rows(reviews, "id", percent, seed)


def sample_dumps(listings: DataFrame, reviews: DataFrame, calendar: DataFrame,
                 percent: float = 5, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sample all three tables by listing id so their joins stay whole."""
    return (sample_rows(listings.where(is_digit_id("id")), digit_id("id"), percent, seed),
            sample_rows(reviews, "listing_id", percent, seed),
            sample_rows(calendar, "listing_id", percent, seed))


def write_sampled_dumps(listings: DataFrame, reviews: DataFrame, calendar: DataFrame, out: str,
                        percent: float = 5, seed: int = 42) -> dict[str, str]:
    """Write the three samples under ``out`` (overwrite); return their paths."""
    paths = {}
    for name, df in zip(("listings", "reviews", "calendar"),
                        sample_dumps(listings, reviews, calendar, percent, seed)):
        paths[name] = f"{out.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def write_csv_roundtrip(listings: DataFrame, path: str) -> DataFrame:
    """Write id, name, city, neighborhood_overview and weekly_price as CSV
    (header, overwrite) and return the rows read back as text."""
    from staylens.sources.csv import read_csv, write_csv

    cols = ["id", "name", "city", "neighborhood_overview", "weekly_price"]
    write_csv(listings.select(*cols), path)
    return read_csv(listings.sparkSession, path, ", ".join(f"{c} string" for c in cols))


# --- wrappers that read the tables from a data folder -----------------------

def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return table_row_counts(t.listings(), t.reviews(), t.calendar())


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(read_table(spark, root, "listings", declared=False))


def run_record_inspection(spark: SparkSession, root: str) -> DataFrame:
    return record_inspection(read_table(spark, root, "listings", declared=False))


def run_duplicate_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_listing_ids(Tables(spark, root).listings())


def run_calendar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return calendar_conflicts(Tables(spark, root).calendar())


def run_orphan_listing_refs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_listing_refs(t.reviews(), t.calendar(), t.listings())


def run_valid_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return valid_listing_ids(Tables(spark, root).listings())


def run_short_name_listings(spark: SparkSession, root: str) -> DataFrame:
    return short_name_listings(Tables(spark, root).listings())


def run_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    return listing_prices(Tables(spark, root).listings())


def run_clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the listings, print the schema and per-column NULL counts, write
    the cleaned table (overwrite) and return it as written."""
    from staylens.session import job_dir

    cleaned = clean_listings(Tables(spark, root).listings())
    cleaned.printSchema()
    null_profile(cleaned).select("column_name", "nulls").show(truncate=False)
    path = job_dir(spark, "clean_listings", root)
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing review values, report row and NULL counts before and
    after, write the result as CSV (header, no index) and return it."""
    from staylens.session import job_dir
    from staylens.sources.csv import write_csv

    reviews = Tables(spark, root).reviews()
    before, after = Observation("before"), Observation("after")

    def nulls(df: DataFrame) -> list[Column]:
        return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]]

    # counted while the file is written, so the report costs no scan of its own
    observed = clean_reviews(reviews.observe(before, *nulls(reviews)))
    write_csv(observed.observe(after, *nulls(observed)), job_dir(spark, "clean_reviews", root))
    print("before", before.get, "after", after.get)
    return clean_reviews(reviews)


def run_listing_lookup(spark: SparkSession, root: str) -> DataFrame:
    return listing_lookup(Tables(spark, root).listings())


def run_reviews_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews_with_fallback(t.reviews(), t.listings())


def run_sample_reviews(spark: SparkSession, root: str) -> DataFrame:
    return sample_reviews(Tables(spark, root).reviews())


def run_sample_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Write the 5% listings, reviews and calendar samples; return the reviews sample."""
    from staylens.session import job_dir

    t = Tables(spark, root)
    paths = write_sampled_dumps(t.listings(), t.reviews(), t.calendar(), job_dir(spark, "sample_dumps", root))
    return spark.read.parquet(paths["reviews"])


def run_write_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from staylens.session import job_dir

    return write_csv_roundtrip(Tables(spark, root).listings(), job_dir(spark, "listings_csv", root))


# --- the same results stated in SQL (DuckDB, over views named after the tables)

TABLE_ROW_COUNTS_SQL = """
SELECT 'listings' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(id, '[0-9]+')) AS flagged,
       count(*) FILTER (WHERE id IS NULL) AS null_first FROM listings
UNION ALL
SELECT 'reviews', count(*), count(*) FILTER (WHERE comments IS NOT NULL),
       count(*) FILTER (WHERE listing_id IS NULL) FROM reviews
UNION ALL
SELECT 'calendar', count(*), count(*) FILTER (WHERE available = 'f'),
       count(*) FILTER (WHERE listing_id IS NULL) FROM calendar
"""

DUPLICATE_LISTING_IDS_SQL = f"""
SELECT listing_id AS id, count(*) AS rows, list_sort(list_distinct(list(city))) AS cities
FROM {q.VALID_LISTINGS} GROUP BY 1 HAVING count(*) > 1
"""

CALENDAR_CONFLICTS_SQL = """
SELECT listing_id, date, count(*) AS rows, list_sort(list_distinct(list(available))) AS flags,
       list_sort(list_distinct(list(price))) AS prices
FROM calendar GROUP BY 1, 2 HAVING count(*) > 1
"""

ORPHAN_LISTING_REFS_SQL = f"""
SELECT 'reviews' AS source, listing_id, count(*) AS n FROM reviews
WHERE listing_id NOT IN (SELECT listing_id FROM {q.VALID_LISTINGS}) GROUP BY 2
UNION ALL
SELECT 'calendar', listing_id, count(*) FROM calendar
WHERE listing_id NOT IN (SELECT listing_id FROM {q.VALID_LISTINGS}) GROUP BY 2
"""

VALID_LISTING_IDS_SQL = f"SELECT listing_id AS id, city, name FROM {q.VALID_LISTINGS}"

SHORT_NAME_LISTINGS_SQL = f"SELECT listing_id AS id, name FROM {q.VALID_LISTINGS} WHERE length(name) < 16"

_MONEY = ("TRY_CAST(CASE WHEN regexp_full_match(replace(replace({0}, '$', ''), ',', ''), "
          "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN replace(replace({0}, '$', ''), ',', '') END "
          "AS DECIMAL(12,2)) AS {0}")

LISTING_PRICES_SQL = f"""
SELECT id, {", ".join(_MONEY.format(c) for c in MONEY_COLUMNS)} FROM listings
"""

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id AS id, name, city, state, room_type, property_type,
       {", ".join(_MONEY.format(c) for c in MONEY_COLUMNS)}
FROM {q.VALID_LISTINGS}
"""

CLEAN_REVIEWS_SQL = """
SELECT coalesce(listing_id, 0) AS listing_id, coalesce(id, 0) AS id, coalesce(date, '0') AS date,
       coalesce(reviewer_id, 0) AS reviewer_id, coalesce(reviewer_name, '0') AS reviewer_name,
       coalesce(comments, '0') AS comments
FROM reviews
"""

LISTING_LOOKUP_SQL = f"SELECT listing_id AS id, city, state, room_type FROM {q.LATEST_LISTINGS}"

REVIEWS_WITH_FALLBACK_SQL = f"""
SELECT r.id, r.listing_id,
       CASE WHEN l.listing_id IS NULL THEN '0000-00' ELSE {q.month_of('r.date')} END AS month,
       CASE WHEN l.listing_id IS NULL THEN 'no type' ELSE l.room_type END AS room_type,
       CASE WHEN l.listing_id IS NULL THEN 0 ELSE 1 END AS weight
FROM reviews r LEFT JOIN {q.LATEST_LISTINGS} l ON r.listing_id = l.listing_id
"""

WRITE_CSV_ROUNDTRIP_SQL = "SELECT id, name, city, neighborhood_overview, weekly_price FROM listings"


def _listing_columns() -> list[tuple[str, str]]:
    return [tuple(part.split()) for part in LISTINGS_SCHEMA.split(",")]


def _profile_sql() -> str:
    parts = []
    for i, (name, kind) in enumerate(_listing_columns()):
        empties = f"count(*) FILTER (WHERE \"{name}\" = '')" if kind == "string" else "0"
        parts.append(f"SELECT {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
                     f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS nulls, CAST({empties} AS BIGINT) AS empties, "
                     f"count(*) AS rows FROM listings")
    return "\nUNION ALL\n".join(parts)


def _inspection_sql() -> str:
    cells = ", ".join(f"('{name}', '{kind}', CAST(\"{name}\" AS VARCHAR))" for name, kind in _listing_columns())
    return f"""
WITH chosen AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY last_scraped NULLS FIRST,
                                     listing_url NULLS FIRST) AS INTEGER) AS row_no
  FROM listings
  WHERE id = (SELECT min(id) FROM listings WHERE regexp_full_match(id, '[0-9]+'))
     OR id = (SELECT max(id) FROM listings WHERE regexp_full_match(id, '[0-9]+')))
SELECT id, row_no, cell[1] AS column_name, cell[2] AS data_type, cell[3] AS value
FROM (SELECT id, row_no, unnest([{cells}]) AS cell FROM chosen)
"""


TABLE_PROFILE_SQL = _profile_sql()
RECORD_INSPECTION_SQL = _inspection_sql()
