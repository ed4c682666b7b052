"""The interactive analysis session as one job.

Loads the three dumps, keeps rows with valid listing ids, prints the
schemas, registers the tables as SQL views, then runs and times the
session's questions in SQL: a preview of the listings, the raw word ranking,
the number of listings with a booked night, and booked nights per listing.
Returns one row per step with its result size and wall-clock seconds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import keep_numeric_ids
from staylens.operators.text import split_words
from staylens.sources.sql import sql_over_views
from staylens.sources.tables import Tables

# The session's questions, in the order they are asked.
SESSION_SQL = {
    "preview_listings": "SELECT * FROM listings LIMIT 20",
    "word_frequency_top20": "SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word LIMIT 20",
    "booked_listing_count": "SELECT count(DISTINCT listing_id) AS n FROM calendar WHERE available = 'f'",
    "booked_nights": ("SELECT listing_id, sum(CASE WHEN available = 'f' THEN 1 END) AS n FROM calendar "
                      "GROUP BY listing_id ORDER BY n DESC NULLS LAST"),
}


def shell_session_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tables = {
        "listings": keep_numeric_ids(t.listings(), "id"),
        "reviews": t.reviews().where(F.col("listing_id") >= 0),
        "calendar": t.calendar().where(F.col("listing_id") >= 0),
    }
    tables["words"] = split_words(tables["reviews"].select("comments"))
    for name in ("listings", "reviews", "calendar"):
        tables[name].printSchema()
    timings = []
    try:
        for step, sql in SESSION_SQL.items():
            start = time.perf_counter()
            result = sql_over_views(spark, tables, sql).persist()
            rows = result.count()
            result.show(20, truncate=False)
            result.unpersist()
            timings.append((step, rows, round(time.perf_counter() - start, 3)))
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
    return spark.createDataFrame(timings, "step string, rows bigint, seconds double")


def run_shell_session_report(spark: SparkSession, root: str) -> DataFrame:
    return shell_session_report(spark, root)
