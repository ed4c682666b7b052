"""The landed rental tables.

A data folder holds one Parquet table per name: ``listings``, ``reviews``,
``calendar``, ``calendar_scrapes``, ``review_feed`` and ``calendar_feed``.  Readers are lazy, so a
report that needs three columns of the 39-column listings dump only reads
those three (Parquet column pruning) and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("listings", "reviews", "calendar", "review_feed", "calendar_feed", "calendar_scrapes")

# Declared layouts of the landed tables (the listings dump keeps its 39
# columns in dump order: zero-based position 21 is city, 27 is room_type).
LISTINGS_SCHEMA = (
    "id string, listing_url string, scrape_id bigint, last_scraped string, name string, "
    "summary string, space string, description string, experiences_offered string, "
    "neighborhood_overview string, notes string, transit string, host_id bigint, host_name string, "
    "host_since string, host_location string, host_response_rate string, host_is_superhost string, "
    "street string, neighbourhood string, neighbourhood_cleansed string, city string, state string, "
    "zipcode string, latitude double, longitude double, property_type string, room_type string, "
    "accommodates int, bedrooms int, beds int, amenities string, price string, weekly_price string, "
    "monthly_price string, security_deposit string, extra_people string, number_of_reviews int, "
    "review_scores_rating int"
)
REVIEWS_SCHEMA = "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, comments string"
CALENDAR_SCHEMA = "listing_id bigint, date string, available string, price string"
SCRAPES_SCHEMA = "listing_id bigint, date string, last_scraped string, available string, price string"
FEED_SCHEMA = "msg_id bigint, ingest_ts timestamp, payload string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


DECLARED = {"listings": LISTINGS_SCHEMA, "reviews": REVIEWS_SCHEMA, "calendar": CALENDAR_SCHEMA,
            "review_feed": FEED_SCHEMA, "calendar_feed": FEED_SCHEMA, "calendar_scrapes": SCRAPES_SCHEMA}


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one landed table by name from a data folder.

    Known tables are read with their declared layout, which skips the
    schema-discovery pass over the files' footers; ``declared=False`` (or an
    unknown name) reads the layout from the files.
    """
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str):
        if name in TABLE_NAMES:
            return lambda: read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
