"""Tables kept in an external store behind a Spark connector.

The per-question tables of a wide-column store (state and city popularity,
room type trend, review comments) are read with the deployment's connector
(for example ``org.apache.spark.sql.cassandra`` with ``keyspace`` and
``table`` options).  Only the named columns are requested, so the connector
can prune them at the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The per-question tables and the columns each question reads.
QUESTION_TABLES = {
    "popularstate": ("state", "month"),
    "popularcity": ("state", "city", "month"),
    "roomtrend": ("year", "room_type"),
    "reviews": ("listing_id", "comments"),
}


def scan_store(spark: SparkSession, fmt: str, options: dict[str, str], columns: Sequence[str],
               path: str | None = None) -> DataFrame:
    """Projected full scan of one store table."""
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path else reader.load()
    return df.select(*columns)
