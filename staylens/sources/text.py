"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a text file as ``value`` lines split at ``line_sep`` only; a
    trailing carriage return is removed from each line."""
    lines = spark.read.option("lineSep", line_sep).text(path)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def lines_containing(lines: DataFrame, **needles: str) -> DataFrame:
    """One pass: the number of lines and, per name, the lines containing a text
    (case-sensitive, on characters)."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     *[F.count_if(F.col("value").contains(t)).cast("bigint").alias(name)
                       for name, t in needles.items()])
