"""Merging of CSV dumps whose headers differ into one table per kind.

Every file names its own columns, in its own order.  One job finds the header
line of all files; each then gets a list saying where it keeps every merged
column, and one scan of all files picks the values by that list.  The plan has
the same size for ten files and for a hundred thousand.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.csv import READ_OPTIONS

LAYOUTS = "header string, places array<int>"


def header_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file, header): the first line of every CSV file that has one."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), "value",
                                          F.monotonically_increasing_id().alias("at")).where("value <> ''")
    return lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))


def merge_tables(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Union CSV files whose headers differ, aligning columns by name.

    Columns come in the order in which the files, by path, first name them; a
    column that a file lacks is null for its records.  Every record is kept,
    including the same record in two files; an empty file adds nothing.  All
    values stay text; the parser reads a line break of two characters inside
    quotes as one.  Of two equal names in one header the first counts.
    """
    headers = header_lines(spark, paths).persist()  # one short line per file; the driver gets the distinct ones
    found = headers.groupBy("header").agg(F.min("file").alias("first")).orderBy("first").collect()
    layouts = [(r.header, next(csv.reader([r.header.removeprefix("﻿")]))) for r in found]
    names = list(dict.fromkeys(name for _, own in layouts for name in own))
    if not names:
        return spark.createDataFrame([], "value string").drop("value")
    places = spark.createDataFrame(
        [(line, [own.index(n) if n in own else None for n in names]) for line, own in layouts], LAYOUTS)
    width = max(len(own) for _, own in layouts)
    fields = [f"_{i}" for i in range(width)]
    records = (spark.read.options(**READ_OPTIONS).schema(", ".join(f"{f} string" for f in fields)).csv(paths)
               .select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file")))
    # Compressed dumps look small to the planner; only the short list of files may be sent to every executor.
    placed = records.join(F.broadcast(headers.join(places, "header").select("file", "places")), "file")
    return placed.select(*[F.get("values", F.get("places", F.lit(i))).alias(n) for i, n in enumerate(names)])


def merge_folder(spark: SparkSession, folder: str, kinds: Sequence[str], out: str) -> dict[str, DataFrame]:
    """Merge ``<folder>/<city>/<kind>.csv.gz`` of all cities into one Parquet table ``<out>/<kind>`` per kind.

    A dump may also be a folder of part files of that name.  Existing tables
    are replaced, so a rerun never adds to them.
    """
    tables = {}
    for kind in kinds:
        merge_tables(spark, f"{folder.rstrip('/')}/*/{kind}.csv.gz").write.mode("overwrite").parquet(f"{out}/{kind}")
        tables[kind] = spark.read.parquet(f"{out}/{kind}")
    return tables


def filled_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(kind, column_name, rows, filled): records of each kind, and those with a value that is neither null nor empty."""
    def counted(kind: str, table: DataFrame) -> DataFrame:
        filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`") != "").alias("filled"))
                           for c in table.columns])
        return table.agg(F.count("*").alias("rows"), filled.alias("columns")).select("rows", F.inline("columns")).select(
            F.lit(kind).alias("kind"), "column_name", "rows", "filled")

    return reduce(DataFrame.union, [counted(kind, table) for kind, table in tables.items()])
