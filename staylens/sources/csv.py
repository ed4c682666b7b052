"""CSV dumps: reading, landing and writing.

Per-city dumps are comma-separated with a header and ``"`` quoting, quotes
doubled inside fields, and free text that holds commas, quotes and newlines.
Every reader here therefore sets ``multiLine`` and ``escape='"'``; the
writers keep leading and trailing blanks.

Gzip and multi-line files cannot be split, so one file is one task.  At scale
the dumps are landed once as Parquet (``land_city_dumps``) and every report
reads the landed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CORRUPT = "_corrupt_record"


def _as_struct(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def scan_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with a header, inferring column types.

    Inference costs an extra pass over the data (``sampling_ratio`` bounds
    it).  Inferred 32-bit integers are widened to bigint so that ids above
    2^31 in later files never overflow.
    """
    df = (spark.read.options(**READ_OPTIONS)
          .option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
          .csv(path))
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                       if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _reader(spark: SparkSession, header: bool = True, quote: str | None = '"'):
    reader = spark.read.options(**READ_OPTIONS).option("header", str(header).lower())
    if quote is None:
        # No quote character: a field ends at the first comma or line break.
        reader = reader.option("quote", "\u0000").option("multiLine", "false")
    return reader


def scan_csv_typed(spark: SparkSession, path: str, schema: str | T.StructType,
                   required: Sequence[str], header: bool = True,
                   quote: str | None = '"') -> tuple[DataFrame, DataFrame]:
    """Read CSV with a declared schema; return ``(rows, rejects)``.

    Fields are read as text and converted with ``try_cast``.  A record is
    rejected when it has the wrong number of fields or when a ``required``
    column is missing or does not convert; the other columns become NULL when
    they do not convert.  No inference pass is made, and unlike
    ``DROPMALFORMED`` the result does not depend on which columns a later
    query reads.  ``rejects`` keeps the raw text for inspection.  ``header`` and ``quote`` cover dumps without a
    header line or without quoting.
    """
    schema = _as_struct(schema)
    raw = (_reader(spark, header, quote)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .schema(_text_schema(schema)).csv(path))
    return _split_typed(raw, schema, required)


def _split_typed(raw: DataFrame, schema: T.StructType, required: Sequence[str],
                 extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    # The CSV parser flags a record with the wrong number of fields only when
    # it parses every column; with column pruning a later count() would parse
    # fewer and see fewer malformed records.  The verdict therefore refers to
    # every raw column (a length is never negative, but the optimizer cannot
    # drop the reference), so each query over rows or rejects parses them all.
    every_column = F.length(F.concat_ws("\u0001", *[F.col(f.name) for f in schema.fields])) < 0
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = F.col(CORRUPT).isNotNull() | every_column
    for name in required:
        bad = bad | F.col(name).isNull()
    # One pass computes the typed values and the verdict together.
    checked = raw.select(*typed, *extra, F.col(CORRUPT),
                         *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields])
    checked = checked.withColumn("_bad", bad)
    rows = checked.where(~F.col("_bad")).select(*[f.name for f in schema.fields], *extra)
    rejects = checked.where(F.col("_bad")).select(
        *extra,
        F.coalesce(F.col(CORRUPT),
                   F.concat_ws(",", *[F.coalesce(F.col(f"_raw_{f.name}"), F.lit("")) for f in schema.fields]))
        .alias("raw"))
    return rows, rejects


def scan_csv_positions(spark: SparkSession, path: str, fields: dict[str, int]) -> DataFrame:
    """Keep columns by zero-based position, whatever the header calls them."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    names = df.columns
    return df.select(*[F.col(f"`{names[pos]}`").alias(name) for name, pos in fields.items()])


def _city_records(spark: SparkSession, root: str, table: str, schema: T.StructType,
                  cities: Sequence[str] | None = None) -> DataFrame:
    base = root.rstrip("/")
    paths = [f"{base}/{c}/{table}.csv.gz" for c in cities] if cities else [f"{base}/*/{table}.csv.gz"]
    raw = (spark.read.options(**READ_OPTIONS)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .schema(_text_schema(schema)).csv(paths))
    steps = F.split("_metadata.file_path", "/")
    in_parts = F.element_at(steps, -2).endswith(".csv.gz")  # the dump is a folder of part files
    return raw.withColumn("dump_city", F.url_decode(F.element_at(steps, F.when(in_parts, -3).otherwise(-2))))


def scan_city_dumps(spark: SparkSession, root: str, table: str, schema: str | T.StructType,
                    required: Sequence[str], cities: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read ``<root>/<city>/<table>.csv.gz`` for every city folder (or only
    the named ``cities``).

    The city is the folder name, taken from the file path of each record.  A
    large city's dump may be a folder of part files of that name, each with a
    header, so that several tasks read it.
    Returns ``(rows, rejects)`` as ``scan_csv_typed`` does, with ``dump_city``.
    """
    schema = _as_struct(schema)
    return _split_typed(_city_records(spark, root, table, schema, cities), schema, required, extra=("dump_city",))


def land_city_dumps(spark: SparkSession, root: str, table: str, schema: str | T.StructType,
                    required: Sequence[str], out: str, quarantine: str) -> DataFrame:
    """Land every city's dump of ``table`` as one Parquet table with its city.

    Unparseable records go to the ``quarantine`` table.  Both are written in
    overwrite mode, so a rerun replaces instead of appending.  Each file is
    unzipped and parsed once; its records wait on the executors' disks for the
    second table.  Returns the landed table.
    """
    schema = _as_struct(schema)
    records = _city_records(spark, root, table, schema).persist(StorageLevel.DISK_ONLY)
    rows, rejects = _split_typed(records, schema, required, extra=("dump_city",))
    rows.write.mode("overwrite").parquet(out)
    rejects.write.mode("overwrite").parquet(quarantine)
    records.unpersist()
    return spark.read.parquet(out)


def concat_tables(spark: SparkSession, paths: Sequence[str], schema: str | T.StructType) -> DataFrame:
    """Union-all of same-layout CSV files in one scan; header lines are skipped."""
    return spark.read.options(**READ_OPTIONS).schema(_as_struct(schema)).csv(list(paths))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, keeping blanks, overwriting earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(_as_struct(schema)).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write an ordered report as one CSV file with a header.

    ``coalesce(1)`` after the sort concatenates the sorted ranges in order,
    so the single file keeps the ranking.  Reports are aggregates, small by
    construction.
    """
    df.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    return read_csv(spark, path, schema)
