"""Row-level cleaning: id validation, value filters, money parsing, null
filling, type coercion, record inspection and column profiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.ids import digit_id, is_digit_id
from staylens.functions.money import MONEY_COLUMNS, money_to_decimal


def project(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """Pick, rename and derive columns: ``{output_name: column or expression}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def keep_numeric_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Rows whose ``col`` is wholly ASCII digits, with ``col`` read as bigint."""
    return (df.where(is_digit_id(col))
              .withColumn(col, digit_id(col))
              .where(F.col(col).isNotNull()))


def keep_short_values(df: DataFrame, col: str = "name", limit: int = 16) -> DataFrame:
    """Rows whose ``col`` is not NULL and shorter than ``limit`` characters."""
    return df.where(F.char_length(col) < limit)


def filter_availability(df: DataFrame, flag: str) -> DataFrame:
    """Nights whose ``available`` equals ``flag`` exactly (``t`` open, ``f`` booked)."""
    return df.where(F.col("available") == F.lit(flag))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def clean_money(df: DataFrame, columns: Iterable[str] = MONEY_COLUMNS) -> DataFrame:
    """Replace money text columns by ``decimal(12,2)``; unparseable text is NULL."""
    return df.withColumns({c: money_to_decimal(c) for c in columns})


def fill_missing(df: DataFrame) -> DataFrame:
    """NULL numbers become 0 and NULL text becomes ``"0"``; other types stay."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit("0"))
        elif isinstance(f.dataType, T.NumericType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(fills)


def coerce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``try_cast`` the named columns; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, NULL count, empty-text count, row count.

    One aggregation pass computes every count; ``inline`` of an array of
    structs turns the single result row into one row per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        empties = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0)
        aggs.append(empties.cast("bigint").alias(f"_e{i}"))
    rows = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(simple_type(f.dataType)).alias("data_type"),
                     F.col(f"_n{i}").cast("bigint").alias("nulls"),
                     F.col(f"_e{i}").cast("bigint").alias("empties"),
                     F.col("_rows").cast("bigint").alias("rows"))
            for i, f in enumerate(fields)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _plain_text(field: T.StructField) -> Column:
    """A value as text; numbers never in exponent form."""
    text = F.col(f"`{field.name}`").cast("string")
    if field.dataType.typeName() not in ("double", "float"):
        return text

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)

    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    decimals = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(decimals == "", "0").otherwise(decimals))
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def inspect_records(df: DataFrame, key: str, keys: Column | Sequence[str] | None,
                    order_by: Sequence[str]) -> DataFrame:
    """Every column of the chosen rows as ``(key, row_no, column_name,
    data_type, value)``, the value rendered as text (NULL stays NULL).

    ``keys`` is a list of key values or a boolean Column selecting rows.
    ``row_no`` numbers rows sharing a key in ``order_by`` order.
    """
    from pyspark.sql import Window

    chosen = df.where(keys if isinstance(keys, Column) else F.col(key).isin(list(keys)))
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    numbered = chosen.withColumn("_row_no", F.row_number().over(w).cast("int"))
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(simple_type(f.dataType)).alias("data_type"),
                      _plain_text(f).alias("value"))
             for f in df.schema.fields]
    return numbered.select(F.col(key).alias(key), F.col("_row_no").alias("row_no"), F.inline(F.array(*cells)))
