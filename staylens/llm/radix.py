"""Distributed radix sort: the final rank of every row, without ordering all rows in one place.

Least significant digit first, each pass is a stable counting sort.  Rows stay
in blocks of bounded size; a pass counts each block's digits, adds the counts up
over (digit, block) to get the offset of every such group, and a row's new
position is that offset plus its place in the group.  Only counts are added up
across blocks, so no pass has a step that grows with one block, one digit or
one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20


def digits(low: int, high: int) -> list[tuple[int, int]]:
    """(shift, width) of the digits in which 64-bit integers from ``low`` to ``high`` can differ, lowest first."""
    bits = ((low ^ high) & (2 ** 64 - 1)).bit_length()
    count = -(-bits // DIGIT_BITS)
    return [(bits * i // count, bits * (i + 1) // count - bits * i // count) for i in range(count)]


def counting_pass(table: DataFrame, digit: Column) -> DataFrame:
    """``table`` with the ``position`` of every row after a stable sort by ``digit``."""
    rows = table.withColumns({"digit": digit, "block": F.expr(f"position div {BLOCK_ROWS}")})
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("digit", "block").count()
    smaller = groups.groupBy("digit").agg(F.sum("count").alias("count")).select(
        "digit", F.coalesce(F.sum("count").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))  # a row per digit value
    offsets = groups.join(smaller, "digit").select("digit", "block", (F.col("smaller") + F.coalesce(
        F.sum("count").over(earlier.partitionBy("digit").orderBy("block")), F.lit(0))).alias("offset"))
    place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    return rows.withColumn("place", place).join(offsets, ["digit", "block"]).withColumn(
        "position", F.col("offset") + F.col("place")).select(*table.columns)


def ranked(table: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with ``position``: 0, 1, 2 ... in ascending order of its ``keys``, the first key counting most.

    Keys are 64-bit integers without nulls, and ``position`` is no column yet.
    Rows equal in all keys follow each other in any order.
    """
    # Gaps between the numbers of two tasks do no harm: the first pass closes them.
    table = stored(table.withColumn("position", F.monotonically_increasing_id()))
    spans = table.agg(*[F.struct(F.min(k), F.max(k)) for k in keys]).first()
    passes = [(key, *d) for key, span in reversed(list(zip(keys, spans))) if span[0] is not None for d in digits(*span)]
    for key, shift, width in passes or [(keys[0], 0, 0)]:
        value = F.col(key)
        if shift + width == 64:  # both signs occur: negative numbers come first
            value = value.bitwiseXOR(F.lit(-2 ** 63))
        digit = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(2 ** width - 1))
        table = stored(counting_pass(table, digit))
    return table
