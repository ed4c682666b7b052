"""Repeatable keyed sampling.

A row is chosen by hashing its key with the seed, so the decision depends
only on the key: every row carrying a key is in or out together, the result
is the same for any partitioning and on every run, and a smaller percentage
selects a subset of a larger one with the same seed.  Sampling listings,
reviews and calendar by listing id therefore keeps their joins whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def key_bucket(key: str | Column, seed: int) -> Column:
    """A bucket in ``[0, 10000)`` from the key and the seed."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key.cast("bigint")), F.lit(BUCKETS))


def in_sample(key: str | Column, percent: float, seed: int) -> Column:
    return key_bucket(key, seed) < F.lit(int(round(percent * BUCKETS / 100)))


def sample_rows(df: DataFrame, key: str | Column, percent: float = 5, seed: int = 42) -> DataFrame:
    """Rows whose key falls in the ``percent`` sample for ``seed``."""
    return df.where(in_sample(key, percent, seed))
