"""A sharded minimal perfect hash over 64-bit keys, kept in the shared folder.

Spark writes the shards as a Parquet table, one row per shard.  Tasks open the
shards they need and keep the last few in memory, so neither the driver nor any
task ever holds the whole index.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_hashes import mixed
from staylens.session import checkpoint_root

SHARD_KEYS = 500_000
SHARDS_IN_MEMORY = 8


class PerfectHash:
    """Gives n distinct keys the slots 0 to n-1 with about three bits per key.

    Each key hashes into a bit vector twice as long as the number of keys; keys
    that share a bit try again in the next, smaller vector.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits, rest = [], [], keys
        while len(rest):
            size = (2 * len(rest) // 64 + 1) * 64
            at = cls._position(rest, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            rest = rest[~alone[at]]
        packed = np.packbits(np.concatenate(bits), bitorder="little") if bits else np.zeros(0, np.uint8)
        return cls(np.array(sizes, np.int64), packed.view(np.uint64))

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for most keys that were not built in, any slot for the others."""
        slots, rest, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._position(keys[rest], level, size) + first
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[rest[hit]] = (self.before[at >> 6] + below)[hit]
            rest, first = rest[~hit], first + size
        return slots


@lru_cache(maxsize=SHARDS_IN_MEMORY)
def _shard(path: str, columns: tuple[str, ...]) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    files, root = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        pafs.LocalFileSystem(), path)
    row = pq.read_table(root, filesystem=files, partitioning=None).to_pylist()[0]
    arrays = {c: np.frombuffer(row[c], np.int64) for c in columns}
    return PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], np.uint64)), arrays


class HashIndex:
    """Reads values by key; small enough to be sent to every task."""

    def __init__(self, path: str, n_shards: int, columns: tuple[str, ...]):
        self.path, self.n_shards, self.columns = path, n_shards, columns

    def lookup(self, keys: np.ndarray, column: str, missing: int) -> np.ndarray:
        """``column`` of each key, or ``missing`` for keys that are not in the index."""
        out = np.full(len(keys), missing, np.int64)
        shard = keys % np.uint64(self.n_shards) if self.n_shards else np.zeros(0)
        for k in range(self.n_shards):
            own = np.flatnonzero(shard == k)
            if len(own):
                table, arrays = _shard(f"{self.path}/shard={k}", self.columns)
                slots = table.slots(keys[own])
                known = (slots >= 0) & (arrays["fingerprint"].view(np.uint64)[slots] == keys[own])
                out[own[known]] = arrays[column][slots[known]]
        return out


def write_index(table: DataFrame, key: str, columns: list[str]) -> HashIndex:
    """Index the distinct keys of ``table`` with their ``columns`` (whole numbers)."""
    spark = table.sparkSession
    root = checkpoint_root(spark)
    table = table.select(F.col(key).alias("fingerprint"), *columns).checkpoint()
    n_shards = -(-table.count() // SHARD_KEYS)
    names = ("fingerprint", *columns)
    path = f"{root}/hash-index/{uuid.uuid4().hex}"
    if not n_shards:
        return HashIndex(path, 0, names)

    def build(own: pd.DataFrame) -> pd.DataFrame:
        built = PerfectHash.build(own["fingerprint"].to_numpy().view(np.uint64))
        slots = np.argsort(built.slots(own["fingerprint"].to_numpy().view(np.uint64)))
        row = {"shard": own["shard"].iat[0], "sizes": built.sizes.tobytes(), "bits": built.words.tobytes()}
        return pd.DataFrame([row | {c: own[c].to_numpy(np.int64)[slots].tobytes() for c in names}])

    # An unsigned remainder, as tasks compute it.
    unsigned = "cast(fingerprint as decimal(20, 0)) + if(fingerprint < 0, 18446744073709551616BD, 0BD)"
    shard = F.expr(f"cast(({unsigned}) % {n_shards} as int)")
    schema = "shard int, sizes binary, bits binary, " + ", ".join(f"{c} binary" for c in names)
    table.withColumn("shard", shard).groupBy("shard").applyInPandas(build, schema).write.partitionBy("shard").parquet(path)
    return HashIndex(path, n_shards, names)
