"""Packing of documents into padded batches with optimal length buckets.

Sequences in a bucket are padded to the bucket's boundary.  Dynamic programming
over the global length histogram chooses the boundaries that waste the fewest
tokens; batches of at most ``token_budget`` padded tokens then form inside each
bucket.  Only the histogram reaches the driver: one count per distinct length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.sentencepieces import encode_documents
from staylens.llm.storage import stored
from staylens.llm.text import read_documents, words_of

N_BUCKETS = 16
TOKEN_BUDGET = 65_536
ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Buckets:
    """Bucket boundaries (longest sequence of each bucket, ascending) and the padding they cause."""

    boundaries: tuple[int, ...]
    padding: int


def optimal_buckets(lengths: np.ndarray, counts: np.ndarray, n_buckets: int = N_BUCKETS) -> Buckets:
    """Boundaries with the least total padding, for distinct ascending ``lengths`` and their ``counts``.

    The cost of ending a bucket at a length is linear in that length for every
    possible previous boundary, so each added bucket takes one pass over the
    lengths with the lower envelope of those lines.
    """
    n = len(lengths)
    if not n:
        return Buckets((), 0)
    rows = [0, *np.cumsum(counts).tolist()]
    tokens = [0, *np.cumsum(lengths * counts).tolist()]
    size = [0, *lengths.tolist()]
    best = [size[j] * rows[j] - tokens[j] for j in range(n + 1)]  # one bucket
    previous: list[list[int]] = []
    for _ in range(1, min(n_buckets, n)):
        hull: list[int] = []      # boundaries that are best for some length, in order
        at, chosen, new = 0, [0] * (n + 1), best[:]
        line = [b + t for b, t in zip(best, tokens)]

        def worse(a: int, b: int, c: int) -> bool:
            """Whether boundary b never beats both a and c."""
            return (line[c] - line[a]) * (rows[b] - rows[a]) <= (line[b] - line[a]) * (rows[c] - rows[a])

        for j in range(1, n + 1):
            while len(hull) > at + 1 and worse(hull[-2], hull[-1], j - 1):
                hull.pop()
            hull.append(j - 1)
            while at + 1 < len(hull) and (line[hull[at + 1]] - rows[hull[at + 1]] * size[j]
                                          <= line[hull[at]] - rows[hull[at]] * size[j]):
                at += 1
            i = hull[at]
            new[j], chosen[j] = line[i] - rows[i] * size[j] + size[j] * rows[j] - tokens[j], i
        best = new
        previous.append(chosen)
    ends, j = [], n
    for chosen in reversed(previous):
        ends.append(j)
        j = chosen[j]
        if not j:
            break
    if j:
        ends.append(j)
    return Buckets(tuple(size[j] for j in sorted(ends)), best[n])


def pack(docs: DataFrame, length: Column, n_buckets: int = N_BUCKETS, token_budget: int = TOKEN_BUDGET,
         carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_tokens, bucket, batch, slot) for every row, and the ``carried`` columns.

    ``bucket`` is the padded length.  Batches are numbered from 0 inside a
    bucket and hold ``token_budget // bucket`` rows, but at least one: a document
    longer than the budget is a batch of its own.  Only a bucket's last batch
    can be partly filled.  Rows without tokens (null, empty or blank texts) have
    nothing to pack: their bucket is 0 and their batch null.

    Rows are numbered in blocks of bounded size, whose offsets come from a
    small table of block counts, so no bucket has to pass through one task.
    """
    sized = stored(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"), *carried))
    histogram = sized.filter("n_tokens > 0").groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    counts = histogram["count"].to_numpy(np.int64)
    buckets = optimal_buckets(histogram["n_tokens"].to_numpy(np.int64), counts, n_buckets)
    bucket = F.lit(0).cast("long")
    for end in reversed(buckets.boundaries):
        bucket = F.when(F.col("n_tokens") <= end, F.lit(end).cast("long")).otherwise(bucket)
    bucket = F.when(F.col("n_tokens") > 0, bucket).otherwise(F.lit(0).cast("long"))
    blocks = int(counts.sum()) // ROWS_PER_BLOCK + 1
    placed = sized.withColumns({"bucket": bucket, "block": F.pmod(F.xxhash64("doc_id"), F.lit(blocks))})
    inside = placed.filter("bucket > 0").withColumn("row", F.expr(
        "row_number() over (partition by bucket, block order by doc_id)") - 1)
    offsets = placed.filter("bucket > 0").groupBy(F.col("bucket").alias("b"), F.col("block").alias("k")).count().selectExpr(
        "b", "k", "coalesce(sum(count) over (partition by b order by k rows between unbounded preceding and 1 preceding), 0) as offset")
    numbered = inside.join(offsets, (inside["bucket"] == offsets["b"]) & (inside["block"] == offsets["k"])).withColumn(
        "row", F.col("row") + F.col("offset"))
    per_batch = F.greatest(F.lit(1).cast("long"), F.expr(f"{token_budget} div nullif(bucket, 0)"))
    packed = numbered.select("doc_id", "n_tokens", "bucket", F.floor(F.col("row") / per_batch).alias("batch"),
                             (F.col("row") % per_batch).alias("slot"), *carried)
    empty = placed.filter("bucket = 0").select("doc_id", "n_tokens", "bucket", F.lit(None).cast("long").alias("batch"),
                                               F.lit(None).cast("long").alias("slot"), *carried)
    return packed.union(empty)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents packed by their number of words."""
    return pack(docs, F.size(words_of(docs["text"])))


def pack_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Training batches: documents encoded by a SentencePiece model and packed by their number of tokens, with their ``ids``.

    A null text has null ids and no batch.
    """
    encoded = encode_documents(docs, model_file)
    return pack(encoded, F.when(F.col("ids").isNotNull(), F.size("ids")), carried=["ids"])


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket, batch and slot of every document."""
    return pack_documents(read_documents(spark, sf_dir))
