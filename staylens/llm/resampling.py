"""Resampling of documents towards the word distribution of a target corpus.

A document's features (its runs of words) are hashed into a fixed number of
buckets.  How much more often a bucket occurs in the target than in the corpus
is its gain; one array of gains scores every document where it is read.  With
Gumbel noise added to the score, taking the highest scores is a draw without
replacement by importance weight.  A distributed radix sort ranks all scores.

The noise comes from a hash of the document's id, so reruns draw the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.radix import ranked
from staylens.llm.storage import stored
from staylens.llm.text import plain_words, read_documents

BUCKETS = 10_000
LONGEST_RUN = 1    # words in the longest feature
LEAST_WORDS = 20   # shorter documents are never drawn
PERCENT = 10       # of the documents that can be drawn
SEED = 2024
LAST_ID = 2 ** 63 - 1


def feature_buckets(words: list[bytes], longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included."""
    runs = words if longest == 1 else [
        b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(table: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all texts of ``table``.  Each task sends one row per bucket at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(plain_words(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    found = table.select(F.col("text").cast("binary").alias("text")).mapInPandas(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, wanted, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (size + n) / ((s + 1) * (wanted + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def text_weight(gains: np.ndarray, longest: int = LONGEST_RUN):
    """A function of a text column: its numbers of words and features and their mean gain, rounded down."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = plain_words(text)
                found = feature_buckets(words, longest, len(gains))
                rows.append((len(words), len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype=np.int64)

    return weigh


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a repeatable Gumbel-distributed number for each id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
           seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row.  Both tables need a ``text``."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select("doc_id", text_weight(gains, longest)(docs["text"].cast("binary")).alias("found"))
    return weighed.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row's (doc_id, n_features, weight, score, rank); ``rank`` is null for rows that are not drawn.

    Drawn are the highest scores among documents of at least ``least_words``
    words, ``percent`` of these rounded down; equal scores go to the smaller
    id, a null id last.  Rows that share an id also share their noise, and each
    has a rank of its own.  A null text has no words: weight 0, never drawn.
    """
    rows = stored(scored(docs, target, longest, buckets, seed))
    long_enough = F.col("n_words") >= least_words
    order = rows.filter(long_enough).withColumns({
        "falling": -F.col("score"), "id": F.coalesce("doc_id", F.lit(LAST_ID))})
    places = ranked(order, ["falling", "id"])
    drawn = places.count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    result = ["doc_id", "n_features", "weight", "score"]
    return places.select(*result, rank.alias("rank")).union(
        rows.filter(~long_enough).select(*result, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents with all their columns; ``options`` are those of :func:`resampled`.

    All rows that share a drawn id are returned.
    """
    drawn = resampled(docs, target, **options).filter("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")


def run_importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn towards the words of the benchmark."""
    target = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return resampled(read_documents(spark, sf_dir), target)
