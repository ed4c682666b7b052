"""Mixing of sources to target weights.

Words are summed per source, and a source's target divided by its words is its
repetition rate.  Every document is taken as often as the whole part of that
rate says, plus one more time with the probability of the remaining fraction.
That draw comes from a hash of the document, so a rerun or a recomputed task
takes the same documents, and no order over a source is ever needed.

Everything is built from DataFrame functions.  Only one row per source is
shuffled, after partial sums; documents meet their rate in a join that Spark
broadcasts when the measured source table is small and splits when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.text import read_documents, words_of

SHARE = 1.5          # words of the mix, as a multiple of all words
MOST_REPEATS = 2     # no source is repeated more often than this
WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
SEED = 2024


def draw(docs: DataFrame, seed: int = SEED) -> Column:
    """A repeatable number in [0, 1) for each row, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) / F.lit(2.0 ** 53)


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, draw) of every row; size is its number of words."""
    return docs.select("doc_id", "source", F.size(words_of(docs["text"])).cast("long").alias("size"),
                       draw(docs, seed).alias("draw"))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """(source, source_size) of every source; rows without a source form one of their own."""
    return stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))


def weights_in_turn(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, weight): the given weights dealt in turn to the sources by code point, null last.

    Sources are numbered inside ranges of names and the ranges' counts added
    up, so millions of sources don't pass through one task.
    """
    by_name = F.col("source").asc_nulls_last()
    ranges = stored(sources.select("source").repartitionByRange(by_name).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranges.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    row = F.row_number().over(Window.partitionBy("part").orderBy(by_name)) - 1
    turn = (F.col("row") + F.col("offset")) % len(weights)
    return ranges.withColumn("row", row).join(offsets, "part").select(
        "source", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target): the words that the mix should take from each source.

    ``share`` times all words are dealt by weight.  No target exceeds ``most``
    times its source; what is cut off goes to the other sources by weight,
    until none is above.  A source without a weight gets nothing.
    """
    names = weights.select(F.col("source").alias("name"), "weight")
    known = stored(sources.join(names, sources["source"].eqNullSafe(names["name"]), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    limit = F.col("source_size") * F.lit(float(most))

    def target(level: float) -> Column:
        return F.least(limit, F.col("weight") * F.lit(level))

    budget = share * (known.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source, or is the last
        is_full = limit <= F.col("weight") * F.lit(level)
        count, taken, weight = known.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, F.col("source_size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0))).first()
        if count == full or not weight:
            break
        full, level = count, (budget - most * taken) / weight
    return known.select("source", "source_size", target(level).alias("target"))


def with_copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (source, draw and more) with their source's size and target, and ``copies``: how often each is taken."""
    rates = targets.select(F.col("source").alias("name"), "source_size", "target",
                           F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    whole = F.floor("rate")
    return rows.join(rates, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "copies", whole + (F.col("draw") < F.col("rate") - whole).cast("long"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE, most: float = MOST_REPEATS,
                seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all columns.

    ``weights`` holds (source, weight); without it :data:`WEIGHTS` are dealt in
    turn.  A null text has no words; it is still taken at its source's rate.
    Sources without any word are left out.  Rows equal in id and text share
    one draw, so they are taken equally often.
    """
    sources = source_sizes(measured(docs, seed))
    targets = source_targets(sources, weights if weights is not None else weights_in_turn(sources), share, most)
    rows = docs.select(F.struct("*").alias("row"), "source", draw(docs, seed).alias("draw"))
    return with_copies(rows, targets).select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def run_source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, its source's words and target, and the words that the mix takes."""
    sizes = stored(measured(read_documents(spark, sf_dir)))
    sources = source_sizes(sizes)
    targets = source_targets(sources, weights_in_turn(sources))
    return with_copies(sizes, targets).select("doc_id", "size", "source_size", "target",
                                              (F.col("copies") * F.col("size")).alias("taken"), "copies")
