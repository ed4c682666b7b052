"""Joins, counts and rankings.

Design notes for large inputs:

* Facts (reviews, calendar nights) are pre-aggregated per listing *before*
  they meet the listings dimension, so the join sees one row per listing and
  key instead of one per review.  A listing that holds a third of all
  reviews becomes a handful of rows, and the join carries no skew.
* The listings side is pruned to the id and the attributes a report needs.
  Whether it is broadcast is decided by adaptive execution from its measured
  size (``spark.sql.adaptive.autoBroadcastJoinThreshold``); beyond that it is
  a sort-merge join, with skewed partitions split by AQE.
* Top-k per group uses ``row_number`` with a ``rank <= k`` filter, which Spark
  plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
  after it; a hot group never ships more than k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.ids import digit_id


def listing_dim(listings: DataFrame, *attrs: str, key: str = "listing_id") -> DataFrame:
    """Listings rows with a valid all-digit id, as ``key`` plus ``attrs``.

    Duplicate listing rows are kept, so a join through this dimension
    multiplies fact rows the way an inner join with the dump does.
    """
    return (listings
            .select(digit_id("id").alias(key), *attrs)
            .where(F.col(key).isNotNull()))


def latest_listing(listings: DataFrame, *attrs: str, key: str = "listing_id") -> DataFrame:
    """One row per valid listing id, taken from its latest ``last_scraped`` row.

    Ties on ``last_scraped`` go to the largest ``listing_url`` and then
    ``scrape_id``, so the choice is repeatable.  ``max_by`` over a struct
    keeps the attributes of one row together; the aggregate is partial on
    the map side, so a listing present in many city dumps never gathers its
    rows in one place.
    """
    latest = F.struct(F.coalesce(F.col("last_scraped"), F.lit("")), F.col("listing_url"), F.col("scrape_id"))
    picked = F.max_by(F.struct(*[F.col(a) for a in attrs]), latest)
    return (listings
            .select(digit_id("id").alias(key), "last_scraped", "listing_url", "scrape_id", *attrs)
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(picked.alias("_row"))
            .select(key, *[F.col("_row")[a].alias(a) for a in attrs]))


def build_lookup(listings: DataFrame, *attrs: str, default: dict | None = None,
                 key: str = "listing_id") -> DataFrame:
    """The stream lookup: the latest row per valid listing id, optionally with
    a default row for id 0 (for example ``{"city": "No city"}``) that any
    real listing 0 replaces."""
    lookup = latest_listing(listings, *attrs, key=key)
    if default is None:
        return lookup
    spark = listings.sparkSession
    row = spark.createDataFrame([tuple([0] + [default.get(a) for a in attrs])], lookup.schema)
    return lookup.unionByName(row.join(lookup.select(key), key, "left_anti"))


def enrich_with_fallback(facts: DataFrame, lookup: DataFrame, fallback: dict,
                         key: str = "listing_id") -> DataFrame:
    """Left join to the lookup; unmatched rows take the ``fallback`` values
    (``{column: value}``) and a ``found`` flag tells them apart."""
    joined = facts.join(lookup.withColumn("_hit", F.lit(True)), key, "left")
    found = F.col("_hit").isNotNull()
    replaced = {c: F.when(found, F.col(c)).otherwise(F.lit(v)) for c, v in fallback.items()}
    return joined.withColumns(replaced).withColumn("found", found).drop("_hit")


def join_listings(facts: DataFrame, dim: DataFrame, key: str = "listing_id",
                  how: str = "inner") -> DataFrame:
    """Equi-join facts to the listings dimension on the listing id."""
    return facts.join(dim, on=key, how=how)


def keep_known_listings(facts: DataFrame, dim: DataFrame, key: str = "listing_id") -> DataFrame:
    """Semi join: facts whose listing id exists in the dimension."""
    return facts.join(dim.select(key), on=key, how="left_semi")


def count_rows(df: DataFrame, **predicates: Column) -> DataFrame:
    """One pass: ``rows`` plus one ``count_if`` column per named predicate."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(p).alias(name) for name, p in predicates.items()])


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per composite key, as ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct non-null values of ``col``, as ``n``."""
    return df.agg(F.count_distinct(col).cast("bigint").alias("n"))


def conditional_count(predicate: Column) -> Column:
    """``sum(case when p then 1 end)``: NULL, not 0, when nothing matches."""
    return F.sum(F.when(predicate, F.lit(1))).cast("bigint")


def flag_count(predicate: Column) -> Column:
    """Count of rows meeting ``predicate``; 0 when none."""
    return F.count_if(predicate).cast("bigint")


def top_k(df: DataFrame, group_cols: Sequence[str], measure: str, label: str,
          k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` largest ``measure`` rows per group, ties broken by
    ``label`` ascending (binary order), numbered 1..k in ``rank_col``."""
    order = [F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last()]
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def group_leader(df: DataFrame, group_cols: Sequence[str], measure: str, label: str) -> DataFrame:
    """The row with the largest ``measure`` per group; ties to the smallest label."""
    return top_k(df, group_cols, measure, label, 1).drop("rank")


def ranks_to_columns(ranked: DataFrame, key: str, label: str, k: int,
                     fill: str = "NA", prefix: str = "w", rank_col: str = "rank") -> DataFrame:
    """Spread ranks 1..k of ``label`` into columns ``w1``..``wk``; gaps get ``fill``."""
    cols = [F.coalesce(F.max(F.when(F.col(rank_col) == i, F.col(label))), F.lit(fill)).alias(f"{prefix}{i}")
            for i in range(1, k + 1)]
    return ranked.groupBy(key).agg(*cols)


def concat_by_key(df: DataFrame, key: str, value: str, order_by: str, sep: str = ",") -> DataFrame:
    """Join each key's non-null values into one text, ordered by ``order_by``
    then by value.  The result row is as large as the group's text, by design."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(value).alias("v"))))
    return (df.where(F.col(value).isNotNull())
              .groupBy(key)
              .agg(F.array_join(F.transform(items, lambda x: x["v"]), sep).alias("text"),
                   F.count(F.lit(1)).alias("reviews")))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, after an optional ordering (planned as a top-n)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def order_by_count(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Full ranking: measure descending (NULL last), then keys ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
