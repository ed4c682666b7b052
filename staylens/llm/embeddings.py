"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half and each half has its own codebook, so few centroids
span a fine grid of cells.  Every vector is stored in its nearest cell.  As a query it
visits cells in order of distance until the target recall is reached; how far
that is was measured on simulated neighbours at the similarity limit.  Whatever
shares a visited cell is compared exactly, in double precision.

A pair needs to meet only once, so of all cells within reach a vector visits those
numbered below its own.  Vectors travel in blocks of bounded size, and the
blocks of a cell meet in an ordinary join: a crowded cell is many rows that
Spark can spread, never one group in one task.

Equal vectors are reduced to one row with a count first.  Only vectors with the same label
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import expand
from staylens.llm.components import connected_components
from staylens.llm.storage import stored
from staylens.session import checkpoint_root

SIMILARITY = 0.93
TARGET_RECALL = 0.99
CENTROIDS = 10            # per half; the grid has the square of this many cells
SAMPLE = 5_000            # vectors that the codebooks and the traversal are fitted on
BLOCK = 1_000             # most vectors of a cell in one row of the join


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how much farther than the nearest cell a query goes."""

    books: list[np.ndarray]
    reach: float

    @staticmethod
    def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (half ** 2).sum(1)[:, None] - 2 * half @ book.T + (book ** 2).sum(1)

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [self._distances(h, b) for h, b in zip(np.split(vectors, [self.books[0].shape[1]], axis=1), self.books)]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest cell of each vector."""
        first, second = self._halves(vectors)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, cell) for every cell within reach.

        Both halves' centroids are sorted by distance.  Walking down the first
        list, the second list is followed for as long as the sum stays in reach, which
        yields the nearest cells without looking at the others.
        """
        first, second = self._halves(vectors)
        order = [np.argsort(d, axis=1) for d in (first, second)]
        first, second = (np.take_along_axis(d, o, 1) for d, o in zip((first, second), order))
        left = self.reach + first[:, :1] - first  # what is left for the second half
        counts = (second[:, None, :] - second[:, :1, None] <= left[:, :, None]).sum(2)
        item, rank = expand(counts.ravel())
        query, step = np.divmod(item, counts.shape[1])
        return query, order[0][query, step] * len(self.books[1]) + order[1][query, rank]


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    book = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        own = MultiIndex._distances(points, book).argmin(1)
        sums = np.zeros_like(book)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def fit_index(sample: np.ndarray, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for unit vectors, and the reach that finds ``recall`` of neighbours just at ``similarity``."""
    rng = np.random.default_rng(0)
    middle = sample.shape[1] // 2
    index = MultiIndex([_codebook(part, CENTROIDS, rng) for part in (sample[:, :middle], sample[:, middle:])], 0.0)
    queries = np.repeat(sample, 1 + 20_000 // len(sample), axis=0)
    noise = rng.standard_normal(queries.shape)
    noise -= (noise * queries).sum(1)[:, None] * queries
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    cells = index.homes(similarity * queries + (1 - similarity ** 2) ** 0.5 * noise)
    first, second = index._halves(queries)
    row = np.arange(len(queries))
    extra = first[row, cells // len(index.books[1])] - first.min(1) + second[row, cells % len(index.books[1])] - second.min(1)
    index.reach = float(np.quantile(extra, recall)) + 1e-9
    return index


def unit(stacked: np.ndarray) -> np.ndarray:
    """The rows at length one, in double precision."""
    stacked = stacked.astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # keeps squares of tiny or huge numbers in range
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item it is linked to, directly or not."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links_between(first: tuple, second: tuple | None, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks, or within the first: (id, vectors linked, an id of the same group).

    A block is (ids, copies, unit vectors).  However many pairs are close, each vector gives one row at most.
    """
    ids, copies, vectors = first
    if second is None:
        left, right = np.nonzero(np.triu(vectors @ vectors.T >= similarity, 1))
    else:
        left, right = np.nonzero(vectors @ second[2].T >= similarity)
        right += len(ids)
        ids, copies = np.concatenate((ids, second[0])), np.concatenate((copies, second[1]))
    links = (np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))).astype(np.int64)
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], ids[smallest_reachable(len(ids), left, right)[linked]] if len(linked) else linked


def _place(reps: DataFrame, index: MultiIndex) -> DataFrame:
    """``reps`` with the nearest cell of each vector and the lower-numbered cells it visits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK]
                points = unit(np.stack(rows["embedding"].to_numpy()))
                homes = index.homes(points)
                query, cell = index.visits(points)
                below = cell < homes[query]
                ends = np.cumsum(np.bincount(query[below], minlength=len(rows)))
                yield rows.assign(home=homes, visits=np.split(cell[below], ends[:-1]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reps.schema)
    return reps.mapInPandas(run, f"{fields}, home int, visits array<int>")


def _blocks(placed: DataFrame, visiting: bool) -> DataFrame:
    """Vectors packed by cell: each in its own cell, or in every cell it visits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch
            if visiting:
                rows = batch.assign(home=batch["visits"]).explode("home").dropna(subset="home")
            packed = []
            for (label, cell), own in rows.groupby(["label", "home"]):
                for at in range(0, len(own), BLOCK):
                    part = own.iloc[at:at + BLOCK]
                    packed.append((label, cell, part["rep"].iat[0], part["rep"].to_numpy(np.int64).tobytes(),
                                   part["copies"].to_numpy(np.int64).tobytes(),
                                   np.stack(part["embedding"].to_numpy()).astype(np.float64).tobytes()))
            yield pd.DataFrame(packed, columns=["label", "cell", "block", "ids", "copies", "vectors"])

    label = placed.schema["label"].dataType.simpleString()
    return placed.mapInPandas(run, f"label {label}, cell int, block long, ids binary, copies binary, vectors binary")


def _links(placed: DataFrame, similarity: float) -> DataFrame:
    """(rep, links, other): vectors linked in some pair of blocks, and enough links to connect them."""
    near = placed.repartitionByRange("label", "home", "rep").sortWithinPartitions("label", "home", "rep")
    homes = stored(_blocks(near, visiting=False))  # both sides of the join must see the same blocks
    others = homes.unionByName(_blocks(near, visiting=True).withColumn("block", F.lit(None).cast("long")))
    one, two = homes.alias("one"), others.alias("two")
    meet = (F.col("one.label") == F.col("two.label")) & (F.col("one.cell") == F.col("two.cell")) & (
        F.col("two.block").isNull() | (F.col("one.block") <= F.col("two.block")))
    pairs = one.join(two, meet).select(
        F.col("one.block").eqNullSafe(F.col("two.block")).alias("same"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("one", "two") for c in ("ids", "copies", "vectors")])

    def block(ids: bytes, copies: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names = np.frombuffer(ids, np.int64)
        return names, np.frombuffer(copies, np.int64), unit(np.frombuffer(vectors, np.float64).reshape(len(names), -1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [links_between(block(*row[1:4]), None if row[0] else block(*row[4:]), similarity)
                     for row in batch.itertuples(index=False, name=None)]
            if found:
                yield pd.DataFrame(dict(zip(("rep", "links", "other"), map(np.concatenate, zip(*found)))))

    return pairs.mapInPandas(run, "rep long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (all of one length) and ``label``.  Vectors that
    are null, zero or have a null or non-finite component, and vectors without
    a label, link with nothing and are their own component.  A repeated row counts as one more vector.
    """
    checkpoint_root(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    # Two 64-bit hashes stand for the content, so equal vectors are found again without moving them.
    keys = {"key1": F.xxhash64("embedding"), "key2": F.xxhash64(F.lit(1), "embedding")}
    rows = vectors.select("vec_id", "label", "embedding", *[F.when(usable, v).alias(k) for k, v in keys.items()])
    good = rows.filter("key1 is not null")
    sample = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    index = fit_index(unit(np.unique(np.stack(sample.to_numpy()), axis=0)), similarity)
    reps = good.groupBy("label", "key1", "key2").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    placed = stored(_place(reps, index))
    found = _links(placed, similarity).checkpoint()
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = placed.select("label", "key1", "key2", "rep", "copies").join(links, "rep", "left").join(
        groups, F.col("rep") == groups["node"], "left").select(
        "label", "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "rep").alias("component"))
    return rows.drop("embedding").join(named, ["label", "key1", "key2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))


def run_embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every vector; the first of each group is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
