"""Ranked lexical search: the best documents for each of a set of queries.

Documents are searched in shards, where they are read.  For each query, the
shard's short posting lists are summed term by term into accumulators.  From
then on these count as a single posting list with a known highest value, next
to the long lists.  Documents are then visited in order: lists that together
cannot lift a document into the current best are not walked but only looked up
for documents that another list brought up.

Only statistics of the query terms and each task's best documents leave a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import plain_words, read_documents

BEST = 50
LENGTH_SHARE = 50             # percent of a term's damping that follows the document's length
QUERY_CHARACTERS = 2_000_000  # of query text that one pass over the documents serves, about
SHORT_POSTINGS = 2_000        # of a query's shortest lists in a shard, summed up front
RANGE_DOCS = 1_024            # documents visited between two looks at the current best
MERGE_WAYS = 512
LAST_ID = 2 ** 63 - 1
N_DOCS, N_TERMS = -1, -2      # rows of the statistics that count documents and all their terms


def statistics(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents per numbered term, documents with any term, and terms of all documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = plain_words(text)
                found.update(numbers[w] for w in numbers.keys() & set(words))
                found[N_DOCS] += bool(words)
                found[N_TERMS] += len(words)
        yield pd.DataFrame({"term": list(found), "n": list(found.values())}, dtype=np.int64)

    counts = docs.select("text").mapInPandas(run, "term long, n long")
    return {term: n for term, n in counts.groupBy("term").agg(F.sum("n")).collect()}


class Shard:
    """Posting lists of the query terms over some documents: for each term its documents and what it adds to them."""

    def __init__(self, texts: list[bytes | None], numbers: dict[bytes, int], weights: np.ndarray, n_docs: int, n_terms: int):
        terms: list[int] = []
        times: list[int] = []
        sizes, damping = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = plain_words(text)
            counts = Counter(words)
            own = counts.keys() & numbers.keys()
            terms += [numbers[w] for w in own]
            times += [counts[w] for w in own]
            sizes[i] = len(own)
            damping[i] = 100 - LENGTH_SHARE + (LENGTH_SHARE * len(words) * n_docs // n_terms if words else 0)
        self.size = len(texts)
        term, tf = np.array(terms, np.int64), np.array(times, np.int64)
        doc = np.repeat(np.arange(self.size), sizes)
        value = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 20 * damping[doc]))
        order = np.argsort(term, kind="stable")
        order = order[value[order] > 0]
        self.docs, self.values = doc[order], value[order]
        self.edges = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.edges[term], self.edges[term + 1])
        return self.docs[own], self.values[own]


class Best:
    """The highest scores so far, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
            order = np.lexsort((ids, -scores))[:self.most]
            self.ids, self.scores = ids[order], scores[order]


def search_shard(shard: Shard, ids: np.ndarray, terms: list[int], best: Best) -> None:
    """Bring ``best`` up to date with a shard's documents for one query."""
    lists = sorted((p for p in map(shard.postings, terms) if len(p[0])), key=lambda p: len(p[0]))
    short = int(np.searchsorted(np.cumsum([len(docs) for docs, _ in lists]), SHORT_POSTINGS, "right"))
    if short:
        sums = np.zeros(shard.size, np.int64)
        for docs, values in lists[:short]:
            sums[docs] += values
        reached = np.flatnonzero(sums)
        lists[:short] = [(reached, sums[reached])]
    lists.sort(key=lambda p: int(p[1].max()))
    reach = np.cumsum([int(values.max()) for _, values in lists])  # most that a list and all lower ones add together
    ranges = np.arange(0, shard.size + RANGE_DOCS, RANGE_DOCS)
    edges = [np.searchsorted(docs, ranges) for docs, _ in lists]
    for i, first in enumerate(ranges[:-1]):
        needed = int(np.searchsorted(reach, best.least))  # lists below this one cannot bring up a document
        score = np.zeros(RANGE_DOCS, np.int64)
        for (docs, values), edge in zip(lists[needed:], edges[needed:]):
            own = slice(edge[i], edge[i + 1])
            score[docs[own] - first] += values[own]
        found = np.flatnonzero(score)
        for k in range(min(needed, len(lists)) - 1, -1, -1):
            found = found[score[found] + reach[k] >= best.least]
            if not len(found):
                break
            docs, values = lists[k]
            at = np.minimum(np.searchsorted(docs, found + first), len(docs) - 1)
            score[found] += np.where(docs[at] == found + first, values[at], 0)
        best.add(ids[found + first], score[found])


def _search(docs: DataFrame, queries: list[Row], most: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for each query, by its place in ``queries``."""
    wanted = [set(plain_words((q["text"] or "").encode())) for q in queries]
    numbers = {w: i for i, w in enumerate(sorted(set().union(*wanted)))}
    terms = [sorted(numbers[w] for w in own) for own in wanted]
    found = statistics(docs, numbers)
    n_docs, n_terms = found.get(N_DOCS, 0), found.get(N_TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(most) for _ in terms]
        for batch in batches:
            shard, ids = Shard(batch["text"].tolist(), numbers, weights, n_docs, n_terms), batch["doc_id"].to_numpy()
            for own, top in zip(terms, best):
                search_shard(shard, ids, own, top)
        for i, top in enumerate(best):
            if len(top.ids):
                yield pd.DataFrame({"query": i, "doc_id": top.ids, "score": top.scores})

    return docs.mapInPandas(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for each row of ``queries``.

    ``docs`` has a ``doc_id`` and ``text``, ``queries`` an ``item_id`` and ``text``.  Only scores
    above 0 count; equal scores follow the id, a null id last.  Null texts have
    no terms: such a query has no result, such a document is never found.
    Repeated rows count as documents and queries of their own.

    Large query sets are served in several passes over the documents, each for
    about :data:`QUERY_CHARACTERS` of query text.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = queries.select("item_id", "text")
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS + 1

    def one_pass(i: int) -> DataFrame:
        items = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        names = docs.sparkSession.createDataFrame(
            [(n, item["item_id"]) for n, item in enumerate(items)],
            T.StructType([T.StructField("query", T.LongType()), asked.schema["item_id"]]))
        task = (F.spark_partition_id() % MERGE_WAYS).alias("task")
        found = _search(texts, items, most).select("*", task)
        for group in (["query", "task"], ["query"]):  # merged in two steps, so many tasks don't meet in one
            order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        return found.join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")

    return reduce(DataFrame.union, map(one_pass, range(passes)))


def run_lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for every item of the benchmark."""
    return search(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
