"""Removal of long word sequences that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that
also occurs in a document with a smaller ``doc_id`` is removed.

1. Each document is cut into passages: neighbouring windows that share their
   smallest word group (the anchor).  Equal windows have equal anchors, so whatever two
   documents share meets again under one anchor.
2. Anchors held by a single document are dropped.  Equal passages are reduced to
   one row with their smallest document, so copies cost one hash each.
3. The distinct passages are sharded by anchor.  Each shard builds a compressed
   full-text index and streams its passages through it: backward search gives,
   for every window, the smallest document that holds it.
4. Documents drop the covered words.

An anchor inside a very common passage has as many distinct passages as there
are surroundings, too many for one index.  Passages of such crowded anchors are cut
finer: windows stay together only if they also share most of the words around the
anchor, and if that is still too common, only if they are equal.  The finer
passages then go through steps 2 and 3 like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import edges_of_runs, expand
from staylens.llm.fm_index import PassageIndex
from staylens.llm.storage import stored
from staylens.llm.text import read_documents, words_in
from staylens.llm.word_hashes import RangeHasher, hashed_words, mixed, slices

WINDOW = 50
ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000   # words per index; bounds a task's memory
CROWDED = 1000            # distinct passages of one anchor that go into one index
FINER_CUTS = (8, 1)       # most windows that stay together when passages of crowded anchors are cut again


def passages_of(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Passages of several texts: index of the text, first word, number of windows, anchor and hash."""
    words, sizes = hashed_words(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    n = len(words) - WINDOW + 1
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:]) if n > 0 else np.zeros(0, np.int64)
    if not len(whole):
        none = np.zeros(0, np.int64)
        return {"text": none, "start": none, "windows": none, "anchor": none, "passage": none}
    ranges = RangeHasher(words)
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    groups = ranges(at, at + ANCHOR_WORDS)
    reach = WINDOW - ANCHOR_WORDS + 1
    nearest = np.arange(len(groups))  # position of the smallest group among the next `width`
    width = 1
    while width < reach:  # doubling; ties go to the left, whatever surrounds the window
        step = min(width, reach - width)
        left, right = nearest[:-step], nearest[step:]
        nearest = np.where(groups[right] < groups[left], right, left)
        width += step
    anchor = nearest[whole]
    runs = edges_of_runs(anchor * 2 + np.append(0, np.cumsum(np.diff(whole) > 1) % 2))
    first, count = whole[runs[:-1]], np.diff(runs)
    return {"text": text[first], "start": first - (np.cumsum(sizes) - sizes)[text[first]], "windows": count,
            "anchor": groups[anchor[runs[:-1]]].view(np.int64),
            "passage": ranges(first, first + count + WINDOW - 1).view(np.int64)}


PASSAGES = "doc_id long, version long, start int, windows int, anchor long, passage long"


def with_versions(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text): the version tells texts apart that share an id, and is 0 for all others."""
    shared = stored(docs.filter("doc_id is not null").groupBy(F.col("doc_id").alias("shared_id")).count().filter(
        "count > 1").select("shared_id"))
    version = F.when(F.col("shared_id").isNull(), F.lit(0)).otherwise(F.xxhash64("text"))
    return docs.select("doc_id", "text").join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(
        "doc_id", version.alias("version"), "text")


def cut_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, start, windows, anchor, passage) for all documents of at least one window."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices([len(t) for t in texts]):
                found = passages_of(texts[part])
                own = batch[["doc_id", "version"]].iloc[part].iloc[found.pop("text")]
                yield own.reset_index(drop=True).assign(**found)

    return docs.filter("text is not null").mapInPandas(run, PASSAGES)


def finer_passages(words: np.ndarray, start: np.ndarray, windows: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Passages cut into shorter ones of at most ``most`` windows: (index of the passage, first word, windows, key, hash).

    ``start`` counts in ``words``, the word hashes of all texts.  The cuts lie at
    fixed distances from the anchor, so equal windows still meet: the key is a
    hash of the words that all windows between two such cuts have.
    """
    ranges = RangeHasher(words)
    groups = start[:, None] + np.arange(WINDOW - ANCHOR_WORDS + 1)
    anchor = start + ranges(groups, groups + ANCHOR_WORDS).argmin(axis=1)
    row, at = expand(windows)
    first = start[row] + at
    zone = (anchor[row] - first) // most
    runs = edges_of_runs(row * WINDOW + zone)
    row, first, zone, count = row[runs[:-1]], first[runs[:-1]], zone[runs[:-1]], np.diff(runs)
    core = anchor[row] - zone * most
    return row, first, count, ranges(core, core + WINDOW - most + 1), ranges(first, first + count + WINDOW - 1)


def cut_finer(docs: DataFrame, passages: DataFrame, most: int) -> DataFrame:
    """The given passages in pieces of at most ``most`` windows, with the same columns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().tolist()):
                rows = batch.iloc[part]
                words, sizes = hashed_words(rows["text"].tolist())
                text = np.repeat(np.arange(len(rows)), rows["start"].str.len().to_numpy(np.int64))
                begin = (np.cumsum(sizes) - sizes)[text]
                start, windows, anchor = (np.concatenate(rows[c].to_numpy()) for c in ("start", "windows", "anchor"))
                row, first, count, key, passage = finer_passages(words, begin + start, windows.astype(np.int64), most)
                yield rows[["doc_id", "version"]].iloc[text[row]].reset_index(drop=True).assign(
                    start=first - begin[row], windows=count, anchor=mixed(key + anchor[row].view(np.uint64)).view(np.int64),
                    passage=passage.view(np.int64))

    lists = stored(_lists_of(passages, "start", "windows", "anchor"))
    owners = stored(lists.select("owner", "owner_version"))  # small as a rule, and then only their texts are shuffled
    same = (docs["doc_id"] == owners["owner"]) & (docs["version"] == owners["owner_version"])
    return _with_text(docs.join(owners, same, "left_semi"), lists).mapInPandas(run, PASSAGES)


def _lists_of(passages: DataFrame, *columns: str) -> DataFrame:
    """One row per document: the given columns of all its passages."""
    return passages.groupBy(F.col("doc_id").alias("owner"), F.col("version").alias("owner_version")).agg(
        F.collect_list(F.struct(*columns)).alias("parts"))


def _with_text(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """The documents of ``lists``, with an array for each of the passages' columns."""
    same = (docs["doc_id"] == lists["owner"]) & (docs["version"] == lists["owner_version"])
    return docs.join(lists, same).select("doc_id", "version", "text", *[
        f"parts.{c}" for c in lists.schema["parts"].dataType.elementType.names])


def _texts_of(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """(anchor, passage, doc_id, words) of the given passages."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, parts = [], batch["anchor"].str.len().to_numpy(np.int64)
            for text, starts, windows in zip(batch["text"], batch["start"], batch["windows"]):
                own = words_in(text)
                words += [b" ".join(own[s:e]) for s, e in zip(starts.tolist(), (starts + windows + WINDOW - 1).tolist())]
            columns = {c: np.concatenate(batch[c].to_numpy()) for c in ("anchor", "passage")} if len(batch) else {}
            yield pd.DataFrame({**columns, "doc_id": np.repeat(batch["doc_id"].to_numpy(), parts),
                                "words": [w.decode() for w in words]})

    return _with_text(docs, _lists_of(passages, "anchor", "passage", "start", "windows")).mapInPandas(
        run, "anchor long, passage long, doc_id long, words string")


def _search_shards(passages: DataFrame) -> DataFrame:
    """Smallest document of every window, from one index per shard of anchors."""
    same = ["anchor", "passage"]  # a repeated row brings its passages again

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(same)
        words, sizes = hashed_words(shard["words"].tolist())
        index = PassageIndex(words, sizes, shard["doc_id"].to_numpy(), WINDOW)
        passage, offset, owner = index.first_owners()
        order = np.lexsort((offset, passage))
        passage, owner = passage[order], owner[order]  # one row for neighbouring windows of the same document
        runs = np.flatnonzero(np.append(True, (passage[1:] != passage[:-1]) | (owner[1:] != owner[:-1])))
        return shard[same].iloc[passage[runs]].reset_index(drop=True).assign(
            offset=offset[order][runs], windows=np.diff(np.append(runs, len(order))), first_doc=owner[runs])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:  # sorted by anchor; a shard ends between two anchors
            batch = batch.drop_duplicates(same)
            anchors = batch["anchor"].to_numpy()
            bounds = edges_of_runs(anchors)
            lengths = batch["words"].str.count(" ").to_numpy() + 1
            for begin, end in zip(bounds[:-1], bounds[1:]):
                if size >= SHARD_WORDS and waiting[-1]["anchor"].iat[-1] != anchors[begin]:
                    yield search(pd.concat(waiting))
                    waiting, size = [], 0
                waiting.append(batch.iloc[begin:end])
                size += int(lengths[begin:end].sum())
        if waiting:
            yield search(pd.concat(waiting))

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        run, "anchor long, passage long, offset int, windows int, first_doc long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, covered): runs of each document's windows that an earlier document has.

    A run has its ``first`` word and its number of ``windows``.
    Documents without any are absent.
    """
    passages, cuts, every, distinct_ones = stored(cut_passages(docs)), iter(FINER_CUTS), [], []
    while True:
        # Join sides are stored, so that Spark can split the partition of a very common anchor.
        shared = stored(passages.groupBy(F.col("anchor").alias("shared")).agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("shared"))
        passages = stored(passages.join(shared, passages["anchor"] == shared["shared"], "left_semi"))
        distinct = stored(passages.groupBy("anchor", "passage").agg(
            F.min(F.struct("doc_id", "version", "start", "windows")).alias("o")).select("anchor", "passage", "o.*"))
        crowded = stored(distinct.groupBy(F.col("anchor").alias("crowded")).count().filter(F.col("count") > CROWDED))
        if crowded.isEmpty():
            break
        every.append(passages.join(crowded, passages["anchor"] == crowded["crowded"], "left_anti"))
        distinct_ones.append(distinct.join(crowded, distinct["anchor"] == crowded["crowded"], "left_anti"))
        again = passages.join(crowded, passages["anchor"] == crowded["crowded"], "left_semi")
        passages = stored(cut_finer(docs, again, next(cuts)))  # the last cut leaves one passage per anchor
    passages, distinct = reduce(DataFrame.union, every, passages), reduce(DataFrame.union, distinct_ones, distinct)
    runs = _search_shards(_texts_of(docs, distinct)).groupBy(
        F.col("anchor").alias("same_anchor"), F.col("passage").alias("same"), "first_doc").agg(
        F.collect_list(F.struct("offset", "windows")).alias("runs"))
    hits = passages.join(runs, (passages["anchor"] == runs["same_anchor"]) & (passages["passage"] == runs["same"])
                         & (runs["first_doc"] < passages["doc_id"]))
    return hits.select("doc_id", "version", "start", F.explode("runs").alias("run")).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct((F.col("start") + F.col("run.offset")).alias("first"), "run.windows")).alias("covered"))


def uncovered(words: list[bytes], first: np.ndarray, windows: np.ndarray) -> list[bytes]:
    """The words outside all runs of windows."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + windows + WINDOW - 1, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row.

    ``kept`` holds the remaining words joined by one space; a null, empty or
    blank text has none.  Rows without a ``doc_id`` lose nothing and take nothing from others.
    Rows that share one lose only what a smaller id has, so repeated rows stay alike.
    Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, first, windows in zip(batch["text"], batch["first"], batch["windows"]):
                words = words_in(text)
                kept = words if first is None else uncovered(words, first, windows)
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield batch[["known", "id"]].join(pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]))

    docs = with_versions(docs)
    known = docs.filter("doc_id is not null")  # one plan for both joins: the text is shuffled once
    repeated = repeated_windows(known).withColumnsRenamed({"doc_id": "repeated", "version": "repeated_version"})
    same = (known["doc_id"] == repeated["repeated"]) & (known["version"] == repeated["repeated_version"])
    joined = known.join(repeated, same, "left").select(F.lit(True).alias("known"), F.col("doc_id").alias("id"), "text", "covered")
    others = docs.filter("doc_id is null").select(
        F.lit(False).alias("known"), F.lit(0).alias("id"), "text", F.lit(None).cast(joined.schema["covered"].dataType).alias("covered"))
    cleaned = joined.union(others).select("known", "id", "text", "covered.first", "covered.windows").mapInPandas(
        run, "known boolean, id long, n_words long, n_removed long, kept string")
    return cleaned.select(F.when(F.col("known"), F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept")


def run_substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
