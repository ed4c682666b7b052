"""SimHash near-duplicate detection with a covering code.

A document's fingerprint keeps, for each of 64 bits, the majority over the
hashes of its word shingles.  Fingerprints within ``max_bits`` of each other
are linked, and documents reachable through links form one group.

Finding the links without comparing all pairs uses anchors.  The 64 bits are cut into
three bands; in each, the codewords of the binary Golay code (23 bits,
covering radius 3) serve as anchors.  Two fingerprints that differ in at most 4
bits differ in at most 2 within some pair of bands, so a fingerprint is copied to
every pair of anchors within the covering radius plus those 2 bits: it meets each
neighbour at the neighbour's own nearest anchor.  2^24 anchors per pair of
bands keep the groups small however many documents there are.

Equal fingerprints are reduced to one row first, so copies never meet in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import edges_of_runs, expand
from staylens.llm.components import connected_components
from staylens.llm.text import encoded, read_documents
from staylens.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GOLAY = 0xC75          # generator polynomial of the (23, 12) code
RADIUS = 3             # its covering radius
BANDS = ((0, 22), (22, 21), (43, 21))  # first bit and width
BAND_PAIRS = ((0, 1), (0, 2), (1, 2))
SMALL_GROUP = 48       # groups up to this size compare all their pairs in one array step


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero if it has no word.

    Shingles repeat as often as they occur; a text shorter than one shingle is
    hashed whole.
    """
    words = encoded(text).lower().split()  # bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[last:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) with the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, print long")


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Syndrome of every 23-bit word, and per syndrome the flips that lead to a codeword.

    Flips are listed by how far they exceed the covering radius; ``upto[k]``
    counts those exceeding it by at most k.
    """
    syndrome = np.zeros(1 << 23, np.uint16)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << (high - 11)
        syndrome[1 << bit:2 << bit] = syndrome[:1 << bit] ^ np.uint16(value)
    weight = np.bitwise_count(np.arange(1 << 23, dtype=np.uint32))
    flips = np.flatnonzero(weight <= RADIUS + 2)
    beyond = np.maximum(weight[flips].astype(int) - RADIUS, 0)
    order = np.lexsort((beyond, syndrome[flips]))
    flips, beyond = flips[order], beyond[order]
    upto = np.array([np.bincount(syndrome[flips[beyond <= k]], minlength=2048) for k in range(3)])
    return syndrome, flips, beyond, np.cumsum(upto[2]) - upto[2], upto


def _bands(prints: np.ndarray) -> list[np.ndarray]:
    return [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in BANDS]


def home_anchors(prints: np.ndarray) -> np.ndarray:
    """The nearest anchor of each fingerprint, for each pair of bands."""
    syndrome, flips, _, start, _ = _code()
    near = [band ^ flips[start[syndrome[band]]] for band in _bands(prints)]
    return np.stack([(p << 46) | (near[i] << 23) | near[j] for p, (i, j) in enumerate(BAND_PAIRS)])


def anchors_within_reach(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that a fingerprint is copied to: (index of the fingerprint, anchor)."""
    syndrome, flips, beyond, start, upto = _code()
    bands, owners, anchors = _bands(prints), [], []
    for p, (i, j) in enumerate(BAND_PAIRS):
        si, sj = syndrome[bands[i]], syndrome[bands[j]]
        own, rank = expand(upto[2][si])
        at = start[si[own]] + rank
        item, rank = expand(upto[2 - beyond[at], sj[own]])
        own = own[item]
        owners.append(own)
        anchors.append((p << 46) | ((bands[i][own] ^ flips[at[item]]) << 23) | (
            bands[j][own] ^ flips[start[sj[own]] + rank]))
    return np.concatenate(owners), np.concatenate(anchors)


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is reachable within a large group, one per fingerprint at most."""
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            found, rest = rest[close], rest[~close]
            yield np.full(len(found), at), found
            frontier.extend(found)


def links_in_groups(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share an anchor; ``anchors`` is sorted."""
    bounds = edges_of_runs(anchors)
    sizes = np.diff(bounds)
    home = home_anchors(prints)[anchors >> 46, np.arange(len(prints))] == anchors
    small = home & np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    item, rank = expand(np.repeat(sizes, sizes)[small])
    left, right = prints[small][item], prints[np.repeat(bounds[:-1], sizes)[small][item] + rank]
    close = (np.bitwise_count(left ^ right) <= max_bits) & (left != right)
    pairs = [(left[close], right[close])]
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        if home[bounds[k]:bounds[k + 1]].any():
            pairs.extend(_forest(prints[bounds[k]:bounds[k + 1]], max_bits))
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints of column ``print`` at most ``max_bits`` apart.

    Within a large group only enough links to connect it are returned.
    ``max_bits`` can be at most 4, the distance the anchors cover.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover at most {MAX_BITS} differing bits")

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for at in range(0, len(values), 2000):
                own, anchors = anchors_within_reach(values[at:at + 2000].view(np.uint64))
                yield pd.DataFrame({"anchor": anchors, "print": values[at:at + 2000][own]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, values = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(end: int) -> pd.DataFrame:
            a, b = links_in_groups(anchors[:end], values[:end].view(np.uint64), max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

        for batch in batches:  # sorted by anchor: only the last group may go on in the next batch
            anchors = np.concatenate((anchors, batch["anchor"].to_numpy()))
            values = np.concatenate((values, batch["print"].to_numpy()))
            end = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if end:
                yield links(end)
                anchors, values = anchors[end:], values[end:]
        if len(anchors):
            yield links(len(anchors))

    copies = prints.select("print").mapInPandas(replicate, "anchor long, print long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    The component is the smallest doc_id reachable through links.  Null, empty
    and blank texts have fingerprint zero and link like any other; repeated
    rows get the same component.  Needs only ``doc_id`` and ``text``.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(link_fingerprints(distinct, max_bits))
    joined = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_doc", F.coalesce("component", "print").alias("component"))
    first = joined.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = joined.join(first, "component").select(F.col("print").alias("same"), "component_id").checkpoint()
    return prints.join(named, prints["print"] == named["same"]).select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows with the smallest ``doc_id`` of each group, unchanged."""
    extra = near_duplicates(docs, shingle_words, max_bits).filter("doc_id <> component_id").select(
        F.col("doc_id").alias("extra_doc"))
    return docs.join(extra, docs["doc_id"] == extra["extra_doc"], "left_anti")


def run_simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, sf_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
