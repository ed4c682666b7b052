"""Removal of lines that many documents repeat.

Boilerplate lines are counted once, over hashes of the distinct lines of each
document.  Those in at least ``MIN_DOCUMENTS`` documents go into a hash index:
a minimal perfect hash gives each of them a slot in compact arrays holding its
fingerprint, its count and the last document that has it.  The index is cut
into shards of bounded size in the shared folder, and documents probe these
arrays while they are read.  No text is shuffled and no lines are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.hash_index import HashIndex, write_index
from staylens.llm.text import BLANKS, encoded, read_documents

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
NO_ID = -2 ** 63  # stands for a null id, before all others


def line_keys(lines: list[bytes]) -> list[int]:
    """Hash of each line's key; 0 for lines too short to count.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = []
    for line in lines:
        key = line.strip(BLANKS)
        long = len(key) >= MIN_CHARACTERS and len(key.decode()) >= MIN_CHARACTERS
        keys.append(xxhash.xxh3_64_intdigest(key.lower()) or 1 if long else 0)
    return keys


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(key, n_docs, last_doc) of every line found in at least ``min_documents`` documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [list({*line_keys(encoded(t).split(b"\n"))} - {0}) for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in keys])
            yield pd.DataFrame({"key": np.array([k for own in keys for k in own], np.uint64).view(np.int64), "doc_id": ids})

    found = docs.select("doc_id", "text").filter("text is not null").mapInPandas(run, "key long, doc_id long")
    return found.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")).filter(
        F.col("n_docs") >= min_documents)


def _without_repeats(index: HashIndex, ids: np.ndarray, texts: list[str | None]) -> Iterator[tuple[int, int, str | None]]:
    """(lines, dropped lines, remaining text) of each document."""
    lines = [encoded(t).split(b"\n") for t in texts]
    sizes = np.array([len(own) for own in lines], np.int64)
    keys = np.array([k for own in lines for k in line_keys(own)], np.uint64)
    last = index.lookup(keys, "last_doc", missing=-1)
    known = index.lookup(keys, "n_docs", missing=0) > 0
    dropped = known & (keys != 0) & (last != np.repeat(ids, sizes))
    for text, own, gone in zip(texts, lines, np.split(dropped, np.cumsum(sizes)[:-1])):
        n = int(gone.sum())
        yield len(own), n, b"\n".join([x for x, g in zip(own, gone) if not g]).decode() if n else text


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines cut from ``text``.

    A repeated line stays only in the largest ``doc_id`` that has it, there as
    often as it occurs.  Rows that share an id count as one document, as do all
    rows without an id, which comes before every other.  Null and empty texts stay as they are.
    """
    return _probe(docs, min_documents, measured=False)


def _probe(docs: DataFrame, min_documents: int, measured: bool) -> DataFrame:
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    index = write_index(repeated_lines(docs, min_documents), "key", ["n_docs", "last_doc"])
    schema = docs.schema
    if measured:
        schema = docs.sparkSession.createDataFrame([], "doc_id long, n_lines long, n_dropped long, text string").schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            done = list(_without_repeats(index, ids, batch["text"].tolist())) if len(ids) else []
            texts = pd.Series([text for _, _, text in done], dtype=object)
            if measured:
                yield pd.DataFrame({"doc_id": ids, "n_lines": [n for n, _, _ in done],
                                    "n_dropped": [n for _, n, _ in done], "text": texts})
            else:
                yield batch.assign(text=texts.to_numpy())

    return docs.mapInPandas(run, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many were dropped, and a digest of the remaining text."""
    probed = _probe(read_documents(spark, sf_dir).select("doc_id", "text"), MIN_DOCUMENTS, measured=True)
    return probed.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
