"""Dropped lines against a plain count of line keys."""

import hashlib
import os
import random

import numpy as np

from staylens.llm import hash_index
from staylens.llm.hash_index import PerfectHash, write_index
from staylens.llm.lines import drop_repeated_lines, run_line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs):
    """doc_id -> (lines, dropped, text)."""
    held, split = {}, {d: (t or "").split("\n") for d, t in docs}
    key = {line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER) for own in split.values() for line in own}
    for d, own in split.items():
        for k in {key[line] for line in own}:
            held.setdefault(k, set()).add(d)
    drop = {k: max(v) for k, v in held.items() if len(k) >= 40 and len(v) >= 5}
    out = {}
    for d, own in split.items():
        kept = [line for line in own if drop.get(key[line], d) == d]
        out[d] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def test_made_up_documents(spark):
    rng = random.Random(2)
    lines = ["x" * 40, "X" * 40 + " ", "é" * 39, "é" * 40, "short", "", "\t" + "long line " * 9, "ß" * 45 + "\r"]
    docs = [(i, "\n".join(rng.choice([*lines, f"line {rng.random()} " * 4]) for _ in range(rng.randrange(1, 9))))
            for i in range(60)] + [(100, None), (101, ""), (102, "\n".join(["x" * 40] * 3000))]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_dropped int")
    want = {d: None if t is None else brute(docs)[d][2] for d, t in docs}
    got = drop_repeated_lines(table)
    assert got.columns == table.columns and {r.doc_id: r.text for r in got.collect()} == want
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()]
        want = {d: (n, g, hashlib.sha256(t.encode()).hexdigest()) for d, (n, g, t) in brute(docs).items()}
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in run_line_dedup(spark, root).collect()} == want


def test_perfect_hash_fills_every_slot_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_index_of_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hash_index, "SHARD_KEYS", 700)
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    index = write_index(spark.createDataFrame([(int(k), i) for i, k in enumerate(keys)], "k long, v long"), "k", ["v"])
    assert index.n_shards == 8
    assert index.lookup(keys.view(np.uint64), "v", -1).tolist() == list(range(5000))
    assert (index.lookup((keys + 1).view(np.uint64), "v", -1) == -1).all()


def test_repeated_rows_and_missing_ids(spark):
    # Made-up lines for the test.
    often, lost, rare = "x" * 40, "y" * 40, "z" * 40
    rows = [(i, often) for i in range(5)] + [(None, often)] + [(7, rare)] * 4 + [(8, rare)] + [(None, lost)] * 6
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        *[(i, "") for i in range(4)], (4, often), (None, ""), *[(7, rare)] * 4, (8, rare), *[(None, lost)] * 6]))
