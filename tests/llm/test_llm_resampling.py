"""Ranks against sorting in plain Python, and scores against their formula."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from staylens.llm import radix
from staylens.llm.radix import ranked
from staylens.llm.resampling import resample, resampled, run_importance_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_ranks(docs, target, longest=1):
    found = [(d, *features(t, longest)) for d, t in docs]
    corpus, wanted = Counter(b for _, _, f in found for b in f), Counter(b for t in target for b in features(t, longest)[1])
    size, goal = corpus.total(), wanted.total()
    rows, open_ = [], []
    for doc_id, n_words, own in found:
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (goal + 10_000)))) for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(own), weight, score))
        if n_words >= 20:
            open_.append((-score, doc_id))
    place = {d: i + 1 for i, (_, d) in enumerate(sorted(open_)[:len(open_) * 10 // 100])}
    return sorted((*r, place.get(r[0])) for r in rows)


@pytest.mark.parametrize("keys", [
    [(0, 0)], [], [(5, -(2 ** 63)), (5, 2 ** 63 - 1), (-1, 3), (-1, -3)],
    [(random.Random(i).randrange(-50, 50), random.Random(-i).randrange(10 ** 12)) for i in range(3000)] + [(7, 7)] * 2000])
def test_radix_sort(spark, monkeypatch, keys):
    monkeypatch.setattr(radix, "BLOCK_ROWS", 64)
    table = spark.createDataFrame([(*k, "extra") for k in keys], "a long, b long, digit string")
    rows = sorted(ranked(table.repartition(5), ["a", "b"]).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(keys)))
    assert [(r.a, r.b) for r in rows] == sorted(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranks_equal_plain_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    got = run_importance_resampling(spark, root).collect()
    assert sorted(tuple(r) for r in got) == plain_ranks(docs, target)


def test_longer_features_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["Aa", "b-b", "ä", "7", "ß", "\x7f"], k=rng.randrange(15, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "long words " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    target = spark.createDataFrame([("b b ä",), (None,)], "text string")
    got = [tuple(r) for r in resampled(docs, target, longest=2).collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_ranks(rows, ["b b ä"], 2)))
    kept = resample(docs, target, longest=2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in got if r[4]}

    shared = [(None, "a b c " * 10), (None, "a b c " * 10), (1, "a b c " * 10), (1, "d e f " * 10), (1, None)]
    everything = resampled(spark.createDataFrame(shared, "doc_id long, text string"), target, percent=100).collect()
    assert sorted(r.rank for r in everything if r.rank) == [1, 2, 3, 4] and len(everything) == 5
    assert resampled(docs.limit(0), target).count() == 0 and resample(docs, target.limit(0)).count() == len(kept.collect())
