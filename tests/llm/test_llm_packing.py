"""Optimal buckets against trying every choice of boundaries, and the shape of batches."""

import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import packing
from staylens.llm.packing import optimal_buckets, pack, pack_documents
from staylens.llm.text import words_of


def padding(lengths, counts, ends):
    return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))


def test_buckets_have_the_least_padding():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 9)))
        counts = [rng.choice([1, 1, 5, 100]) for _ in lengths]
        k = rng.randrange(1, 6)
        found = optimal_buckets(np.array(lengths), np.array(counts), k)
        choices = itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1)
        assert found.padding == min(padding(lengths, counts, [*c, lengths[-1]]) for c in choices)
        assert len(found.boundaries) <= k and padding(lengths, counts, found.boundaries) == found.padding


def test_batches_keep_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_BLOCK", 50)
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 5, 5, 40, 200])) for i in range(1000)] + [
        (2000, None), (2001, ""), (2002, "long " * 70_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, bucket int")
    packed = pack(docs, F.size(words_of(docs["text"])), n_buckets=4, token_budget=1000).collect()
    assert sorted(r.doc_id for r in packed) == sorted(d for d, _ in rows)
    assert all(r.n_tokens == len((t or "").split()) for r, (_, t) in zip(sorted(packed), sorted(rows, key=lambda r: r[0])))
    full = Counter((r.bucket, r.batch) for r in packed if r.bucket)
    for (bucket, batch), n in full.items():
        most, last = max(1, 1000 // bucket), max(b for k, b in full if k == bucket)
        assert n <= most and (batch == last or n == most), bucket
    assert len({(r.bucket, r.batch, r.slot) for r in packed if r.bucket}) == 1001
    assert pack_documents(docs.limit(0)).count() == 0
