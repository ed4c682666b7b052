"""Search results against scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from staylens.llm import search as lexical
from staylens.llm.search import run_lexical_search, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, most=50):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    result = []
    for item, text in queries:
        own = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in set(terms(text))}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in own.items() if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:most])]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("short, docs_at_once", [(2_000, 1_024), (60, 16), (0, 100)])
def test_equals_scoring_everything(spark, request, monkeypatch, folder, short, docs_at_once):
    monkeypatch.setattr(lexical, "SHORT_POSTINGS", short)
    monkeypatch.setattr(lexical, "RANGE_DOCS", docs_at_once)
    root = request.getfixturevalue(folder)
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
                     for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in run_lexical_search(spark, root).collect()) == plain_search(docs, queries)


def test_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["Red", "blue-green", "ä", "42"], k=rng.randrange(4)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "red\x7fRED " * 30_000), (2 ** 62, "rare"), (-5, "rare"), (-5, "rare")]
    asked = [("a", "red, RED! 42"), ("b", None), ("a", "rare"), (None, "rare red"), ("c", "unknown"), ("d", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    queries = spark.createDataFrame(asked, "item_id string, text string")
    want = sorted(plain_search(rows, [(str(i), t) for i, t in asked], 7))
    assert sorted((str(r.item_id), *r[1:]) for r in search(docs, queries, 7).collect()) == want
    monkeypatch.setattr(lexical, "QUERY_CHARACTERS", 5)
    assert sorted((str(r.item_id), *r[1:]) for r in search(docs, queries, 7).collect()) == want
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0

    unnamed = spark.createDataFrame([(None, "x y"), (3, "x y"), (None, "x"), (4, "z")], "doc_id long, text string")
    found = search(unnamed, spark.createDataFrame([(1, "y")], "item_id long, text string")).collect()
    assert [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 3), (2, None)]
