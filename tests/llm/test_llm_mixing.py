"""Targets against filling sources one by one in plain Python, and how often documents are taken."""

import random
from collections import Counter, defaultdict

import pytest

from staylens.llm.mixing import mix_sources, run_source_mixing, source_targets, weights_in_turn


def plain_targets(sizes, weights, share, most):
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        given = {s: left * weights[s] / whole if whole else 0.0 for s in open_}
        above = {s for s in open_ if given[s] > most * sizes[s]}
        if not above:
            return targets | given
        targets |= {s: most * sizes[s] for s in above}
        left, open_ = left - sum(most * sizes[s] for s in above), open_ - above
    return targets


def in_turn(names, weights=(3, 1, 2)):
    order = sorted((n for n in names if n is not None), key=lambda n: n.encode()) + [None] * (None in names)
    return {n: weights[i % len(weights)] for i, n in enumerate(order)}


def test_targets_equal_plain_sharing(spark):
    rng = random.Random(7)
    for names in (["a", "B", "é", "", None, "\U0001f600", "￿"], [None], [f"s{i}" for i in range(40)]):
        sizes = {n: rng.choice([0, 1, 10, 500, 100_000]) for n in names}
        sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        weights = weights_in_turn(sources)
        assert {r.source: r.weight for r in weights.collect()} == in_turn(names)
        want = plain_targets(sizes, in_turn(names), 1.5, 2)
        got = {r.source: r.target for r in source_targets(sources, weights).collect()}
        assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)


def test_sources_come_near_their_targets(spark, tmp_path):
    rng = random.Random(8)
    sources = ["hot"] * 6 + ["a", "b", "c", None]
    rows = [(i, "word " * rng.randrange(40), rng.choice(sources), 1.0) for i in range(20_000)]
    rows += [(30_000, None, "hot", 0.0), (30_001, "one word \x0b two\x1f", "tiny", 0.0), (30_002, "", "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = run_source_mixing(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source_of, size_of = {r[0]: r[2] for r in rows}, {r[0]: len((r[1] or "").split(" ")) - 1 for r in rows}
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got:
        source = source_of[r.doc_id]
        assert r.size == (2 if source == "tiny" else max(size_of[r.doc_id], 0)) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
        sizes[source] += r.size
        targets[source] = r.target
    assert all(r.source_size == sizes[source_of[r.doc_id]] for r in got)
    assert targets == pytest.approx(plain_targets(sizes, in_turn(set(sizes)), 1.5, 2))
    for source in ("hot", "a", "b", "c", None):
        assert taken[source] == pytest.approx(targets[source], rel=0.05)
    assert sorted(got) == sorted(run_source_mixing(spark, str(tmp_path)).collect())

    mixed = Counter(r.doc_id for r in mix_sources(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mix_sources(docs).columns == docs.columns


def test_odd_rows(spark):
    rows = [(None, "a b", None), (None, "c d", None), (1, "same text", "x"), (1, "same text", "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    everything = spark.createDataFrame([(None, 1.0), ("x", 1.0)], "source string, weight double")
    taken = Counter((r.doc_id, r.text) for r in mix_sources(docs, everything, share=3.0, most=2).collect())
    assert taken == {(None, "a b"): 2, (None, "c d"): 2, (1, "same text"): 4, (2, None): 2}
    only_x = mix_sources(docs, everything.filter("source = 'x'"), share=0.5, most=1).collect()
    assert defaultdict(int, Counter(r.source for r in only_x))[None] == 0
    assert mix_sources(docs.limit(0)).count() == 0
