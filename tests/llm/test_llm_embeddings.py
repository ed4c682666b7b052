"""Links and groups of vectors against all-pairs brute force."""

import os

import numpy as np

from staylens.llm.embeddings import near_duplicate_vectors, run_embedding_near_duplicates


def brute(rows):
    """vec_id -> (links, component) for (vec_id, embedding, label) rows."""
    good = [(i, np.array(e, float), lab) for i, e, lab in rows
            if e is not None and lab is not None and None not in e and np.isfinite(e).all() and np.any(e)]
    out = {i: (0, i) for i, *_ in rows}
    for label in {lab for *_, lab in good}:
        ids = np.array([i for i, _, lab in good if lab == label])
        unit = np.array([e / np.linalg.norm(e) for _, e, lab in good if lab == label])
        close = unit @ unit.T >= 0.93
        group = ids.copy()
        for _ in range(len(ids)):
            new = np.where(close, group, group.max() + 1).min(1)
            if (new == group).all():
                break
            group = new
        out |= {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, close.sum(1), group)}
    return out


def test_made_up_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 16))
    rows = []
    for k, point in enumerate(base):
        for _ in range(rng.choice([1, 1, 2, 6])):
            near = point + rng.standard_normal(16) * 0.3 * rng.random()
            rows.append((len(rows), [float(np.float32(x)) for x in near], k % 3))
    rows += [(5000 + i, rows[7][1], rows[7][2]) for i in range(400)]
    rows += [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, copies string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    want = brute(rows)
    assert got.keys() == want.keys() and sum(got[i] != want[i] for i in want) <= 2
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.union(table)).count() == 2 * len(rows)


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        rows = [tuple(r) for r in spark.read.parquet(os.path.join(root, "embeddings.parquet")).select(
            "vec_id", "embedding", "label").collect()]
        got = {r.vec_id: (r.n_links, r.component_id) for r in run_embedding_near_duplicates(spark, root).collect()}
        assert got == brute(rows)
