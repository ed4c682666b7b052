"""Fingerprints and groups against all-pairs brute force."""

import os
import random

import numpy as np
import xxhash

from staylens.llm.components import connected_components
from staylens.llm.simhash import keep_one_of_each_group, link_fingerprints, run_simhash_near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().decode()
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    """Smallest reachable index for each value."""
    values = np.array(values, np.uint64)
    label = np.arange(len(values))
    while True:
        new = np.array([label[np.bitwise_count(values ^ v) <= max_bits].min() for v in values])
        if (new == label).all():
            return label.tolist()
        label = new


def test_links_reach_everything_within_the_distance(spark):
    rng = random.Random(1)
    values = [0, 2**64 - 1]
    for _ in range(150):
        at = rng.getrandbits(64)
        values.append(at)
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 4, 5, 6])):
                at ^= 1 << bit
            values.append(at)
    hub = rng.getrandbits(64)
    values = sorted({*values, *(hub ^ 1 << i ^ 1 << j for i in range(64) for j in range(i))})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long"))
    rank = {v: i for i, v in enumerate(signed)}
    numbered = spark.createDataFrame([(rank[r.a], rank[r.b]) for r in links.collect()], "a long, b long")
    got = {r.node: r.component for r in connected_components(numbered).collect()}
    assert [got.get(i, i) for i in range(len(values))] == plain_groups(values, 4)


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        docs = sorted({(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()},
                      key=lambda d: d[0])
        prints = [plain_fingerprint(t) for _, t in docs]
        label = plain_groups(prints, 4)
        want = {d: (f"{p:016x}", docs[g][0]) for (d, _), p, g in zip(docs, prints, label)}
        got = run_simhash_near_duplicates(spark, root).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text + " end", "x"), (9, None, None), (8, "", "x"), (7, "other words", "x"), (7, "other words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [3, 7, 7, 8]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(5, i) for i in range(1000, 1500)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(100, 401)) and all(got[i] == 5 for i in range(1000, 1500))
    assert len(got) == 301 + 501
