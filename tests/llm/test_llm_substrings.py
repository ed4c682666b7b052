"""Removal of repeated passages against brute force over all windows."""

import hashlib
import os
import random

from staylens.llm import substrings
from staylens.llm.substrings import remove_repeated_passages, run_substring_dedup


def brute(docs):
    """doc_id -> (words, removed, kept text) from a table of all 50-word windows."""
    words = {d: (t or "").encode().split() for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(b" ".join(words[d][i:i + 50]), d)
    out = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - 49) if first[b" ".join(w[i:i + 50])] < d for k in range(50)}
        out[d] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def made_up_documents():
    rng = random.Random(3)

    def fresh(n):
        return " ".join(f"w{rng.randrange(10**6)}é" for _ in range(n))

    shared = [fresh(n) for n in (49, 50, 51, 70, 400)]
    docs = [(i, fresh(rng.randrange(80)) + " " + rng.choice(shared) + "\n" + fresh(rng.randrange(80))) for i in range(120)]
    long = fresh(15000)
    docs += [(200, long), (150, long), (201, long.replace("é w", "é  \tw")), (202, None), (203, ""), (204, " \n "),
             (205, "same " * 300), (206, "same " * 49), (207, "same " * 50)]
    return docs


def check(df, docs):
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()} == brute(docs)


def test_made_up_documents(spark, monkeypatch):
    docs = made_up_documents()
    rows = [(d, t, "x") for d, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, anchor string")
    check(remove_repeated_passages(table), docs)
    cuts, cut_finer = [], substrings.cut_finer
    monkeypatch.setattr(substrings, "cut_finer", lambda d, p, most: cuts.append(most) or cut_finer(d, p, most))
    monkeypatch.setattr(substrings, "CROWDED", 3)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 500)
    check(remove_repeated_passages(table), docs)
    assert cuts == [8, 1]
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_only_texts_that_are_cut_again_are_shuffled(spark, tmp_path):
    spark.createDataFrame([(d, 0, t) for d, t in made_up_documents()], "doc_id long, version long, text string").coalesce(
        1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    passages = substrings.cut_passages(docs.filter("doc_id = 200")).coalesce(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")  # less than the passages, more than the ids, of one document
    try:
        plan = substrings.cut_finer(docs, passages, 8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0] and "BroadcastHashJoin" in joins[1] and "LeftSemi" in joins[1]


def test_rows_without_or_with_shared_ids(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(f"v{rng.randrange(10**6)}" for _ in range(n)) for n in (60, 300, 80))
    rows = [(None, one), (None, None), (1, two), (1, one + " end"), (1, one + " end"), (2, one), (2, one), (2, "x " + two), (2, three),
            (2, three), (3, three)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(table).collect()))
    assert got == [(0, 0, 0), (0, 60, 0), (1, 61, 0), (1, 61, 0), (1, 300, 0), (2, 60, 60), (2, 60, 60), (2, 80, 0), (2, 80, 0),
                   (2, 301, 300), (3, 80, 80)]


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()]
        want = {d: (n, g, hashlib.sha256(t.encode()).hexdigest()) for d, (n, g, t) in brute(docs).items()}
        got = run_substring_dedup(spark, root).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
