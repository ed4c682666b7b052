"""Secret spans against Python's own regular expressions, and the ownership verdicts."""

import hashlib
import os
import re

from staylens.llm.secrets import mask_live_secrets, run_secret_scans, scan_secrets

BASE = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def base_spans(text):
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "")
                  if len(m[group]) >= least]
    return [s[2] for s in sorted(spans)]


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


# Made-up credentials for the test; none was ever valid.
HEX = "0123456789abcdef" * 2
ROWS = [
    (1, None, "a"), (2, "", None), (3, "token=token: abcdefghijk", "a"), (4, "PassWord = 'hunter2hunter2' é", "a"),
    (5, f"\U0001f600 token = \"{HEX}0\" and {HEX}1", "a"), (6, f"{HEX}x AKIA{'Z' * 12} AKIAAKIA", "b"),
    (7, "api_key==abcdefgh secret:short", "b"), (8, f"see {HEX}7", "a"),
    *[(20 + i, "password = example-password", f"owner{i}") for i in range(6)],
    (40, "deploy https://bot:s3cretpassw@host.example/x", "a"), (41, "token: x\ntoken=abcdefgh\n" * 3000, "c"),
]


def test_spans_match_plain_regular_expressions(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in run_secret_scans(spark, str(tmp_path)).collect()}
    assert len(got) == len(ROWS)
    for doc_id, text, _ in ROWS:
        want = base_spans(text)
        assert got[doc_id].base_sha256 == digest(want), (doc_id, got[doc_id].spans, want)
        assert set(want) <= set(got[doc_id].spans.split(",") if got[doc_id].spans else [])
    assert got[40].spans == "url:7:31" and got[40].n_live == 1
    assert got[20].n_live == 0 and got[20].n_assign == 1 and got[4].n_live == 1


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
        rows = run_secret_scans(spark, root).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        for r in rows:
            assert r.base_sha256 == digest(base_spans(texts[r.doc_id])), r.doc_id


def test_only_live_credentials_are_masked(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, live_spans string")
    got = {r.doc_id: r for r in mask_live_secrets(docs).collect()}
    assert len(got) == len(ROWS) and got[1].text is None and got[2].text == ""
    assert got[5].text == "\U0001f600 [secret]\" and [secret]" and got[5].live_spans == "x"
    assert got[20].text == "password = example-password"
    assert scan_secrets(docs.limit(0)).count() == 0 and mask_live_secrets(docs.limit(0)).count() == 0


def test_null_and_shared_ids_and_repeated_rows(spark):
    # Made-up credentials; none was ever valid.
    rows = [(None, "token=firstfirst", "a"), (None, "see token=secondsecond", "a"), (None, "plain", "a"), (None, None, "a"),
            (1, "token=thirdthird", "a"), (1, "token=thirdthird", "a"), (1, "token=thirdthird", "b"), (1, "my token=fourthfourth", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spans = sorted((r.doc_id or 0, [(s.start, s.end) for s in r.spans]) for r in scan_secrets(docs).collect())
    assert spans == [(0, []), (0, []), (0, [(0, 16)]), (0, [(4, 22)]), *[(1, [(0, 16)])] * 3, (1, [(3, 21)])]
    masked = sorted((r.doc_id or 0, r.text or "", r.source) for r in mask_live_secrets(docs).collect())
    assert masked == [(0, "", "a"), (0, "[secret]", "a"), (0, "plain", "a"), (0, "see [secret]", "a"),
                      (1, "[secret]", "a"), (1, "[secret]", "a"), (1, "[secret]", "b"), (1, "my [secret]", "a")]
