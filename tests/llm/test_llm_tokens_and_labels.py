"""SentencePiece parity and round trips, language accuracy, and license notices."""

import os
import textwrap

import numpy as np
import sentencepiece

from staylens.llm.languages import fit, identify, run_language_identification
from staylens.llm.licenses import NOTICES, LicenseMatcher, find_licenses
from staylens.llm.sentencepieces import MODEL_FILE, PieceCoder, decode_documents, encode_documents, run_sentencepieces

# Made-up texts with odd spaces, characters outside the vocabulary and marker look-alikes.
TEXTS = [None, "", " ", "  a  b ", "\n\n", "héllo \U0001f600 \U0001d518 ", "<s> x </s> <unk> <0x41>", "tab\there", "x" * 3000,
         " lead", "trail  ", "\x00\x01", "word " * 20000, "a▁b"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_ids_equal_the_original_library(spark, sf001):
    original = sentencepiece.SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_documents(docs, model_file(), parity_texts=0)
    for r in encoded.collect():
        text = TEXTS[r.doc_id]
        assert r.ids == (None if text is None else original.encode(text)), repr(text)
        assert r.round_trip == (None if text is None else "▁" not in text)
    back = {r.doc_id: r.text for r in decode_documents(encoded, model_file()).collect()}
    assert [back[i] for i in range(len(TEXTS) - 1)] == TEXTS[:-1]
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    for r in run_sentencepieces(spark, sf001).collect():
        assert r.round_trip and r.ids == original.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids)
    assert encode_documents(docs.limit(0), model_file()).count() == 0


def test_any_ids_decode_as_the_library_does():
    with open(model_file(), "rb") as file:
        coder = PieceCoder(file.read())
    lead = coder.whole.token_to_id("<0xF0>")
    for ids in ([], [lead], [lead, 500, lead], list(range(600)), [700, 10**7, 701]):
        assert coder.decode([np.array(ids, int)]) == [coder.whole.decode(ids, skip_special_tokens=False)]


def test_held_out_languages_are_recognized(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    held = [r for r in run_language_identification(spark, sf001).collect() if r.held_out]
    assert 100 < len(held) < 300
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, None, "en"), (4, "12 34 _ !", "de"),
            (5, "Haus und Baum " * 5000, None), (6, "", None)]
    docs = spark.createDataFrame(rows * 1, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in identify(docs, fit(docs.union(docs).union(docs))).collect()}
    assert [rows[i].language for i in range(1, 7)] == ["en", "de", "und", "und", "de", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.language for r in identify(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_notices_are_confirmed_by_their_wording(spark):
    matcher = LicenseMatcher()
    for name, notices in NOTICES.items():
        for notice in notices:
            assert matcher.match(notice)[0] == name, notice
    assert matcher.match("This page is licensed under the GNU General Public License, version 7.") is None
    assert matcher.match("You need a license to drive a car.") is None
    text = "Some prose é.\nMore of it. Released under the MIT License. Then prose.\n" + "filler. " * 9000 + "\nLicensed under CC BY-NC 4.0."
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (3, "", 0)], "doc_id long, text string, licenses int")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert [(x.name, text[x.start:x.end]) for x in found[1]] == [
        ("MIT", "Released under the MIT License."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.")]
    assert found[2] == found[3] == []
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_notice_is_found_plain_and_wrapped(spark):
    cases = []
    for name, notices in NOTICES.items():
        for notice in notices:
            cases.append((name, notice))
            for width in (30, 72):
                cases.append((name, textwrap.fill(notice, width)))
                cases.append((name, textwrap.fill(notice, width, initial_indent=" * ", subsequent_indent=" * ").strip(" *")))
    docs = [(i, f"Some prose é. More of it.\n\n{notice} Then other prose.\nThe end.") for i, (_, notice) in enumerate(cases)]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, text in docs:
        assert [(x.name, text[x.start:x.end]) for x in found[i]] == [cases[i]], text
    other = textwrap.fill(NOTICES["GPL-3.0"][1].replace("version 3", "version 7"), 72)
    assert find_licenses(spark.createDataFrame([(1, other)], "doc_id long, text string")).first().licenses == []


def test_short_statements_are_found_by_compression(spark, monkeypatch):
    # Made-up statements for the test; the last ones name no license that is known.
    cases = [("MIT", "This project is licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"),
             ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"), ("Apache-2.0", "Licensed under Apache-2.0."),
             ("GPL-3.0", "Distributed under the terms of the GNU General Public License v3."),
             ("GPL-2.0", "This software is released under the\nGNU General Public License v2.0."),
             (None, "This project is licensed under the Example License."), (None, "Ask for permission first."),
             (None, "Licensed under the GNU General Public License v7.")]
    docs = spark.createDataFrame([(i, f"Some prose.\n{text}\nMore of it.") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [x.name for x in r.licenses] for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [[name] if name else [] for name, _ in cases]
    matcher = LicenseMatcher()
    assert len(list(matcher.notices(cases[0][1]))) == 1
    monkeypatch.setattr(LicenseMatcher, "rank", lambda self, block: [(0.0, name) for name in NOTICES])
    assert not list(LicenseMatcher().notices(cases[0][1]))


def test_rare_languages_are_learned_and_only_letters_count(spark):
    # Made-up rows for the test: one label in a thousand is Spanish; ids are shared and rows repeated.
    rows = [(i % 900, "the house is small and the garden is large", "en") for i in range(3000)]
    rows += [(5000 + i, "la casa es pequeña y el jardín es grande", "es") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs, documents=50)
    texts = spark.createDataFrame([(1, "el jardín"), (1, "the garden"), (1, "the garden"), (None, "½ ² Ⅷ 42 _"), (2, None)],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.language) for r in identify(texts, model).collect()) == [
        (0, "und"), (1, "en"), (1, "en"), (1, "es"), (2, "und")]
