"""Quality measures against a plain-Python statement of the same rules."""

import os
import re
import textwrap

from staylens.llm.quality import clean_lines, judge_documents, keep_good_documents, run_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, repeated = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            n < 50 or 100 * repeated > 50 * n)


def prose(n, seed=0):
    return " ".join(f"word{(i * 7 + seed) % 1000}" for i in range(n)) + "."


# Made-up texts with odd white space, repeats and menus.
ROWS = [
    (1, None), (2, ""), (3, " \n\t \n"), (4, "a b"), (5, "a b c a b c"), (6, "a a a a a"), (7, "x y z w x y z w"),
    (8, prose(60)), (9, prose(60) + "\n" + prose(60)), (10, prose(80) + "\nHome | About | Login\nWe use cookies."),
    (11, " | ".join(f"item{i}" for i in range(80)) + "."), (12, "é#$ \x0b\x1c ü|\r\n" * 3),
    (13, "\n".join(f"no closing mark {i}" for i in range(40))), (14, prose(20000)), (14, prose(20000)),
]


def test_measures_follow_the_rules(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    for doc_id, text in ROWS:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(
            text), doc_id
    assert [i for i, r in sorted(got.items()) if r.kept] == [8, 10]


def test_real_tables(spark, sf001, odd):
    for root in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
        for r in run_quality_rules(spark, root).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                    r.base_failed) == measures(texts[r.doc_id]), r.doc_id


def test_failing_lines_go_and_good_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "Menu", prose(70) + "\nHome | About | Login", 5), (2, None, None, None)],
                                 "doc_id long, kept string, text string, q int")
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(1, "Menu", prose(70) + "\nHome | About | Login", 5)]
    assert docs.select(clean_lines(docs["text"])).first()[0] == prose(70)
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_hard_wrapped_prose_and_finished_sentences_stay(spark):
    # Made-up prose; as in German, some lines start with a capital letter in mid-sentence.
    sentences = " ".join(f"The {i}th Guest of house{i} liked the Garden{i} and wrote{i} about a long Walk{i} to town{i}." for i in range(12))
    wrapped = textwrap.fill(sentences, 60)
    titles = "\n".join(f"Brand{i} Model{i * 7} Colour{i * 3} With Extra{i} Long{i} Name{i}" for i in range(30))
    rows = [(1, wrapped), (2, sentences + " and then"), (3, wrapped + "\n\nand then"), (4, titles), (5, titles.lower()),
            (6, wrapped.replace(".", "")), (7, sentences.replace(" ", "# ") + "#\nThe end.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.lost_chars, r.kept) for r in judge_documents(docs).collect()}
    assert got[1] == (0, True) and got[2] == got[3] == (8, True)
    assert got[4] == got[5] == (len(titles) - 29, False) and not got[6][1] and not got[7][1]
    cleaned = {r.doc_id: r.text for r in docs.select("doc_id", clean_lines(docs["text"]).alias("text")).collect()}
    assert cleaned[1] == wrapped and cleaned[2] == sentences and cleaned[3] == wrapped + "\n" and cleaned[4] == ""
