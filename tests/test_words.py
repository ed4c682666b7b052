import pytest

from table_checks import assert_same_rows, duck_rows
from staylens.plans import words as w

CASES = [
    (w.run_listing_word_counts, w.LISTING_WORD_COUNTS_SQL),
    (w.run_top_words_per_listing, w.TOP_WORDS_PER_LISTING_SQL),
    (w.run_clean_word_frequency, w.CLEAN_WORD_FREQUENCY_SQL),
    (w.run_top_words_per_city, w.TOP_WORDS_PER_CITY_SQL),
    (w.run_word_frequency, w.WORD_FREQUENCY_SQL),
    (w.run_word_frequency_top20, w.WORD_FREQUENCY_TOP20_SQL),
    (w.run_tokenized_comments, w.TOKENIZED_COMMENTS_SQL),
    (w.run_top_words_wide, w.TOP_WORDS_WIDE_SQL),
    (w.run_format_word_counts, w.FORMAT_WORD_COUNTS_SQL),
    (w.run_review_token_counts, w.REVIEW_TOKEN_COUNTS_SQL),
    (w.run_comments_by_listing, w.COMMENTS_BY_LISTING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_words_within_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(duck_rows(root, w.WORD_FREQUENCY_SQL))
    total = sum(exact.values())
    got = {r["word"]: r["n"] for r in w.run_approx_word_frequency_top(spark, root).collect()}
    assert len(got) <= 100
    for word, n in got.items():
        assert exact[word] <= n <= exact[word] + 0.001 * total
    for word, c in exact.items():
        if c > 0.01 * total:
            assert word in got


def test_approx_top_words_with_tiny_summaries(spark, sf001):
    reviews = w.Tables(spark, sf001).reviews().repartition(6)
    exact = dict(duck_rows(sf001, w.WORD_FREQUENCY_SQL))
    total = sum(exact.values())
    counters = 50
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r["word"]: r["n"] for r in w.approx_word_frequency_top(reviews, top=10, counters=counters).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 10
    for word, n in got.items():
        assert exact[word] <= n <= exact[word] + total / counters


def test_ml_word_counts_drop_default_stop_words(spark, sf001):
    from pyspark.ml.feature import StopWordsRemover

    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    rows = w.run_ml_word_counts(spark, sf001)
    assert rows.count() > 0
    assert rows.where(rows.word.isin(list(stop))).count() == 0
    assert rows.where("word <> lower(word) OR word = ''").count() == 0


def test_ml_word_counts_equal_brute_force(spark, sf001):
    import re
    from collections import Counter

    from pyspark.ml.feature import StopWordsRemover

    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    expected = Counter()
    for listing_id, text in duck_rows(sf001, "SELECT listing_id, comments FROM reviews WHERE comments IS NOT NULL"):
        for word in re.split(r"[ \t\n\x0b\f\r]", text.lower()):
            if word and word not in stop:
                expected[(listing_id, word)] += 1
    got = {(r.listing_id, r.word): r.n for r in w.run_ml_word_counts(spark, sf001).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_comment_blocks_join_to_the_whole_text(spark, request, folder):
    root = request.getfixturevalue(folder)
    reviews = w.Tables(spark, root).reviews()
    whole = {r.listing_id: (r.text, r.reviews) for r in w.comments_by_listing(reviews).collect()}
    pieces = {}
    for r in w.comments_by_listing_blocks(reviews, block=1000).collect():
        pieces.setdefault(r.listing_id, []).append((r.block_no, r.text, r.reviews))
    joined = {k: (",".join(t for _, t, _ in sorted(v)), sum(n for _, _, n in v)) for k, v in pieces.items()}
    assert joined == whole
