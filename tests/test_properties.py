"""Properties that hold whatever the data: results do not depend on how the
input is partitioned, and related reports agree with each other."""

import pytest

from staylens.plans import calendar, popularity, quality, words
from staylens.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("report", [
    lambda t, r: words.top_words_per_listing(r),
    lambda t, r: words.word_frequency_top20(r),
    lambda t, r: popularity.top_city_per_month(r, t.listings()),
    lambda t, r: popularity.city_popularity(r, t.listings()),
    lambda t, r: calendar.listing_activity(t.listings(), r, t.calendar()),
    lambda t, r: quality.reviews_with_fallback(r, t.listings()),
])
def test_results_do_not_depend_on_partitioning(spark, odd, report):
    t = Tables(spark, odd)
    reviews = t.reviews()
    assert rows(report(t, reviews)) == rows(report(t, reviews.repartition(7, "comments")))


def test_listing_counts_sum_to_word_frequency(spark, sf001):
    reviews = Tables(spark, sf001).reviews()
    per_listing = words.listing_word_counts(reviews).groupBy().sum("n").first()[0]
    overall = words.clean_word_frequency(reviews).groupBy().sum("n").first()[0]
    assert per_listing == overall


def test_top_words_are_the_head_of_the_full_tally(spark, odd):
    reviews = Tables(spark, odd).reviews()
    top = rows(words.top_words_per_listing(reviews).select("listing_id", "word", "n"))
    full = words.listing_word_counts(reviews)
    from staylens.operators.relational import top_k
    head = rows(top_k(full, ["listing_id"], "n", "word", 5).select("listing_id", "word", "n"))
    assert top == head


def test_nights_by_flag_agree_with_booked_nights(spark, odd):
    cal = Tables(spark, odd).calendar()
    flags = {r.listing_id: r.booked for r in calendar.nights_by_flag(cal).collect()}
    for r in calendar.booked_nights(cal).collect():
        assert flags[r.listing_id] == (r.n or 0)
