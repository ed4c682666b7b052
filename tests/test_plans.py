"""Physical plan checks: no Cartesian products, no per-row Python, pruned scans,
partial aggregation before shuffles."""

import contextlib
import io
import re

import pytest

from staylens.plans import calendar, feeds, popularity, quality, words

BATCH_QUERIES = {
    "top_city_per_month": popularity.run_top_city_per_month,
    "state_popularity": popularity.run_state_popularity,
    "city_popularity": popularity.run_city_popularity,
    "room_type_trend": popularity.run_room_type_trend,
    "city_review_growth": popularity.run_city_review_growth,
    "cumulative_city_reviews": popularity.run_cumulative_city_reviews,
    "availability_by_type": calendar.run_availability_by_type,
    "booked_nights_report": calendar.run_booked_nights_report,
    "city_month_occupancy": calendar.run_city_month_occupancy,
    "popularity_vs_availability": calendar.run_popularity_vs_availability,
    "listing_activity": calendar.run_listing_activity,
    "approx_booked_listing_count": calendar.run_approx_booked_listing_count,
    "top_words_per_listing": words.run_top_words_per_listing,
    "top_words_per_city": words.run_top_words_per_city,
    "word_frequency": words.run_word_frequency,
    "top_words_wide": words.top_words_wide,
    "orphan_listing_refs": quality.run_orphan_listing_refs,
    "listing_lookup": quality.run_listing_lookup,
    "reviews_with_fallback": quality.run_reviews_with_fallback,
    "feed_reject_report": feeds.run_feed_reject_report,
    "stream_late_arrivals": feeds.run_stream_late_arrivals,
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _df(spark, root, name):
    run = BATCH_QUERIES[name]
    if name == "top_words_wide":
        return run(words.Tables(spark, root).reviews())
    return run(spark, root)


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = plan_of(_df(spark, sf001, name))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", ["top_city_per_month", "city_popularity", "availability_by_type",
                                  "top_words_per_listing", "top_words_per_city", "word_frequency"])
def test_scans_read_only_needed_columns(spark, sf001, name):
    plan = plan_of(_df(spark, sf001, name))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        cols = [c.split(":")[0] for c in schema.split(",")]
        assert len(cols) <= 4, schema
        assert "description" not in cols and "reviewer_name" not in cols


@pytest.mark.parametrize("name", ["top_city_per_month", "city_popularity", "top_words_per_listing",
                                  "listing_activity", "popularity_vs_availability"])
def test_partial_aggregation_before_shuffle(spark, sf001, name):
    plan = plan_of(_df(spark, sf001, name))
    assert re.search(r"partial_(count|sum|min|max)", plan)


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = plan_of(words.run_top_words_per_listing(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_filters_reach_the_scan(spark, sf001):
    plan = plan_of(calendar.run_booked_listing_count(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*available", plan)
