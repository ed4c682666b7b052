"""Outcomes of every row against SQL and a hand-worked set, and the reports rebuilt on kept rows."""

import pytest
from table_checks import assert_same_rows

from staylens.plans import calendar, curate, popularity, words
from staylens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcomes_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    for _ in range(2):  # the second run replaces the first
        assert_same_rows(curate.run_curate_dumps(spark, root), root, curate.CURATE_DUMPS_SQL)


def test_every_outcome(spark, tmp_path):
    # Made-up rows for the test: one or more for every outcome.
    listings = spark.createDataFrame(
        [("1", None, "old"), ("01", "2018-01-01", "new"), ("2", None, "only"), ("2", None, "only"), ("x", "2018-01-01", ""),
         ("9" * 19, None, "too large"), (None, None, "")], "id string, last_scraped string, name string")
    reviews = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "a"), (1, 10, "a"), (1, 11, "a"), (1, 11, "b"), (1, 11, "b"), (2, 12, None), (2, 12, None),
         (3, 13, "lost"), (3, 13, "lost"), (3, 10, "lost"), (None, 14, "a")], "listing_id long, id long, comments string")
    calendar = spark.createDataFrame(
        [(1, "2018-04-01", "t"), (1, "2018-04-01", "f"), (1, "2018-04-02", "t"), (2, "2018-04-01", None), (7, "", "t")],
        "listing_id long, date string, available string")
    out = str(tmp_path / "curated")
    counts = {(r.table_name, r.outcome): r.n for r in curate.curate_dumps(listings, reviews, calendar, out).collect()}
    assert counts == {
        ("listings", "bad_id"): 3, ("listings", "kept"): 2, ("listings", "superseded"): 2,
        ("reviews", "kept"): 2, ("reviews", "repeated"): 4, ("reviews", "conflict"): 2, ("reviews", "orphan"): 4,
        ("calendar", "kept"): 2, ("calendar", "conflict"): 2, ("calendar", "orphan"): 1}
    kept = curate.read_curated(spark, out, "reviews", reviews.schema).collect()
    assert sorted(map(tuple, kept)) == [(1, 10, "a"), (2, 12, None)]
    assert {r.name for r in curate.read_curated(spark, out, "listings", listings.schema).collect()} == {"new", "only"}
    rest = curate.read_curated_quarantine(spark, out, "reviews", reviews.schema).collect()
    assert sorted((r.outcome, r.id, r.comments, r.copies) for r in rest) == sorted([
        ("repeated", 10, "a", 2), ("repeated", 11, "b", 1), ("repeated", 12, None, 1), ("conflict", 11, "a", 1),
        ("conflict", 11, "b", 1), ("orphan", 13, "lost", 2), ("orphan", 10, "lost", 1), ("orphan", 14, "a", 1)])


def test_reports_are_rebuilt_and_published_together(spark, odd):
    rows = {r.report: r for r in curate.run_curated_reports(spark, odd).collect()}
    t = Tables(spark, odd)
    assert list(rows) == list(curate.REPORTS)
    assert rows["state_popularity"].n == rows["city_popularity"].n and all(r.n <= r.raw_n for r in rows.values())
    raw = {"top_words_per_listing": words.run_top_words_per_listing, "booked_nights": calendar.run_booked_nights,
           "city_popularity": popularity.run_city_popularity}
    for name, run in raw.items():
        assert rows[name].raw_n == sum(r.n or 0 for r in run(spark, odd).collect())

    # each table twice: the published reports stay the same
    out = curate.job_dir(spark, "test_curated_twice", fresh=True)
    tables = [x.union(x) for x in (t.listings(), t.reviews(), t.calendar())]
    twice = {r.report: r for r in curate.curated_reports(*tables, out).collect()}
    assert {k: (r.rows, r.n) for k, r in twice.items()} == {k: (r.rows, r.n) for k, r in rows.items()}
    published = curate.read_report(spark, out, "booked_nights")
    assert published.count() == rows["booked_nights"].rows and published.columns == ["listing_id", "n"]
    again = curate.curated_reports(*[x.limit(0) for x in tables], out).collect()
    assert [(r.rows, r.n, r.raw_n) for r in again] == [(0, 0, 0)] * 7
    assert curate.read_report(spark, out, "booked_nights").count() == 0
