import pytest

from table_checks import assert_same_rows, duck_rows
from staylens.plans import calendar as c

CASES = [
    (c.run_availability_by_type, c.AVAILABILITY_BY_TYPE_SQL),
    (c.run_booked_listing_count, c.BOOKED_LISTING_COUNT_SQL),
    (c.run_booked_nights, c.BOOKED_NIGHTS_SQL),
    (c.run_nights_by_flag, c.NIGHTS_BY_FLAG_SQL),
    (c.run_booked_nights_report, c.BOOKED_NIGHTS_REPORT_SQL),
    (c.run_booked_nights_by_city_month, c.BOOKED_NIGHTS_BY_CITY_MONTH_SQL),
    (c.run_city_month_occupancy, c.CITY_MONTH_OCCUPANCY_SQL),
    (c.run_popularity_vs_availability, c.POPULARITY_VS_AVAILABILITY_SQL),
    (c.run_listing_activity, c.LISTING_ACTIVITY_SQL),
    (c.run_calendar_with_listing, c.CALENDAR_WITH_LISTING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)


def test_booked_count_equals_non_null_booked_nights(spark, odd):
    n = c.run_booked_listing_count(spark, odd).first()["n"]
    assert n == c.run_booked_nights(spark, odd).where("n IS NOT NULL").count()


def test_flags_add_up(spark, odd):
    flags = c.run_nights_by_flag(spark, odd)
    rows = c.Tables(spark, odd).calendar().groupBy("listing_id").count()
    bad = flags.join(rows, "listing_id").where("open + booked + other <> `count`")
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_booked_count_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(duck_rows(root, """
        SELECT substr(date, 1, 7), count(DISTINCT listing_id) FROM calendar
        WHERE available = 'f' AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
          AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1"""))
    got = {r["month"]: r["n"] for r in c.run_approx_booked_listing_count(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_booked_nights_by_any_grouping(spark, odd):
    t = c.Tables(spark, odd)
    by_state = c.booked_nights_by(t.calendar(), t.listings(), "state", "month")
    want = duck_rows(odd, f"""
        SELECT l.state, {c.q.month_of('n.date')} AS month,
               CAST(sum(CASE WHEN n.available = 'f' THEN 1 END) AS BIGINT) AS n
        FROM calendar n JOIN {c.q.VALID_LISTINGS} l ON n.listing_id = l.listing_id
        WHERE {c.q.real_day('n.date')} GROUP BY 1, 2""")
    assert sorted(map(tuple, by_state.collect()), key=repr) == sorted(want, key=repr)
