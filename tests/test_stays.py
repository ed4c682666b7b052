"""Prices, stays and guest moves: hand-worked rows, and the SQL statements on the tables."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest
from table_checks import normalized

from staylens.functions.feeds import decode_review_messages
from staylens.plans import stays


def test_price_changes_skip_unreadable_scrapes(spark):
    rows = [(1, "2018-03-05", f"2018-01-{d}", "t", p) for d, p in
            [("01", "$1,250.00"), ("02", "$1250"), ("03", None), ("04", "n/a"), ("05", "$9"), ("05", "$8"), ("06", "$1250")]]
    rows += [(1, "2018-02-30", "2018-01-01", "t", "$1"), (1, "2018-02-30", "2018-01-02", "t", "$2")]
    scrapes = spark.createDataFrame(rows, "listing_id long, date string, last_scraped string, available string, price string")
    assert sorted(tuple(r)[2:] for r in stays.listing_price_changes(scrapes.union(scrapes)).collect()) == [
        ("2018-01-05", Decimal("1250.00"), Decimal("8.00")), ("2018-01-06", Decimal("8.00"), Decimal("1250.00"))]


def test_stays_cross_months_and_end_at_gaps(spark):
    rows = [(1, d, "f") for d in ("2018-03-31", "2018-04-01", "2018-04-01", "2018-04-03", "2018-02-30")] + [(1, "2018-04-02", "t")]
    got = stays.booked_stays(spark.createDataFrame(rows, "listing_id long, date string, available string")).collect()
    assert sorted(map(tuple, got)) == [(1, date(2018, 3, 31), date(2018, 4, 1), 2), (1, date(2018, 4, 3), date(2018, 4, 3), 1)]


def test_booked_nights_earn_the_last_price_asked(spark):
    listings = spark.createDataFrame([("1", "Rome", "2018-01-01", "Loft"), ("1", "Oslo", None, "Room")],
                                     "id string, city string, last_scraped string, room_type string")
    rows = [(1, "2018-03-05", "2018-01-01", "t", "$90"), (1, "2018-03-05", "2018-01-02", "t", "$80"),
            (1, "2018-03-05", "2018-01-02", "t", "$70"), (1, "2018-03-05", "2018-01-03", "f", None),
            (1, "2018-03-06", "2018-01-01", "f", "n/a"), (1, "2018-03-07", "2018-01-01", "f", "$5"),
            (1, "2018-03-07", "2018-01-02", "t", None), (2, "2018-03-07", "2018-01-02", "f", "$5")]
    scrapes = spark.createDataFrame(rows, "listing_id long, date string, last_scraped string, available string, price string")
    twice = scrapes.union(scrapes)
    assert list(map(tuple, stays.booked_revenue(twice, listings).collect())) == [("Rome", "2018-03", 2, 1, Decimal("70.00"))]
    assert list(map(tuple, stays.booking_lead_times(twice, listings).collect())) == [("Loft", "2018-03", 1, 1, 61)]


def test_guests_move_between_cities(spark):
    listings = spark.createDataFrame([("1", "Austin ", "2018-01-01"), ("1", None, "2018-02-01"), ("2", "BOSTON", None),
                                      ("x", "Dallas", None)], "id string, city string, last_scraped string")
    reviews = spark.createDataFrame(
        [(1, 10, "2017-01-01", 7), (1, 11, "2017-01-02", 7), (2, 12, "2017-01-03", 7), (2, 12, "2017-01-03", 7),
         (1, 13, "2017-01-04", 7), (2, 14, "2017-01-05", 7), (2, 15, "2017-01-01", None), (9, 16, "2017-01-03", 7)],
        "listing_id long, id long, date string, reviewer_id long")
    assert sorted(map(tuple, stays.guest_city_flows(reviews, listings).collect())) == [
        ("austin", "boston", 2, 1), ("boston", "austin", 1, 1)]


@pytest.mark.parametrize("run, sql", [(stays.run_listing_price_changes, stays.LISTING_PRICE_CHANGES_SQL),
                                      (stays.run_booked_stays, stays.BOOKED_STAYS_SQL),
                                      (stays.run_booked_revenue, stays.BOOKED_REVENUE_SQL),
                                      (stays.run_booking_lead_times, stays.BOOKING_LEAD_TIMES_SQL)])
def test_results_equal_their_sql(spark, sf001, odd, run, sql):
    for root in (sf001, odd):
        con = duckdb.connect()
        for name in ("calendar", "calendar_scrapes", "listings"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
        assert normalized(map(tuple, run(spark, root).collect())) == normalized(con.execute(sql).fetchall())


def test_only_one_complete_object_is_a_message(spark):
    payloads = ['{"listing_id": 1}', ' {"listing_id": 1}\n', '{"listing_id": 1}{"listing_id": 2}', '{"listing_id": 1} junk}',
                '{"listing_id": 1},{"listing_id": 2}', '[{"listing_id": 1}]', '{"listing_id": 1, "listing_id": 2}']
    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id long, payload string").selectExpr(
        "msg_id", "timestamp'2018-03-04' as ingest_ts", "payload")
    assert [r.msg_id for r in decode_review_messages(feed).where("ok").orderBy("msg_id").collect()] == [0, 1]
