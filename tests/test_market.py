from decimal import Decimal

import pytest

from table_checks import assert_same_rows, duck_rows
from staylens.plans import market


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_host_portfolio_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(market.run_host_portfolio(spark, root), root, market.HOST_PORTFOLIO_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_quartiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    prices = {}
    sql = """
        SELECT city, room_type, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2))
        FROM listings WHERE regexp_full_match(id, '[0-9]+')"""
    for city, room, price in duck_rows(root, sql):
        if price is not None:
            prices.setdefault((city, room), []).append(float(price))
    got = {(r.city, r.room_type): r for r in market.run_price_by_city_room_type(spark, root).collect()}
    assert set(got) == set(prices)
    for key, values in prices.items():
        values.sort()
        row = got[key]
        assert row.listings == len(values)
        assert abs(row.mean_price - sum(values) / len(values)) < 1e-6
        n = len(values)
        for q, est in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            # an observed price whose rank is within one of q * n
            assert est in values
            assert sum(v < est for v in values) <= q * n + 1
            assert sum(v <= est for v in values) >= q * n - 1


def test_price_parsing_skips_text(spark):
    # Made-up listings for the test.
    rows = [("1", "A", "X", "$1,000.00"), ("2", "A", "X", "n/a"), ("3", "A", "X", "$10.00"), ("y", "A", "X", "$5.00")]
    df = spark.createDataFrame(rows, "id string, city string, room_type string, price string")
    row = market.price_by_city_room_type(df).first()
    assert (row.listings, row.mean_price) == (2, 505.0)
    assert Decimal(str(row.median)) in (Decimal("10.0"), Decimal("1000.0"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(market.run_calendar_price_trend, market.CALENDAR_PRICE_TREND_SQL),
                                     (market.run_reviewer_activity, market.REVIEWER_ACTIVITY_SQL)],
                         ids=["calendar_price_trend", "reviewer_activity"])
def test_trend_and_activity_match_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)
