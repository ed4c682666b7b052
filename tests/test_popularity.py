import pytest

from table_checks import assert_same_rows
from staylens.plans import popularity as p

CASES = [
    (p.run_top_city_per_month, p.TOP_CITY_PER_MONTH_SQL),
    (p.run_state_popularity, p.STATE_POPULARITY_SQL),
    (p.run_city_popularity, p.CITY_POPULARITY_SQL),
    (p.run_room_type_trend, p.ROOM_TYPE_TREND_SQL),
    (p.run_month_of_year_popularity, p.MONTH_OF_YEAR_POPULARITY_SQL),
    (p.run_city_review_growth, p.CITY_REVIEW_GROWTH_SQL),
    (p.run_cumulative_city_reviews, p.CUMULATIVE_CITY_REVIEWS_SQL),
    (p.run_reviews_with_listing, p.REVIEWS_WITH_LISTING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)


def test_state_sums_equal_city_sums(spark, sf001):
    states = p.run_state_popularity(spark, sf001).groupBy().sum("n").first()[0]
    cities = p.run_city_popularity(spark, sf001).groupBy().sum("n").first()[0]
    assert states == cities


def test_empty_and_missing_cities_have_folders_of_their_own(spark, tmp_path):
    # Made-up rows for the test.
    listings = spark.createDataFrame([("1", ""), ("2", None), ("3", "Austin"), ("4", "a/b")], "id string, city string").selectExpr(
        "*", "'TX' AS state", "'Loft' AS room_type")
    reviews = spark.createDataFrame([(i, i, "2018-01-01") for i in (1, 2, 3, 4)], "id long, listing_id long, date string")
    back = p.partition_reviews_by_city(reviews, listings, str(tmp_path / "reviews"))
    assert {(r.id, r.city) for r in back.collect()} == {(1, ""), (2, None), (3, "Austin"), (4, "a/b")}
    assert len(list((tmp_path / "reviews").glob("city_key=*"))) == 4
