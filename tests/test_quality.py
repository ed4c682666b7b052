import pytest

from table_checks import assert_same_rows, duck_rows, normalized
from staylens.plans import quality as qa

CASES = [
    (qa.run_table_row_counts, qa.TABLE_ROW_COUNTS_SQL),
    (qa.run_table_profile, qa.TABLE_PROFILE_SQL),
    (qa.run_record_inspection, qa.RECORD_INSPECTION_SQL),
    (qa.run_duplicate_listing_ids, qa.DUPLICATE_LISTING_IDS_SQL),
    (qa.run_orphan_listing_refs, qa.ORPHAN_LISTING_REFS_SQL),
    (qa.run_calendar_conflicts, qa.CALENDAR_CONFLICTS_SQL),
    (qa.run_valid_listing_ids, qa.VALID_LISTING_IDS_SQL),
    (qa.run_short_name_listings, qa.SHORT_NAME_LISTINGS_SQL),
    (qa.run_listing_prices, qa.LISTING_PRICES_SQL),
    (qa.run_clean_listings, qa.CLEAN_LISTINGS_SQL),
    (qa.run_clean_reviews, qa.CLEAN_REVIEWS_SQL),
    (qa.run_listing_lookup, qa.LISTING_LOOKUP_SQL),
    (qa.run_reviews_with_fallback, qa.REVIEWS_WITH_FALLBACK_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)


def _blank_is_null(rows):
    return normalized(tuple(None if v == "" else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_roundtrip_keeps_values(spark, request, folder):
    root = request.getfixturevalue(folder)
    first = [tuple(r) for r in qa.run_write_csv_roundtrip(spark, root).collect()]
    again = [tuple(r) for r in qa.run_write_csv_roundtrip(spark, root).collect()]
    want = duck_rows(root, qa.WRITE_CSV_ROUNDTRIP_SQL)
    assert _blank_is_null(first) == _blank_is_null(want)
    assert len(again) == len(first)


def test_short_names_count_characters(spark):
    # Made-up listings for the test: a 15-letter name passes, 16 letters and NULL do not.
    rows = [("1", "Fifteen letters"), ("2", "Sixteen letters!"), ("3", None), ("4", "Ünïcödé ñame")]
    df = spark.createDataFrame(rows, "id string, name string")
    assert sorted(r.id for r in qa.short_name_listings(df).collect()) == [1, 4]


def test_valid_ids_drop_junk(spark):
    # Made-up listing ids for the test: junk forms and valid ones.
    junk = ["", "id", "-1", "1.0", "x4", " 42", "42 ", "4\n", "４２", None]
    good = ["7", "007", "3000000000"]
    df = spark.createDataFrame([(v, "c", "n") for v in junk + good], "id string, city string, name string")
    assert sorted(r.id for r in qa.valid_listing_ids(df).collect()) == [7, 7, 3000000000]


def test_sample_reviews_is_keyed_and_nested(spark, sf001):
    reviews = qa.Tables(spark, sf001).reviews()
    five = qa.sample_reviews(reviews, 5, 42)
    ten = qa.sample_reviews(reviews, 10, 42)
    ids5 = {r.id for r in five.select("id").distinct().collect()}
    ids10 = {r.id for r in ten.select("id").distinct().collect()}
    assert ids5 <= ids10
    # every row of a chosen id is kept, as often as in the source
    chosen = reviews.where(reviews.id.isin(list(ids5)))
    assert chosen.count() == five.count()
    # the same on another partitioning
    again = {r.id for r in qa.sample_reviews(reviews.repartition(7), 5, 42).select("id").distinct().collect()}
    assert again == ids5


def test_sample_share_near_percent(spark, sf001):
    ids = spark.range(0, 200_000).withColumnRenamed("id", "listing_id")
    share = qa.sample_rows(ids, "listing_id", 5, 42).count() / 200_000
    assert 0.04 <= share <= 0.06


def test_sample_dumps_share_listing_ids(spark, sf001):
    t = qa.Tables(spark, sf001)
    lst, rev, cal = qa.sample_dumps(t.listings(), t.reviews(), t.calendar(), 50, 42)
    chosen = {r.id for r in lst.select(qa.digit_id("id").alias("id")).collect()}
    all_ids = {r.id for r in qa.listing_dim(t.listings(), key="id").collect()}
    for df in (rev, cal):
        got = {r.listing_id for r in df.select("listing_id").distinct().collect()}
        assert got & all_ids <= chosen
    reviews = t.reviews()
    total = reviews.where(reviews.listing_id.isin(list(chosen))).count()
    assert rev.where(rev.listing_id.isin(list(chosen))).count() == total


def test_numbers_are_shown_in_plain_form(spark):
    from staylens.operators.cleaning import inspect_records

    values = [1e-20, 1.5e21, -2.5e-7, 12345678.25, 1e7, -1e300, 0.5, 0.0, float("nan"), None]
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "id string, i int, v double")
    shown = {r.row_no - 1: r.value for r in inspect_records(rows, "id", ["a"], ["i"]).where("column_name = 'v'").collect()}
    assert [shown[i] for i in range(len(values))] == [
        "0." + "0" * 19 + "1", "15" + "0" * 20 + ".0", "-0.00000025", "12345678.25", "10000000.0", "-1" + "0" * 300 + ".0",
        "0.5", "0.0", "NaN", None]
