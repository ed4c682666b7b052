"""Dumps merged with the live feeds, on hand-worked rows and by their laws on the tables."""

from decimal import Decimal

from staylens.plans import current
from staylens.sources.tables import Tables

CALENDAR = "listing_id long, date string, available string, price string"


def feed(spark, payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "msg_id long, payload string").selectExpr(
        "msg_id", "timestamp'2018-03-04' as ingest_ts", "payload")


def test_latest_change_replaces_the_night(spark):
    calendar = spark.createDataFrame(
        [(1, "2018-03-01", "t", "$10"), (1, "2018-03-01", "f", "$11"), (1, "2018-03-02", "t", "$1,012.50"),
         (1, "2018-03-02", "t", "$1,012.50"), (None, None, "t", None)], CALENDAR)
    messages = current.decode_calendar_changes(feed(spark, [  # made up for the test
        '{"listing_id": 1, "date": "2018-03-01", "available": "t", "price": "$5"}',
        '{"listing_id": 1, "date": "2018-03-01", "available": "f", "price": 1e7}',
        '{"listing_id": 2, "date": "soon", "available": "T", "price": "n/a"}',
        '{"listing_id": 3, "date": "2018-03-01", "available": "t", "price": 12.5}',
        '{"listing_id": 3, "date": 20180301, "available": "t"}',
        '{"listing_id": "1", "date": "2018-03-02", "available": "f"}', "junk"]))
    assert [r.msg_id for r in messages.where("not ok").orderBy("msg_id").collect()] == [4, 5, 6]
    changes = messages.where("ok")
    got = current.refreshed_calendar(calendar, changes)
    want = [(1, "2018-03-01", "f", Decimal("10000000.00"), "feed"), (1, "2018-03-02", "t", Decimal("1012.50"), "dump"),
            (1, "2018-03-02", "t", Decimal("1012.50"), "dump"), (2, "soon", "T", None, "feed"),
            (3, "2018-03-01", "t", Decimal("12.50"), "feed"), (None, None, "t", None, "dump")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    again = current.refreshed_calendar(got.withColumn("price", got["price"].cast("string")), changes)
    assert sorted(map(repr, again.drop("source").collect())) == sorted(map(repr, got.drop("source").collect()))


def test_each_review_counts_once_over_dump_and_feed(spark):
    layout = "listing_id long, id long, date string"
    reviews = spark.createDataFrame([(1, 10, "2018-01-05"), (1, 10, "2018-01-05"), (9, 12, "2018-01-05"),
                                     (1, 13, "2018-02-30")], layout)
    sent = spark.createDataFrame([(1, 10, "2018-01-05"), (1, 11, "2018-01-06"), (1, 11, "2018-01-06"),
                                  (1, 12, "2018-01-07"), (2, 14, "2018-02-01"), (1, None, "2018-03-01")], layout)
    listings = spark.createDataFrame([("1", "Austin"), ("1", "Austin"), ("1", "Boston"), ("2", None), ("x", "Dallas")],
                                     "id string, city string")
    got = current.current_city_popularity(reviews, sent.union(sent), listings).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("Austin", "2018-01", 3, 1), ("Boston", "2018-01", 3, 1), (None, "2018-02", 1, 1)], key=repr)
    without = current.current_city_popularity(reviews, sent.limit(0), listings)
    assert {(r.n, r.from_feed) for r in without.collect()} == {(1, 0)}


def test_popularity_parses_each_message_once(spark, tmp_path):
    payloads = ['{"listing_id": 1, "id": 10, "date": "2018-01-05"}', '{"listing_id": 1, "id": 11, "date": "2018-01-05"}',  # made up
                '{"listing_id": 1, "id": 11, "date": "2018-01-05"}', '{"listing_id": 2, "id": 12, "date": "2018-01-05"}',
                '{"listing_id": 1, "id": null, "date": "2018-01-05"}', '{"listing_id": 1, "id": "13", "date": "2018-01-05"}',
                '{"listing_id": 1, "id": 14, "date": "2018-02-30"}', '{"listing_id": "1", "id": 15, "date": "2018-01-05"}',
                '{"listing_id": null, "id": 16, "date": "2018-01-05"}', '{"listing_id": 9, "id": 17}', "junk", "", None]
    feed(spark, payloads).write.parquet(f"{tmp_path}/review_feed.parquet")
    spark.createDataFrame([(1, 10, "2018-01-05"), (1, 10, "2018-01-05"), (1, 18, None), (None, 19, "2018-01-05")],
                          "listing_id long, id long, date string").write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("1", "Austin"), ("2", None), (None, "Dallas")], "id string, city string").write.parquet(
        f"{tmp_path}/listings.parquet")
    got = current.run_current_city_popularity(spark, str(tmp_path))
    assert "parseJson" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, got.collect()), key=repr) == [("Austin", "2018-01", 2, 1), (None, "2018-01", 1, 1)]
    feed(spark, ["junk"]).limit(0).write.mode("overwrite").parquet(f"{tmp_path}/review_feed.parquet")
    assert list(map(tuple, current.run_current_city_popularity(spark, str(tmp_path)).collect())) == [("Austin", "2018-01", 1, 0)]


def test_every_calendar_row_is_kept_or_replaced(spark, sf001, odd):
    for root in (sf001, odd):
        got = current.run_refresh_calendar(spark, root)
        changed = got.where("source = 'feed'").select("listing_id", "date")
        assert changed.count() == changed.distinct().count() > 0
        kept = Tables(spark, root).calendar().join(changed, ["listing_id", "date"], "left_anti")
        assert got.where("source = 'dump'").count() == kept.count()
        assert current.run_current_city_popularity(spark, root).where("from_feed > n or n = 0").count() == 0
