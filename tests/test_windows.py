"""Windows published once, when they close, over several batches and a restart."""

import datetime as dt
import os

import pytest
from table_checks import duck_rows

from staylens.plans import feeds as fd
from staylens.sources.tables import FEED_SCHEMA, Tables
from staylens.streaming import windows

SQL = {"availability": fd.STREAM_AVAILABILITY_SQL, "top_words": fd.STREAM_TOP_WORDS_SQL, "top_city": fd.STREAM_TOP_CITY_SQL}
START = dt.datetime(2018, 3, 4)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_covers_every_window_of_the_reports(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.report, r.window_start): (r.rows, r.n, r.closed) for r in windows.run_publish_stream_windows(spark, root).collect()}
    want, latest = {}, {}
    for name, sql in SQL.items():
        latest[name] = duck_rows(root, f"SELECT timezone('UTC', max(ingest_ts)) FROM {windows.REPORTS[name].kind}_feed")[0][0]
        size = {"availability": 5, "top_words": 100, "top_city": 15}[name]
        for row in duck_rows(root, sql):
            rows, n, _ = want.get((name, row[0]), (0, 0, None))
            closed = row[0] + dt.timedelta(seconds=size) <= latest[name] - dt.timedelta(minutes=15)
            want[name, row[0]] = (rows + 1, n + row[-1], closed)
    assert got == want


def folders(path):
    return sum(len(names) for _, names, _ in os.walk(path))


def test_audit_parses_and_ranks_once(spark, tmp_path):
    payloads = ['{"listing_id": 1, "date": "2018-01-05"}', '{"listing_id": 1, "date": "2018-01-05"}',  # made up for the test
                '{"listing_id": 3, "date": "2018-01-06"}', '{"listing_id": 2, "date": "2018-01-06"}',
                '{"listing_id": 1, "date": "2018-02-30"}', '{"listing_id": 1, "date": null}', '{"listing_id": 9, "date": "2018-01-05"}',
                '{"listing_id": "1", "date": "2018-03-05"}', '{"listing_id": null, "date": "2018-03-05"}', "junk", "", None]
    spark.createDataFrame([(i, START, p) for i, p in enumerate(payloads)], FEED_SCHEMA).write.parquet(f"{tmp_path}/review_feed.parquet")
    spark.createDataFrame([("1", "Boston"), ("3", "Austin"), ("2", None), (None, "Dallas")], "id string, city string").selectExpr(
        "*", "'u' AS listing_url", "1L AS scrape_id").write.parquet(f"{tmp_path}/listings.parquet")
    audit = windows.run_stream_top_city_audit(spark, str(tmp_path))
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" not in plan and "Window" not in plan
    assert [tuple(r) for r in audit.collect()] == [(START, "2018-01", "Boston", 2)]
