import pytest

from table_checks import assert_same_rows
from staylens.plans import feeds as fd

CASES = [
    (fd.run_decode_review_feed, fd.DECODE_REVIEW_FEED_SQL),
    (fd.run_decode_calendar_feed, fd.DECODE_CALENDAR_FEED_SQL),
    (fd.run_feed_reject_report, fd.FEED_REJECT_REPORT_SQL),
    (fd.run_stream_late_arrivals, fd.STREAM_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(run(spark, root), root, sql)


def test_decoder_verdicts(spark):
    # Made-up feed messages for the test, one per verdict.
    payloads = {
        1: '{"listing_id": 7, "date": "2018-01-01", "available": "t", "price": "$1.00"}',
        2: '{"listing_id": "7", "date": "2018-01-01", "available": "t"}',
        3: '{"listing_id": 7.5, "date": "2018-01-01", "available": "t"}',
        4: '{"listing_id": null, "date": "2018-01-01", "available": "t"}',
        5: '{"date": "2018-01-01", "available": "t"}',
        6: 'not json: {"listing_id": 7',
        7: '{"listing_id": 7, "date": "2018-01-01"',
        8: '{"listing_id": 7, "available": "t"}',
        9: '{"listing_id": 7, "date": null, "available": "T"}',
        10: '{"listing_id": 7, "date": "2018-01-01", "available": "T", "extra": {"a": [1, 2]}}',
        11: '{"listing_id": 7} trailing',
        12: '[1, 2]',
    }
    rows = [(k, None, v) for k, v in payloads.items()]
    feed = spark.createDataFrame(rows, "msg_id bigint, ingest_ts timestamp, payload string")
    got = {r.msg_id: r.reason for r in fd.decode_calendar_messages(feed).collect()}
    assert got == {1: None, 2: "bad_listing_id", 3: "bad_listing_id", 4: "no_listing_id", 5: "no_listing_id",
                   6: "not_json", 7: "not_json", 8: "missing_field", 9: "missing_field", 10: None,
                   11: "not_json", 12: "not_json"}
    kept = {r.msg_id: (r.listing_id, r.available) for r in fd.decode_calendar_feed(feed).where("ok").collect()}
    assert kept == {1: (7, "t"), 10: (7, "T")}
