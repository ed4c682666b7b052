"""Reviews matched to listings that arrive before, with and after them, across restarts and retried batches."""

from staylens.streaming.follow import FollowedListings


def test_each_review_is_matched_once(spark, tmp_path):
    # Made-up arrivals for the test: (msg_id, listing_id, last_scraped, city), listings without msg_id.
    schema = "msg_id long, listing_id long, last_scraped string, city string"
    batches = [
        [(None, 1, None, "Old Austin"), (None, 1, "2018-01-01", "Boston"), (None, 1, "2018-01-01", "Austin"), (1, 1, None, None)],
        [(2, 2, None, None), (3, 9, None, None), (4, 1, None, None)],
        [(5, 2, None, None)],
        [(None, 2, "2018-02-01", None), (None, 1, "2018-02-01", "Chicago"), (6, 2, None, None), (7, 1, None, None)],
        [(None, 2, "2018-03-01", "Dallas")],
        [(8, 2, None, None), (9, 9, None, None)],
        [(None, 9, None, "Eugene")],
    ]
    followed = FollowedListings(str(tmp_path / "followed"), merge_every=2)
    for i, rows in enumerate(batches):
        for _ in range(2):  # every batch is retried
            followed.write_batch(spark.createDataFrame(rows, schema), i)
        followed = FollowedListings(str(tmp_path / "followed"), merge_every=2)
    assert sorted(map(tuple, followed.read(spark).collect())) == [
        (1, 1, "Austin", False), (2, 2, None, True), (3, 9, "Eugene", True), (4, 1, "Austin", False), (5, 2, None, True),
        (6, 2, None, False), (7, 1, "Chicago", False), (8, 2, "Dallas", False), (9, 9, "Eugene", True)]
