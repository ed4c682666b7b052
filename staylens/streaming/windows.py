"""Windowed feed reports, published once per window.

A window is final when the stream has moved more than the allowed lateness past
its end.  Spark's append mode then emits the window's counts, once; they are
ranked where the report asks for it and appended to the report's table of
finished windows.  Windows still open are read from the query's state as
provisional rows, so a reader always knows which numbers can still change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.feeds import decode_review_messages
from staylens.llm.storage import stored
from staylens.session import job_dir
from staylens.sources.tables import Tables, table_path
from staylens.streaming import jobs
from staylens.streaming.jobs import FeedJob
from staylens.streaming.sinks import FinishedWindows, RunningLeaderTable, run_to_end

TOP_WORDS_SCHEMA = "window_start timestamp, listing_id bigint, rank int, word string, n bigint"


@dataclass(frozen=True)
class WindowReport:
    """What a report counts, and the table that its finished windows go to."""
    kind: str                                            # the feed: review or calendar
    keys: tuple[str, ...]                                # counted per window
    counts: Callable[[DataFrame, DataFrame], DataFrame]  # from accepted messages and the listings
    table: Callable[[str], FinishedWindows]              # from a path


REPORTS = {
    "availability": WindowReport(
        "calendar", ("month", "listing_type"), lambda nights, listings: jobs.availability_updates(nights, listings, delay=None),
        lambda path: FinishedWindows(path, jobs.AVAILABILITY_SCHEMA)),
    "top_words": WindowReport(
        "review", ("listing_id", "word"), lambda reviews, listings: jobs.word_window_updates(reviews, delay=None),
        lambda path: FinishedWindows(path, TOP_WORDS_SCHEMA, jobs.top_words_from_counts)),
    "top_city": WindowReport(
        "review", ("month", "city"), lambda reviews, listings: jobs.city_month_window_updates(reviews, listings, delay=None),
        RunningLeaderTable),
}


class PublishedWindows:
    """The tables of one report: ``finished`` windows and ``provisional`` ones."""

    def __init__(self, report: str, job: FeedJob):
        self.report = REPORTS[report]
        self.job = job
        self.table = self.report.table(job.results)

    def start(self, spark: SparkSession, listings: DataFrame, landing: FeedJob | None = None, trigger: dict | None = None,
              delay: str = jobs.WATERMARK):
        """Start publishing from the landed feed (of ``landing``, or the job's own)."""
        messages = jobs.arriving_stream(spark, landing or self.job, self.report.kind, delay)
        return self.table.start(self.report.counts(messages, listings), f"{self.job.checkpoint}/windows", trigger,
                                state_partitions=spark.sparkContext.defaultParallelism)

    def finished(self, spark: SparkSession) -> DataFrame:
        """Rows of closed windows; these never change."""
        return self.table.read(spark)

    def provisional(self, spark: SparkSession) -> DataFrame:
        """Rows of open windows, as of the last micro-batch."""
        return self.table.provisional(spark, f"{self.job.checkpoint}/windows", self.report.keys)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows of the report so far."""
        return self.finished(spark).union(self.provisional(spark))


def publish_feed(spark: SparkSession, feed_path: str, report: str, listings: DataFrame, job: FeedJob,
                 files_per_batch: int | None = None) -> PublishedWindows:
    """Land a feed and publish one report from it, both to the feed's end; continues from the job's checkpoints."""
    jobs.land_feed(spark, feed_path, REPORTS[report].kind, job, files_per_batch)
    published = PublishedWindows(report, job)
    run_to_end(published.start(spark, listings))
    return published


def publish_from_shared_landing(spark: SparkSession, root: str, report: str) -> PublishedWindows:
    """Publish one report over the session's landing of its feed."""
    kind = REPORTS[report].kind
    landing = jobs.shared_landing(spark, table_path(root, f"{kind}_feed"), kind)
    published = PublishedWindows(report, jobs.new_feed_job(spark, f"published_{report}"))
    run_to_end(published.start(spark, Tables(spark, root).listings(), landing))
    return published


def window_summary(spark: SparkSession, name: str, published: PublishedWindows) -> DataFrame:
    """(report, window_start, rows, n, closed): how much each window holds and whether it is final."""
    def summed(rows: DataFrame, closed: bool) -> DataFrame:
        return rows.groupBy("window_start").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).select(
            F.lit(name).alias("report"), "window_start", "rows", "n", F.lit(closed).alias("closed"))

    return summed(published.finished(spark), True).union(summed(published.provisional(spark), False))


def run_publish_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three windowed reports; one row per report and window, with its state."""
    return reduce(DataFrame.union, [
        window_summary(spark, name, publish_from_shared_landing(spark, root, name)) for name in REPORTS])


def run_stream_availability(spark: SparkSession, root: str) -> DataFrame:
    """Open nights per 5-second window, month and listing type over the calendar feed."""
    return publish_from_shared_landing(spark, root, "availability").rows(spark)


def run_stream_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Per 100-second window and listing, the five most frequent non-stop words."""
    return publish_from_shared_landing(spark, root, "top_words").rows(spark)


def run_stream_top_city(spark: SparkSession, root: str) -> DataFrame:
    """Per 15-second window and month, the active city with the highest running total."""
    return publish_from_shared_landing(spark, root, "top_city").rows(spark)


def audit_leaders(spark: SparkSession, reviews: DataFrame, listings: DataFrame, leaders: DataFrame,
                  path: str) -> DataFrame:
    """The leader report in batch from all accepted reviews, however late they came.

    Windows and months where the streaming table ``leaders`` differs are
    written to ``path``.  The report is stored, since the caller reads it after
    the comparison.
    """
    audit = stored(jobs.running_leader_from_counts(jobs.city_month_window_updates(reviews, listings)))
    jobs.leader_differences(audit, leaders).write.mode("overwrite").parquet(path)
    return audit


def run_stream_top_city_audit(spark: SparkSession, root: str) -> DataFrame:
    """The leader report recomputed in batch, with its differences from the streaming table written beside it.

    The decoded messages are stored first, since Spark moves filters on decoded
    columns down to the payloads, where they parse each of them many times.
    """
    t = Tables(spark, root)
    messages = stored(decode_review_messages(t.review_feed()).select("ok", "listing_id", "ingest_ts", "date"))
    return audit_leaders(spark, messages.where("ok"), t.listings(),
                         run_stream_top_city(spark, root), f"{job_dir(spark, 'stream_top_city_audit', root)}/differences")
