"""Reviews matched to their listings while new listings keep arriving.

A stream joined to a fixed listings table loses the reviews of listings that
appear later.  Here both arrive in one stream.  Reviews of unknown listings are
kept waiting; when a dump brings new listing ids, only these are joined with the
waiting reviews.  An id becomes new once, so each review is matched once.

All tables carry the micro-batch that wrote them and a batch only reads those
of earlier ones, so a batch retried after a restart repeats its own result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.ids import digit_id
from staylens.sources.tables import LISTINGS_SCHEMA
from staylens.streaming.sinks import BATCH, BatchLog, read_if_written, run_to_end

KNOWN = "listing_id bigint, last_scraped string, city string"
WAITING = "msg_id bigint, listing_id bigint"
MATCHED = "msg_id bigint, listing_id bigint, city string, waited boolean"


def latest_city(listings: DataFrame) -> DataFrame:
    """One row per listing id: the latest ``last_scraped`` (null earliest) and its city, the smallest if several."""
    days = listings.groupBy("listing_id", "last_scraped").agg(F.min("city").alias("city"))
    return days.groupBy("listing_id").agg(F.max(F.struct("last_scraped", "city")).alias("latest")).select(
        "listing_id", "latest.*")


class FollowedListings:
    """Tables of a running match under ``path``: known listings, waiting and matched reviews."""

    def __init__(self, path: str, merge_every: int = 50):
        self.known_path = f"{path.rstrip('/')}/known"
        self.waiting = BatchLog(f"{path.rstrip('/')}/waiting", WAITING, merge_every)
        self.matched = BatchLog(f"{path.rstrip('/')}/matched", MATCHED, merge_every)

    def known(self, spark: SparkSession, before: int) -> DataFrame:
        """The latest row per listing as left by the batches before one; a table is written per arrived dump."""
        tables = read_if_written(spark, self.known_path, f"{KNOWN}, {BATCH} bigint")
        last = tables and tables.where(F.col(BATCH) < before).agg(F.max(BATCH)).first()[0]
        if last is None:
            return spark.createDataFrame([], KNOWN)
        return tables.where(F.col(BATCH) == last).drop(BATCH)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark, df = df.sparkSession, df.persist()
        messages, dump = df.where("msg_id IS NOT NULL").select("msg_id", "listing_id"), df.where("msg_id IS NULL")
        known = self.known(spark, batch_id)
        late = None
        if not dump.isEmpty():
            new = latest_city(dump.select("listing_id", "last_scraped", "city")).join(known, "listing_id", "left_anti")
            late = self.waiting.read(spark, before=batch_id).join(new, "listing_id")
            path = f"{self.known_path}/{BATCH}={batch_id}"
            latest_city(known.unionByName(dump.select(*known.columns))).write.mode("overwrite").parquet(path)
            known = spark.read.schema(KNOWN).parquet(path)
        found = messages.join(known, "listing_id").withColumn("waited", F.lit(False))
        if late is not None:
            found = found.unionByName(late.withColumn("waited", F.lit(True)))
        self.matched.append(found.select("msg_id", "listing_id", "city", "waited"), batch_id)
        self.waiting.append(messages.join(known, "listing_id", "left_anti").select("msg_id", "listing_id"), batch_id)
        df.unpersist()

    def start(self, reviews: DataFrame, listings: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start matching accepted ``reviews`` with ``listings``, both streams.

        Listings of a micro-batch count as arrived before its reviews."""
        no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")
        messages = reviews.select("msg_id", "listing_id", no_text.alias("last_scraped"), no_text.alias("city"))
        dumps = listings.select(no_id.alias("msg_id"), digit_id("id").alias("listing_id"), "last_scraped", "city")
        return (messages.unionByName(dumps.where("listing_id IS NOT NULL")).writeStream
                .option("checkpointLocation", checkpoint).foreachBatch(self.write_batch)
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """All matched reviews: (msg_id, listing_id, city, waited)."""
        return self.matched.read(spark)


def follow_listings(spark: SparkSession, reviews: DataFrame, listings_folder: str, path: str, checkpoint: str) -> DataFrame:
    """Match everything that has arrived so far, going on from the checkpoint; return all matched reviews."""
    followed = FollowedListings(path)
    run_to_end(followed.start(reviews, spark.readStream.schema(LISTINGS_SCHEMA).parquet(listings_folder), checkpoint))
    return followed.read(spark)
