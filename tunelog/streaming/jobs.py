"""Streaming jobs end to end: publish the base tables, run a stream to completion, read the result.

Each job takes the raw-table folder (for the base tables built from the
original log and the profiles) and a feed source (a folder or glob of
delivered-rows Parquet files). Streams run with an available-now trigger, so
they process what has been delivered and stop; run again later, they resume
from their checkpoints.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog import session
from tunelog.functions import hour_of
from tunelog.model import tables_from_dir
from tunelog.plans.audience import plays_by_country
from tunelog.session import fresh_dir
from tunelog.streaming import ingest
from tunelog.streaming.merge import new_plays, publish_base
from tunelog.streaming.store import FeedStore


def run_ingest(spark: SparkSession, base_dir: str, feed_source: str, store_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None, publish: bool = True) -> FeedStore:
    """Publish the base tables (unless already there) and ingest the feed stream to its end."""
    store = FeedStore(spark, store_root)
    if publish and not store.has(0):
        publish_base(store, tables_from_dir(spark, base_dir, materialise=True, plays_read_once=True))
    feed = ingest.read_feed_stream(spark, feed_source, max_files_per_trigger)
    ingest.start_feed_ingest(store, feed, checkpoint).awaitTermination()
    return store


def ingest_feed_stream(spark: SparkSession, base_dir: str, feed_source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = fresh_dir(spark, "ingest")
    store = run_ingest(spark, base_dir, feed_source, f"{work}/store", f"{work}/checkpoint", max_files_per_trigger)
    return new_plays(store)


def streaming_top_tracks_by_listeners(spark: SparkSession, base_dir: str, feed_source: str, k: int = 15,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Top titles by distinct listeners among the feed's new plays, from the running pair state."""
    work = fresh_dir(spark, "ingest")
    store = run_ingest(spark, base_dir, feed_source, f"{work}/store", f"{work}/checkpoint", max_files_per_trigger)
    pairs = store.read("title_listeners").where(F.col("batch") >= 1)
    # A listener's pairs with one title may come from several batches.
    grouped = pairs.groupBy("title_key").agg(
        F.min("track_name").alias("track_name"), F.count_distinct("user_id").alias("listeners")
    )
    return grouped.orderBy(F.desc("listeners"), F.asc_nulls_last("track_name")).limit(k).select("track_name", "listeners")


def feed_hourly_plays(spark: SparkSession, base_dir: str, feed_source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays and distinct listeners per hour of play time over the feed's new plays."""
    plays = ingest_feed_stream(spark, base_dir, feed_source, max_files_per_trigger)
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(hour_of("played_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


def streaming_plays_by_country(spark: SparkSession, base_dir: str, feed_source: str,
                               max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """Plays per user country among the feed's new plays; ``work`` of an earlier run is resumed."""
    work = work or fresh_dir(spark, "country")
    store = run_ingest(spark, base_dir, feed_source, f"{work}/store", f"{work}/checkpoint", max_files_per_trigger)
    base = tables_from_dir(spark, base_dir)
    return plays_by_country(replace(base, plays=new_plays(store)))


def watermarked_hourly_plays(spark: SparkSession, feed_source: str, allowance: str = "2 hours",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    work = fresh_dir(spark, "hourly")
    feed = ingest.read_feed_stream(spark, feed_source, max_files_per_trigger)
    ingest.start_watermarked_hourly_plays(feed, f"{work}/out", f"{work}/checkpoint", allowance).awaitTermination()
    out = f"{work}/out"

    if not session.list_dirs(spark, out):
        return spark.createDataFrame([], "hour timestamp_ntz, plays bigint")
    return spark.read.parquet(out).select("hour", "plays")
