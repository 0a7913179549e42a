"""Structured Streaming jobs over delivered log files.

* :func:`start_feed_ingest` reads delivered rows as a stream and merges each
  micro-batch with :func:`tunelog.streaming.merge.merge_feed_rows` in
  ``foreachBatch``. The micro-batch id is the store's batch number, and the
  store ignores a batch it already committed, so a restart from the
  checkpoint neither loses nor repeats a line.
* :func:`start_plays_by_country` keeps running plays per user country with a
  stateful streaming aggregation (deduplicating redelivered lines in state).
* :func:`start_watermarked_hourly_plays` counts plays per hour of play time,
  closing each hour once the watermark passes it and dropping later arrivals.

Snapshots and closed windows are written per micro-batch into
``<out>/batch=<id>``; a replayed batch finds its folder complete and skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelog import session
from tunelog.functions import fold_name, hour_of, log_user_id, parse_play_time, play_time_unreadable, utc_instant
from tunelog.schemas import FEED, RAW_LOG_FIELDS
from tunelog.streaming.merge import merge_feed_rows
from tunelog.streaming.store import FeedStore


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered rows (file_name, line_no, line, received_at) as a stream of Parquet files."""
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_feed_ingest(store: FeedStore, feed: DataFrame, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of ``feed`` into ``store`` (batch number = micro-batch id + 1)."""
    return _start(feed, lambda df, batch_id: merge_feed_rows(store, df, batch_id + 1), checkpoint)


def kept_feed_lines(feed: DataFrame) -> DataFrame:
    """Streaming: well-formed lines with a track key, redelivered ones included."""
    lines = feed.where(F.col("line") != "")
    parts = F.split(F.col("line"), "\t", -1)
    six = lines.where(F.size(parts) == 6).select(
        "file_name", "line_no", "received_at", *[F.get(parts, i).alias(n) for i, n in enumerate(RAW_LOG_FIELDS)]
    )
    return six.where(~play_time_unreadable("played_text") & (F.col("track_key") != ""))


def _snapshot_writer(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        path = f"{out.rstrip('/')}/batch={batch_id:09d}"
        if session.exists(df.sparkSession, f"{path}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(path)

    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame | None:
    done = [d for d in session.list_dirs(spark, out) if session.exists(spark, f"{out}/{d}/_SUCCESS")]
    return spark.read.parquet(f"{out}/{max(done)}") if done else None


def start_watermarked_hourly_plays(feed: DataFrame, out: str, checkpoint: str, allowance: str = "2 hours") -> StreamingQuery:
    """Plays per hour of play time; an hour closes when the watermark passes it, later lines are dropped."""
    timed = kept_feed_lines(feed).select("file_name", "line_no", parse_play_time("played_text").alias("played_at"))
    # The play time is zone-less UTC wall-clock; as an instant it carries the watermark. A redelivered
    # line has the same play time, so its deduplication state expires with the watermark too.
    hourly = (
        timed.where(F.col("played_at").isNotNull())
        .select("file_name", "line_no", utc_instant("played_at").alias("event_time"), hour_of("played_at").alias("hour"))
        .withWatermark("event_time", allowance)
        .dropDuplicates(["file_name", "line_no", "event_time"])
        # The UTC-aligned window and the zone-less hour name the same hour.
        .groupBy(F.window("event_time", "1 hour"), "hour")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select("hour", "plays")
    )
    return _start(hourly, _snapshot_writer(out), checkpoint, output_mode="append")
