"""Hourly plays over a stream: an hour is reported once, when the watermark has passed it."""

import datetime as dt

from tunelog.session import fresh_dir
from tunelog.streaming.ingest import FEED
from tunelog.streaming.jobs import watermarked_hourly_plays


def test_hours_close_behind_the_watermark(spark):
    landing = fresh_dir(spark, "test-hours")
    # Made-up deliveries of (file, line number, play time), one stream batch each.
    deliveries = [
        [("a", 1, "10:05"), ("a", 2, "10:50"), ("a", 3, "11:30")],
        [("a", 1, "10:05"), ("b", 1, "10:30"), ("b", 2, "20:00")],  # one line again, one late but within two hours
        [("c", 2, "22:30")],  # the batch in which the first hours close
        [("c", 1, "10:45")],  # too late
    ]
    for n, lines in enumerate(deliveries):
        rows = [
            (file, line, f"user_000001\t2010-01-05T{at}:00Z\ta\tArtist\tt\tTitle", dt.datetime(2010, 1, 6))
            for file, line, at in lines
        ]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{landing}/{n}")
    got = watermarked_hourly_plays(spark, f"{landing}/*", "2 hours", 1).collect()
    assert sorted((r.hour.hour, r.plays) for r in got) == [(10, 3), (11, 1)]
