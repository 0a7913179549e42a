"""Similar artists, recommendations and the credits of tracks without an artist key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

CUTOFF = dt.datetime(2009, 1, 1)


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_latest_version_before_a_time(spark, width):
    from tunelog.operators.asof import latest_before

    # Made-up versions of two keys, and the times asked for.
    versions = spark.createDataFrame([(1, 0, "a"), (1, 10, None), (1, 20, "c"), (2, 15, "d")], "k long, at long, v string")
    rows = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate([(1, -1), (1, 0), (1, 9), (1, 10), (1, 99), (2, 14), (2, 40), (3, 5)])], "k long, at long, row long")
    got = {r.row: r.latest and r.latest.v for r in latest_before(rows, versions, "k", "at", width).collect()}
    assert got == {0: None, 1: "a", 2: "a", 3: None, 4: "c", 5: None, 6: "d", 7: None}
    known = {r.row for r in latest_before(rows, versions, "k", "at", width).where(F.col("latest").isNotNull()).collect()}
    assert known == {1, 2, 3, 4, 6}
