"""Staging, resuming, publishing to a catalog and over JDBC, and the feed merge."""

import datetime as dt
import uuid

import pytest
from tunelog import queries
from tunelog.session import fresh_dir
from tunelog.sources import staging


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staged_names_keep_quotes_and_spaces(spark):
    # Made-up names with an unbalanced quote and edge spaces.
    df = spark.createDataFrame([(1, " a", '"Canción', None)], "track_id long, track_key string, track_name string, artist_id long")
    path = fresh_dir(spark, "test-stage")
    staging.write_staged(df, path)
    from tunelog.schemas import TRACKS

    assert rows(staging.read_staged(spark, path, TRACKS)) == [(1, " a", '"Canción', None)]


def test_staged_rows_of_nulls_come_back(spark):
    from tunelog.schemas import USERS

    df = spark.createDataFrame([(None,) * 5, (1, "f", 30, "Peru", dt.date(2006, 1, 2))], USERS)
    path = fresh_dir(spark, "test-stage")
    staging.write_staged(df, path)
    assert staging.read_staged(spark, path, USERS).count() == 2
