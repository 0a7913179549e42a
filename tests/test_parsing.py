"""Readings of raw text fields, including unreadable and odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tunelog.functions import (
    age_unreadable,
    fold_name,
    log_user_id,
    parse_age,
    parse_play_time,
    parse_signup_date,
    profile_user_id,
    signup_date_unreadable,
    utc_micros,
)


def values(spark, col, data, dtype="string"):
    df = spark.createDataFrame([(d,) for d in data], f"v {dtype}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_play_times(spark):
    got = values(spark, parse_play_time, ["2009-05-04T23:08:57Z", "2009-02-30T00:00:00Z", "2009-04-05 21:13:09",
                                           "2009-5-4T23:08:57Z", "2009-03-29T02:30:00Z", "", None, "2009-05-04T24:00:00Z"])
    assert got == [dt.datetime(2009, 5, 4, 23, 8, 57), None, None, None, dt.datetime(2009, 3, 29, 2, 30), None, None, None]


def test_play_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert values(spark, parse_play_time, ["2009-03-29T02:30:00Z"]) == [dt.datetime(2009, 3, 29, 2, 30)]
        assert values(spark, lambda c: utc_micros(parse_play_time(c)), ["1970-01-01T01:00:00Z"]) == [3_600_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_signup_dates(spark):
    got = values(spark, parse_signup_date, ["Aug 3, 2006", "Aug 13, 2006", "Feb 30, 2007", "2006-08-13", "Sept 4, 2006", "aug 3, 2006", "", None])
    assert got == [dt.date(2006, 8, 3), dt.date(2006, 8, 13), None, None, None, None, None, None]
    assert values(spark, signup_date_unreadable, ["Feb 30, 2007", "", "Aug 3, 2006"]) == [True, False, False]


def test_ages(spark):
    assert values(spark, parse_age, ["27", "0", "", "+5", "-3", " 12", "x", "109"]) == [27, 0, None, 5, -3, None, None, 109]
    assert values(spark, age_unreadable, ["27", "", " 12", "x"]) == [False, False, True, True]


def test_user_id_rules(spark):
    keys = ["user_000042", "user_1000042", "", "user_abc123", None]
    assert values(spark, log_user_id, keys) == [42, 42, None, None, None]
    assert values(spark, profile_user_id, keys) == [42, 1000042, None, None, None]


def test_fold_name(spark):
    # Case and accents fold away; spaces and other characters still count.
    got = values(spark, fold_name, ["Beyoncé", "BEYONCE", "Straße", "The  Band ", "Mörul", None])
    assert got == ["beyonce", "beyonce", "strasse", "the  band ", "morul", None]
