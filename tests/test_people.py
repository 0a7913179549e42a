"""Purging people from the sources, releasing data anonymously, returning listeners and recovered plays."""

import datetime as dt
from collections import Counter

import pytest

from tunelog import queries
from tunelog.plans import privacy, returning
from tunelog.session import fresh_dir
from tunelog.sources.tables import read_table


def digits(text):
    return int(text) if text.isascii() and text.isdigit() else None


def test_nobody_purged_remains(spark, sf0001):
    target = fresh_dir(spark, "test-purged")
    found = {r.table_name: (r.removed, r.remaining) for r in queries.purge_people_from_sources(spark, sf0001, target).collect()}
    asked = {r.target_key for r in read_table(spark, sf0001, "erasures").where("target_kind = 'user'").collect()} - {""}
    ids = {digits(k[5:]) for k in asked} - {None}

    def theirs(name, row):
        key = row["line"].split("\t")[0] if name == "scrobble_feed" else row["user_key"]
        return key != "" and (key in asked or digits(key[-6:] if name.startswith("scrobble") else key[5:]) in ids)

    for name, counts in found.items():
        old = [r for r in read_table(spark, sf0001, name).collect()]
        stay = Counter(tuple(r) for r in old if not theirs(name, r))
        assert counts == (len(old) - stay.total(), stay.total())
        assert Counter(map(tuple, read_table(spark, target, name).collect())) == stay
    assert found["scrobbles"][0] > 0
    again = queries.purge_people_from_sources(spark, target)
    assert {r.removed for r in again.collect()} == {0}


def test_groups_count_rows_that_are_there_already(spark):
    users = spark.createDataFrame([(i, "f", 20, "Peru") for i in range(5)] + [(9, "f", 20, None), (10, None, None, None)],
                                  "user_id long, gender string, age_band int, country string")
    found = {r.user_id: (r.gender, r.age_band, r.country) for r in privacy.hide_in_groups(users, 5).collect()}
    assert found[0] == ("f", 20, "Peru") and found[9] == found[10] == (None, None, None)
