"""Plan checks: the hot paths stay in the JVM and filters reach the scan."""

import pytest
from tunelog import queries, session


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf0001):
    text = plan(queries.log_line_summary(spark, sf0001))
    assert "artist_name" not in text.split("ReadSchema")[1].split("\n")[0]


def test_repeated_lines_are_found_without_their_texts(spark, sf0001):
    text = plan(queries.repeated_scrobbles(spark, sf0001))
    assert not any("track_name" in line for line in text.splitlines() if "Window" in line or "Sort" in line)
