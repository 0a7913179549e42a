"""Ids and predecessors must not depend on partitioning, splits or chunk width."""

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tunelog.operators.ordered import Spans, chunk_of, fitting_chunks, number_rows, previous_within


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_number_rows_matches_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 7).alias("seq")).where("seq % 5 <> 0").repartition(7)
    got = number_rows(df, "seq", "n", width=64)
    want = df.withColumn("n", F.row_number().over(W.orderBy("seq")).cast("long"))
    assert rows(got) == rows(want)


def test_number_rows_with_start_and_chunk(spark):
    df = spark.createDataFrame([(t, f, n) for t in range(5) for f in "ba" for n in (2, 1)], "t long, f string, n long")
    got = number_rows(df, ["t", "f", "n"], "id", start=101, chunk=F.floor(F.col("t") / 2))
    ordered = sorted((r.t, r.f, r.n, r.id) for r in got.collect())
    assert [r[3] for r in ordered] == list(range(101, 121))


@pytest.mark.parametrize("width", [1, 3, 1 << 18])
def test_previous_within_brute_force(spark, width):
    data = [(s, k, v) for s, k, v in [(1, "a", 10), (2, "b", 20), (4, "a", 11), (5, None, 1), (9, "a", 12),
                                      (10, "b", 21), (11, None, 2), (30, "a", 13)]]
    df = spark.createDataFrame(data, "seq long, k string, v long").repartition(3)
    got = {r.seq: (r.previous_seq, r.previous_v) for r in previous_within(df, ["k"], "seq", ["v"], width=width).collect()}
    last = {}
    for s, k, v in data:
        assert got[s] == last.get(k, (None, None))
        last[k] = (s, v)
    glob = {r.seq: r.previous_seq for r in previous_within(df, [], "seq", [], width=width).collect()}
    seqs = [d[0] for d in data]
    assert glob == {s: (seqs[i - 1] if i else None) for i, s in enumerate(seqs)}


def scattered(spark):
    """Made-up order values: a crowded stretch, values a million apart, and one far beyond."""
    crowded = spark.range(0, 30_000).select((F.col("id") - 500).alias("seq"))
    apart = spark.range(1, 60_001).select((F.col("id") * 1_000_000).alias("seq"))
    return crowded.union(apart).union(spark.range(1).select(F.lit(1 << 60).alias("seq"))).repartition(5)


def test_scattered_values_make_even_chunks(spark):
    df = scattered(spark)
    spans = fitting_chunks(df, "seq")
    assert isinstance(spans, Spans)
    chunks = df.groupBy(chunk_of(F.col("seq"), spans).alias("chunk")).agg(F.count("*").alias("n"), F.min("seq"), F.max("seq"))
    found = sorted(tuple(r) for r in chunks.collect())
    assert 10 <= len(found) <= 300 and max(n for _, n, _, _ in found) <= 10_000
    assert all(before[3] < after[2] for before, after in zip(found, found[1:], strict=False))
    got = number_rows(df, "seq", "n", spans).orderBy("seq").collect()
    assert [r.n for r in got] == list(range(1, 90_002))


def test_close_values_need_only_a_width(spark):
    assert isinstance(fitting_chunks(spark.range(100_000), "id"), int)
    assert isinstance(fitting_chunks(spark.range(0), "id"), int)
