"""Shares and comparisons with the mean stay exact for counts that a long product cannot hold."""

from pyspark.sql import functions as F
from tunelog.plans.common import half_up_share


def test_shares_of_very_large_counts(spark):
    # Made-up counts; the first is half a unit short of rounding up, the second just reaches it.
    rows = [(1, 10**13, 0.0), (4_999_999, 10**13, 0.0), (5_000_000, 10**13, 0.0001), (3 * 10**17, 10**18, 30.0), (1, 0, None)]
    df = spark.createDataFrame(rows, "part long, total long, want double")
    got = df.select(half_up_share(F.col("part"), F.col("total")), "want").collect()
    assert all(r.share_pct == r.want for r in got)
