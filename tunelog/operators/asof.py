"""As-of lookups: the version of a thing that was current at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WEEK_MICROS = 7 * 86_400_000_000


def latest_before(rows: DataFrame, versions: DataFrame, key: str, at: str, width: int = WEEK_MICROS) -> DataFrame:
    """Add ``latest`` to ``rows``: the newest version of the same ``key`` whose ``at`` is not after the row's.

    ``latest`` is a struct of the versions' other columns, NULL where there is no
    version yet. ``at`` is a whole number in both inputs, and versions are unique
    in (key, at). Rows and versions are ordered together within spans of
    ``width``, and only the last version of each span is carried on to later
    ones, so a key with very many rows is spread over its spans.
    """
    carried = [c for c in rows.columns if c not in (key, at)]
    found = F.struct(*[c for c in versions.columns if c not in (key, at)])
    held = rows.select(key, at, F.struct(*carried).alias("__row"))
    given = versions.select(key, at, found.alias("latest"))
    both = held.unionByName(given, allowMissingColumns=True).withColumn(
        "__span", F.floor(F.col(at) / F.lit(width)).cast("long")
    )
    is_row = F.col("__row").isNotNull()
    # At equal times the version comes first, so it counts for the row.
    so_far = W.partitionBy(key, "__span").orderBy(at, is_row).rowsBetween(W.unboundedPreceding, 0)
    within = both.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where(is_row)
    ends = both.groupBy(key, "__span").agg(
        F.max_by("latest", F.when(F.col("latest").isNotNull(), F.col(at))).alias("__end")
    )
    earlier = W.partitionBy(key).orderBy("__span").rowsBetween(W.unboundedPreceding, -1)
    before = ends.select(key, "__span", F.last("__end", ignorenulls=True).over(earlier).alias("__before"))
    return within.join(before, [key, "__span"]).select(
        key, at, "__row.*", F.coalesce("latest", "__before").alias("latest")
    )
