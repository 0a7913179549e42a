"""Counting how often a job reads its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def counted(df: DataFrame):
    """``df`` and an accumulator of the rows that jobs have read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read
