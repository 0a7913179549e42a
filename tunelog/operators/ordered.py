"""Operators that depend on row order without funnelling rows into one task.

The log's ids and "previous line" relations follow an order column (``seq``).
A global ``row_number()`` or ``lag()`` over an unpartitioned window would move
the whole table into a single task, and a window partitioned by a hot key
(one user may hold a third of all lines) does the same for that key. Both
operators here cut the order column into chunks instead, of a fixed width or,
where its values lie far apart, between quantiles (:class:`Spans`):

* the heavy per-row work (row_number / lag) runs per chunk, so no task holds
  more than a chunk's order values;
* only a per-chunk summary (one row per chunk) is ordered globally, and it is
  a few thousand rows even for a trillion-row table;
* that summary is joined back on the chunk id, which the rows are already
  partitioned by, so the fact table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Default chunk width in order values. Each chunk is sorted inside one task,
# so it bounds per-task memory; the number of chunks bounds the summary table.
DEFAULT_WIDTH = 1 << 18


def chunk_width(span: int | None, parallelism: int, lo: int = 1 << 12, hi: int = 1 << 22) -> int:
    """A chunk width that gives every core a few chunks, clamped to [lo, hi]."""
    if not span or span <= 0:
        return lo
    return int(min(hi, max(lo, span // max(1, 4 * parallelism) + 1)))


@dataclass(frozen=True)
class Spans:
    """Chunks for order values that are spread unevenly or far apart.

    Each span starts at a quantile and is cut into ``parts`` chunks of equal width, so
    a crowded stretch gets narrow chunks and an empty one wide chunks.
    """

    limits: tuple[int, ...]  # ascending; the last one ends the last span
    parts: int

    def chunk(self, order: Column) -> Column:
        def within(span: int) -> Column:
            start, end = self.limits[span : span + 2]
            width = -(-(end - start) // self.parts)
            return F.floor((order - F.lit(start)) / F.lit(width)) + F.lit(span * self.parts)

        def search(low: int, high: int) -> Column:
            if high - low == 1:
                return within(low)
            middle = (low + high) // 2
            return F.when(order < F.lit(self.limits[middle]), search(low, middle)).otherwise(search(middle, high))

        return search(0, len(self.limits) - 1).cast("long")


def chunk_of(order: Column, width: int | Spans) -> Column:
    """The chunk of an order value; it never decreases as the value grows."""
    return width.chunk(order) if isinstance(width, Spans) else F.floor(order / F.lit(width)).cast("long")


def fitting_chunks(df: DataFrame, order_col: str, spans: int = 64) -> int | Spans:
    """Chunks of ``order_col`` (unique whole numbers) that suit the number of rows and how they are spread.

    Where values follow each other closely, a width does. If most chunks of that
    width would be nearly empty, limits are taken from the column's quantiles.
    """
    order = F.col(order_col)
    rows, first, last = df.agg(F.count(F.lit(1)), F.min(order), F.max(order)).first()
    width = chunk_width(rows, df.sparkSession.sparkContext.defaultParallelism)
    if first is None or last - first <= 4 * max(rows, width):
        return width
    shares = [i / spans for i in range(1, spans)]
    inner = df.agg(F.percentile_approx(order, shares, F.lit(100 * spans))).first()[0]
    limits = sorted({first, *inner, last + 1})
    return Spans(tuple(limits), -(-rows // (width * spans)))


def number_rows(
    df: DataFrame,
    order_col: str | Sequence[str],
    id_col: str,
    width: int | Spans = DEFAULT_WIDTH,
    start: int | Column = 1,
    chunk: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ascending order of ``order_col``.

    ``order_col`` is one column (unique, non-NULL, numeric: it is cut into
    chunks of ``width`` values, or as :class:`Spans` say) or several columns with an explicit ``chunk``
    expression that never decreases along that order (for example the arrival
    hour of an arrival-time order). Ids have no gaps and do not depend on how
    the input is split into files or partitions. ``start`` may be a column
    (a scalar subquery such as ``max(id) + 1``). Where ``df`` is costly, ``counted`` may be
    cheaper rows with the same order values, for counting the chunks.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    bucket = "__chunk"
    local = "__local"
    if chunk is None:
        chunk = chunk_of(F.col(order[0]), width)
    chunked = df.withColumn(bucket, chunk)
    numbered = chunked.withColumn(local, F.row_number().over(W.partitionBy(bucket).orderBy(*order)))
    # Counted with a map-side partial aggregate: only one row per chunk and task is shuffled.
    sizes = (chunked if counted is None else counted.withColumn(bucket, chunk)).groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    # The chunk summary is one row per chunk; a global running sum over it is cheap.
    offsets = sizes.select(
        bucket,
        (F.sum("__n").over(W.orderBy(bucket).rowsBetween(W.unboundedPreceding, -1))).alias("__offset"),
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, bucket, "left")
        .withColumn(
            id_col,
            (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local) + first - F.lit(1)).cast("long"),
        )
        .drop(bucket, local, "__offset")
    )


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "previous_",
    width: int | Spans = DEFAULT_WIDTH,
    chunk: Column | None = None,
) -> DataFrame:
    """Add the order value(s) and ``value_cols`` of each row's predecessor in its key group.

    The predecessor is the row with the same ``keys`` and the greatest smaller
    order, where the order is one unique numeric column or several columns
    that together are unique within a group (then pass ``chunk``, an
    expression that never decreases along that order). With no keys, the whole
    table is one group. Adds ``prefix + c`` for each order and value column,
    NULL for a group's first row. A hot key is spread over its chunks.
    """
    keys = list(keys)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    bucket = "__chunk"
    carried = [*order, *[c for c in value_cols if c not in order]]
    if chunk is None:
        chunk = chunk_of(F.col(order[0]), width)
    chunked = df.withColumn(bucket, chunk)
    part = [*keys, bucket]
    in_chunk = W.partitionBy(*part).orderBy(*order)
    with_lag = chunked.select(
        "*",
        *[F.lag(c).over(in_chunk).alias(prefix + c) for c in carried],
        F.row_number().over(in_chunk).alias("__rn"),
    )
    # Last row of every (group, chunk): what the next chunk's first row looks back to.
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.struct(*order))
    tails = chunked.groupBy(*part).agg(last.alias("__tail"))
    tails = tails.select(
        *keys,
        bucket,
        F.lag("__tail").over(W.partitionBy(*keys).orderBy(bucket)).alias("__before"),
    )
    joined = with_lag.alias("r").join(
        tails.alias("t"),
        [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys] + [F.col(f"r.{bucket}") == F.col(f"t.{bucket}")],
        "left",
    )
    first_in_chunk = F.col("r.__rn") == 1
    out: list[Column] = [F.col(f"r.{c}") for c in df.columns]
    for c in carried:
        out.append(
            F.when(first_in_chunk, F.col(f"t.__before.{c}")).otherwise(F.col(f"r.{prefix}{c}")).alias(prefix + c)
        )
    return joined.select(*out)
