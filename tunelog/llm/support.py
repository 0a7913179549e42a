"""Helpers shared by the corpus operators: bounded Arrow slices and membership masks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
MASK_BITS = 1 << 26
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bounded(docs: DataFrame) -> DataFrame:
    """``docs``, with its session told to send Python workers batches of a few MB.

    The default counts rows, so ten thousand long texts would travel at once. A session
    that sets its own limit keeps it.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, str(4 * SLICE_BYTES))
    return docs


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of ``text``, one longer value at most beyond it.

    After each batch, memory that Arrow and the C library hold but no longer use goes back to the system.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        for start, end in pairwise([0, *np.flatnonzero(np.diff(part)) + 1, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The values of a string column, NULL as the empty string."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def text_udf(compute: Callable[[pa.Array], pa.Array], kind: str) -> Callable[..., Column]:
    """A column function over whole texts that holds about ``SLICE_BYTES`` of them at a time."""

    @F.arrow_udf(kind)
    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.concat_arrays([compute(part.column(0)) for part in slices([batch], "text")] or [compute(column)])

    return run


def membership_mask(hashes: DataFrame, column: str, bits: int = MASK_BITS) -> np.ndarray:
    """A bitmap of ``bits`` bits with the bit of every 64-bit hash in ``column`` set.

    It is a one-hash Bloom filter: its size is fixed (8 MB by default), whatever
    the number of hashes. A clear bit proves absence, so rows that miss it can
    skip a shuffle; rows that hit it must still be compared exactly.
    """
    place = F.pmod(F.col(column), F.lit(bits))
    words = (
        hashes.select((place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
        .toArrow()
    )
    mask = np.zeros(bits // 64, np.int64)
    mask[words["word"].to_numpy()] = words["mask"].to_numpy()
    return mask.view(np.uint64)


def masked(mask: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each int64 hash may be among those of the mask."""
    place = hashes % np.int64(len(mask) * 64)
    return (mask[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
