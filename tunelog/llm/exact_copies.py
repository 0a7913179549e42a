"""Exact duplicates, found with counting quotient filters and confirmed byte by byte.

Each task turns the fingerprints of its rows into a counting quotient filter:
per quotient, the sorted remainders and how often each occurred. Filters merge
without loss by merging the sorted remainders and adding the counts. Only rows
whose fingerprint counts more than one can have a copy. These alone are
shuffled with their text and grouped by its bytes, so a collision of
fingerprints never joins different texts. Texts are equal up to the case of A-Z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.support import MASK_BITS, bounded, masked, membership_mask, slices, text_udf

LEAST_BITS, MOST_BITS = 10, 30  # of a quotient
GROUP_ROWS = 1 << 17  # rows whose fingerprints share a quotient, on average at most
BATCH_QUOTIENTS = 1024


def normalised(column: pa.Array) -> pa.Array:
    """Texts as they are compared: A-Z in lower case, NULL as empty."""
    return pc.ascii_lower(pc.fill_null(column, ""))


def _digests(text: list[str]) -> list[bytes]:
    return [hashlib.sha256(t.encode()).digest() for t in text]


def _fingerprints(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), "<i8")


def digest_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, text_sha256 of the normalised text and its 64-bit fingerprint."""
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            digests = _digests(normalised(batch.column(text_col)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([d.hex() for d in digests]), pa.array(_fingerprints(digests))],
                [id_col, "text_sha256", "fingerprint"],
            )

    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, text_sha256 string, fingerprint long")


def quotient_bits(rows: int) -> int:
    """Leading bits that make up the quotient, so that the part of a filter merged at once does not grow with the rows."""
    return min(MOST_BITS, max(LEAST_BITS, (-(-rows // GROUP_ROWS) - 1).bit_length()))


def build_filters(fingerprints: DataFrame, bits: int) -> DataFrame:
    """One counting quotient filter per task: a row (quotient, remainders, counts) for each of its quotients."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not values:
            return
        found, counts = np.unique(np.concatenate(values), return_counts=True)
        quotients = (found >> np.uint64(64 - bits)).astype(np.int32)
        remainders = found & np.uint64((1 << 64 - bits) - 1)
        starts = np.flatnonzero(np.diff(quotients, prepend=-1))
        ends = np.append(starts[1:], len(found))
        for at in range(0, len(starts), BATCH_QUOTIENTS):
            runs = list(zip(starts[at : at + BATCH_QUOTIENTS], ends[at : at + BATCH_QUOTIENTS], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(quotients[starts[at : at + BATCH_QUOTIENTS]]),
                    pa.array([remainders[start:end].tobytes() for start, end in runs], pa.binary()),
                    pa.array([counts[start:end].astype(np.int64).tobytes() for start, end in runs], pa.binary()),
                ],
                ["quotient", "remainders", "counts"],
            )

    return fingerprints.mapInArrow(run, "quotient int, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, bits: int) -> DataFrame:
    """Merge the filters and return the fingerprints that count more than one."""

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        remainders = np.concatenate([np.frombuffer(r, np.uint64) for r in part["remainders"]])
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in part["counts"]])
        order = np.argsort(remainders, kind="stable")  # the runs are sorted, so this merges them
        remainders, counts = remainders[order], counts[order]
        starts = np.flatnonzero(np.diff(remainders, prepend=~remainders[:1]))
        repeated = remainders[starts][np.add.reduceat(counts, starts) > 1]
        quotient = np.uint64(part["quotient"].iloc[0]) << np.uint64(64 - bits)
        return pd.DataFrame({"fingerprint": (repeated | quotient).view(np.int64)})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def possible_copy(docs: DataFrame, text_col: str, digests: DataFrame, mask_bits: int = MASK_BITS):
    """A column with the normalised bytes of texts that may have a copy, NULL for those that have none."""
    bits = quotient_bits(digests.count())
    filters = build_filters(digests.select("fingerprint"), bits)
    mask = membership_mask(repeated_fingerprints(filters, bits), "fingerprint", mask_bits)
    shared = docs.sparkSession.sparkContext.broadcast(mask)

    def suspect(column: pa.Array) -> pa.Array:
        text = normalised(column).to_pylist()
        hits = masked(shared.value, _fingerprints(_digests(text)))
        return pa.array([t.encode() if hit else None for t, hit in zip(text, hits, strict=True)], pa.binary())

    return text_udf(suspect, "binary")(F.col(text_col))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask_bits: int = MASK_BITS) -> DataFrame:
    """For every row, the row that stays of all rows with an equal text.

    Returns ``id_col``, keep_id (the largest id of the group), group_size, kept
    and text_sha256. NULL texts equal empty ones. A missing id loses to any
    other; rows that repeat the id that stays are all marked as kept. An empty
    table gives no rows. ``mask_bits`` sizes the bitmap that spares unique texts the
    shuffle; more bits spare more, results do not change.
    """
    digests = session.materialise(digest_rows(docs, id_col, text_col), "digests")
    suspects = docs.select(F.col(id_col), possible_copy(docs, text_col, digests, mask_bits).alias("bytes"))
    groups = (
        suspects.where(F.col("bytes").isNotNull())
        .groupBy("bytes")
        .agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    joined = digests.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col(id_col)).otherwise(F.col("keep_id"))
    return joined.select(
        id_col,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask_bits: int = MASK_BITS) -> DataFrame:
    """The rows of ``docs`` with all their columns, one for each text: that with the largest id.

    Of rows that repeat an id and a text, one stays. Columns must be of types that Spark can order.
    """
    digests = session.materialise(digest_rows(docs, id_col, text_col), "digests")
    marked = docs.withColumn("__bytes", possible_copy(docs, text_col, digests, mask_bits))
    row = F.struct(F.col(id_col).alias("__order"), *[F.col(f"`{c}`") for c in docs.columns])
    best = marked.where(F.col("__bytes").isNotNull()).groupBy("__bytes").agg(F.max(row).alias("__row"))
    return marked.where(F.col("__bytes").isNull()).select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(
        best.select(*[F.col(f"__row.`{c}`") for c in docs.columns])
    )
