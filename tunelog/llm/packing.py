"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best-two-fit: a sequence is filled greedily with the longest piece that still
fits; then its smallest piece gives way to two unpacked pieces if together
they fill the larger gap more tightly. Only lengths matter for that, so the
plan is drawn up on the histogram of piece lengths, which never has more rows
than a sequence has tokens: a plan says how often to repeat each mix of
lengths. Tokenising, numbering the pieces of a length and looking their places
up run on Spark.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tunelog import session
from tunelog.llm.byte_pairs import SPLIT, read_file
from tunelog.llm.support import bounded, slices, texts

CAPACITY = 2048
END_OF_TEXT = 0


class Mix(NamedTuple):
    """``copies`` sequences that each hold ``number`` pieces of each ``length``."""

    copies: int
    pieces: tuple[tuple[int, int], ...]


def best_two_fit(counts: np.ndarray) -> list[Mix]:
    """Plan sequences for ``counts[length]`` pieces of each length; the last index is the capacity."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    capacity = len(left) - 1
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free = left.copy()
        held: dict[int, int] = {}
        gap = capacity
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            length = int(fitting[-1])
            number = min(gap // length, int(free[length]))
            held[length] = number
            free[length] -= number
            gap -= number * length
        smallest = min(held)
        if gap and len(held) + held[smallest] > 2:
            room = gap + smallest
            largest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:room])
            second = largest[room - first]
            fits = (second > 0) & ((first != second) | (free[first] > 1))
            total = np.where(fits, first + second, 0)
            if total.size and total.max() > smallest:
                best = int(total.argmax())
                held[smallest] -= 1
                for length in (int(first[best]), int(second[best])):
                    held[length] = held.get(length, 0) + 1
                held = {length: number for length, number in held.items() if number}
        copies = min(int(left[length]) // number for length, number in held.items())
        for length, number in held.items():
            left[length] -= copies * number
        plan.append(Mix(copies, tuple(sorted(held.items(), reverse=True))))
    return plan


def places(plan: list[Mix]) -> dict[str, np.ndarray]:
    """The plan as a lookup table: which pieces of a length, by number, go where."""
    rows, used, sequence = [], {}, 0
    for mix in plan:
        offset = 0
        for length, number in mix.pieces:
            start = used.get(length, 0)
            rows.append((length, start, sequence, number, offset))
            used[length] = start + number * mix.copies
            offset += number * length
        sequence += mix.copies
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "start", "sequence", "number", "offset"), columns, strict=True))


@lru_cache(maxsize=2)
def encoding(tokenizer: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file (JSON)."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    special = {t["content"] for t in json.loads(tokenizer)["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in vocabulary.items() if entry not in special}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(length: int, capacity: int) -> list[int]:
    """Where a document's pieces end: only longer ones are cut, and the first piece takes the remainder."""
    return [*range(length % capacity or capacity, length, capacity), length]


def tokenised_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise whole texts, end each with the id 0, and cut those longer than ``capacity``.

    Returns ``id_col``, piece (from 0), start, length, ids_crc32 and, with
    ``with_ids``, ids. A NULL text counts as empty: one piece with the closing id.
    """
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(tokenizer.value)
        for batch in slices(batches, text_col):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(texts(batch, text_col)):
                tokens = np.append(encoder.encode_to_numpy(text), END_OF_TEXT).astype("<u4")
                begin = 0
                for number, end in enumerate(cut(len(tokens), capacity)):
                    rows.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(tokens[begin:end].tobytes()))
                    ids.append(tokens[begin:end].astype(np.int32) if with_ids else None)
                    begin = end
            columns = {
                id_col: batch.column(id_col).take(pa.array(rows, pa.int32())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    return narrow.mapInArrow(run, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read more than once, so pass stored rows. Pieces of a length are
    numbered within hashed chunks, so a length that most pieces have is spread over tasks.
    Pieces that are equal in ``order`` may swap places. An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[row["length"]] = row["count"]
    table = places(best_two_fit(counts))
    shift = 40
    keys = (table["length"] << shift) + table["start"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        own = np.searchsorted(keys, (length.to_numpy() << shift) + number.to_numpy(), "right") - 1
        copy, turn = np.divmod(number.to_numpy() - table["start"][own], table["number"][own])
        return pd.DataFrame(
            {"sequence_id": table["sequence"][own] + copy, "offset": table["offset"][own] + turn * length.to_numpy()}
        )

    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = pieces.withColumn("__chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    group = W.partitionBy("length", "__chunk")
    before = W.partitionBy("length").orderBy("__chunk").rowsBetween(W.unboundedPreceding, -1)
    sizes = chunked.groupBy("length", "__chunk").agg(F.count("*").alias("__n"))
    offsets = sizes.select("length", "__chunk", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    numbered = chunked.withColumn("__number", F.row_number().over(group.orderBy(*order)) - 1)
    placed = numbered.join(offsets, ["length", "__chunk"]).withColumn(
        "__place", place("length", F.col("__number") + F.col("__before"))
    )
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its sequence and offset there."""
    pieces = session.materialise(tokenised_pieces(docs, tokenizer_path, id_col, text_col, capacity, with_ids), "pieces")
    return pack(pieces, [id_col, "piece", "ids_crc32"], capacity)
