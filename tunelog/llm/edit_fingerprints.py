"""Document fingerprints by randomised edit embedding.

A walk copies characters from a text to an output string. A random bit, shared
by all texts and drawn for each step and character, says whether to move on or
to copy the same character again. Two texts that differ by an edit fall back
into step after it, so their edit distance shows as a Hamming distance between
outputs. Long texts are cut into passages at places that the words themselves
choose, so an edit stays within its passage. A walk ends when its passage is used
up. Random places all along the outputs are sampled; per sample the smallest hashed value over all passages enters the
fingerprint, so the share of equal entries tells how alike two texts are.
Bands of entries find candidates, and the edit distance verifies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.support import bounded, slices, texts

SAMPLES = 64
PASSAGE = 32  # mean characters to a passage's end, once it has that many
LONGEST = 96
SYMBOLS = 256
PLACES = 4
STEPS = SAMPLES * PLACES  # of the longest walk; each of them is sampled
STRIDE = 32  # walks' lengths are rounded up to it, so that a small edit leaves the sampled places where they are
BAND = 2  # entries that candidates must share

_RANDOM = np.random.default_rng(2)
_MOVE = _RANDOM.integers(0, 2, (STEPS, SYMBOLS), np.int8)
# Places in the longest walk; a shorter one is sampled at the same shares of its length.
_SAMPLED = np.sort(_RANDOM.permutation(STEPS).reshape(SAMPLES, PLACES), axis=1)
_SCALE = _RANDOM.integers(0, 2**63, (SAMPLES, PLACES), np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST = _RANDOM.integers(0, 2**63, SAMPLES, np.uint64)


def _cuts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of all passages in concatenated texts that end at ``ends``."""
    hashed = codes.astype(np.uint64)
    window = hashed.copy()
    for back in range(1, 6):  # the last six characters decide
        window[back:] = window[back:] + hashed[:-back] * np.uint64(0x9E3779B97F4A7C15 >> back | 1)
    window = (window ^ window >> np.uint64(15)) * np.uint64(0xD6E8FEB86659FD93)
    chosen = np.flatnonzero((window >> np.uint64(40)) % np.uint64(PASSAGE) == 0) + 1
    begins = np.append(0, ends[:-1])
    within = chosen - begins[np.searchsorted(begins, chosen - 1, "right") - 1]
    starts = np.unique(np.concatenate([begins, chosen[within > 5]]))  # before that, another text would decide
    starts = starts[starts < len(codes)]
    sizes = np.diff(np.append(starts, len(codes)))
    parts = -(-sizes // LONGEST)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + inner * LONGEST


def embed(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The walks through whole passages, by length: indices of passages, and their outputs.

    Outputs have one row per step and one column per passage; 0 beyond a passage's end.
    """
    symbols = np.append((codes % (SYMBOLS - 1) + 1).astype(np.uint8), 0)
    walking, at, ends = np.arange(len(starts)), starts, np.append(starts[1:], len(codes))
    out = np.zeros((STEPS, len(starts)), np.uint8)
    for step in range(STEPS):
        copied = np.where(at < ends, symbols[at], 0)
        out[step] = copied
        move = _MOVE[step][copied]
        if step >= STEPS - LONGEST:  # a walk that is late copies each character left once
            move = move | (ends - at >= STEPS - step)
        at = np.minimum(at + move, ends)
        if (step + 1) % STRIDE == 0:
            done, left = np.flatnonzero(at == ends), np.flatnonzero(at < ends)
            if len(done):
                yield walking[done], out[: step + 1].take(done, axis=1)
                if not len(left):
                    return
                walking, at, ends = walking[left], at[left], ends[left]
                kept = np.zeros((STEPS, len(left)), np.uint8)
                kept[: step + 1] = out[: step + 1].take(left, axis=1)
                out = kept


def fingerprints(text: list[str]) -> np.ndarray:
    """One row of 16-bit entries per text; equal texts have equal rows, an empty text has zeros."""
    out = np.zeros((len(text), SAMPLES), np.uint16)
    some = [i for i, t in enumerate(text) if t]
    if not some:
        return out
    codes = np.frombuffer("".join(text[i] for i in some).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text[i]) for i in some])
    starts = _cuts(codes, ends)
    walks = list(embed(codes, starts))
    first = np.searchsorted(starts, np.append(0, ends[:-1]))
    for sample in range(SAMPLES):
        values = np.empty(len(starts), np.uint64)
        for passages, copied in walks:
            value = np.full(len(passages), _FIRST[sample])
            for place, scale in zip(_SAMPLED[sample] * len(copied) // STEPS, _SCALE[sample], strict=True):
                value = (value ^ copied[place]) * scale
                value ^= value >> np.uint64(32)
            values[passages] = value
        out[some, sample] = np.minimum.reduceat(values, first).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal entries."""
    return (a == b).mean(axis=-1)


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of ``following``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and fingerprint, an array of 64 numbers. NULL texts count as empty."""
    narrow = docs.select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = fingerprints(texts(batch, text_col)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(list(found), pa.list_(pa.int32()))], [id_col, "fingerprint"]
            )

    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, fingerprint array<int>")


def edit_distance(a: str, b: str, most: int) -> int | None:
    """Insertions, deletions and replacements from ``a`` to ``b``, or None if it takes more than ``most``.

    Follows each diagonal as far as equal characters lead, once per further edit.
    """
    reach = {0: -1}
    for edits in range(most + 1):
        further = {}
        for diagonal in range(-edits, edits + 1):
            i = 0 if edits == 0 else max(
                reach.get(diagonal, -2) + 1, reach.get(diagonal - 1, -2), reach.get(diagonal + 1, -2) + 1
            )
            i = min(i, len(a), len(b) - diagonal)
            if i < 0 or i + diagonal < 0:
                continue
            while i < len(a) and i + diagonal < len(b) and a[i] == b[i + diagonal]:
                i += 1
            if i == len(a) and i + diagonal == len(b):
                return edits
            further[diagonal] = i
        reach = further
    return None


def similar_documents(
    queries: DataFrame, docs: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents within ``most`` edits of a query's text: (query_id, ``id_col``, edits).

    Both frames have ``id_col`` and ``text_col``. Candidates agree on a band of sampled entries and
    differ in length by no more than the edits allow; their whole texts are then compared. With up to one edit in 40
    characters, over nine in ten matches are found, and nearly all in texts of 500 characters or more; a text
    with more edits is found less often. Equal texts are compared once. NULL and empty texts match nothing.

    Candidates travel as digests, and each band is parted by length, so a passage that many documents
    share brings together only those of like length.
    """
    cell = F.floor(F.col("size") / F.lit(most + 1))  # texts that may match lie in the same cell or the next

    def distinct_texts(frame: DataFrame) -> DataFrame:
        whole = frame.where(F.length(text_col) > 0).select(F.sha2(text_col, 256).alias("digest"), F.col(text_col).alias("text"))
        return whole.dropDuplicates(["digest"])

    def banded(whole: DataFrame, cells: Column) -> DataFrame:
        found = fingerprint_documents(whole.select(F.struct("digest", F.char_length("text").alias("size")).alias("key"), "text"), "key", "text")
        at = F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - BAND), F.lit(BAND))).alias("at")
        bands = found.select("key.digest", "key.size", "fingerprint", at)
        band = F.xxhash64("at", F.slice("fingerprint", F.col("at") + 1, BAND)).alias("band")
        return bands.select("digest", "size", band).select("digest", "size", "band", F.explode(cells).alias("cell"))

    @F.pandas_udf("int")
    def edits(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(x, y, most) for x, y in zip(a, b, strict=True)], dtype="Int32")

    asked, known = distinct_texts(queries), distinct_texts(docs)
    looking = banded(asked, F.array(cell - 1, cell, cell + 1)).select(F.col("digest").alias("query"), F.col("size").alias("query_size"), "band", "cell")
    pairs = looking.join(banded(known, F.array(cell)), ["band", "cell"]).where(F.abs(F.col("size") - F.col("query_size")) <= most)
    both = (
        pairs.select("query", "digest").distinct()
        .join(asked.select(F.col("digest").alias("query"), F.col("text").alias("query_text")), "query")
        .join(known, "digest")
    )
    near = both.select("query", "digest", edits("query_text", "text").alias("edits")).where("edits IS NOT NULL")
    named = queries.select(F.col(id_col).alias("query_id"), F.sha2(text_col, 256).alias("query"))
    return near.join(named, "query").join(docs.select(id_col, F.sha2(text_col, 256).alias("digest")), "digest").select("query_id", id_col, "edits")


COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare(text: list[str], following: list[str]) -> dict[str, list]:
    """Columns of COMPARED for texts and the texts that follow them."""
    edited = [edited_text(t, f) for t, f in zip(text, following, strict=True)]
    own, other = fingerprints(text), fingerprints(edited)
    chained = following[:-1] == text[1:]  # then only the last one is new
    after = np.concatenate([own[1:], fingerprints(following[-1:])]) if chained else fingerprints(following)
    return {
        "n_chars": [len(t) for t in text],
        "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
        "fingerprint": [f.tobytes().hex() for f in own],
        "edited_fingerprint": [f.tobytes().hex() for f in other],
        "near_edited": likeness(own, other).tolist(),
        "near_next": likeness(own, after).tolist(),
    }


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and its edited form made with the next document's text.

    The next document is the one with the next smaller id; after the smallest comes the
    largest. Rows with a NULL id come last; rows that repeat an id follow each other by text.
    Texts are dealt out by ranges of ids once. Only a range's last row needs a text from the
    next range, and these few rows are finished in a second step.

    Returns ``id_col`` and the columns of COMPARED. An empty table gives no rows.
    """
    spark = docs.sparkSession
    narrow = bounded(docs).select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = narrow.schema[id_col].dataType.simpleString()
    order = [F.col(id_col).desc_nulls_last(), F.col("text").desc()]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = narrow.repartitionByRange(ranges, F.col(id_col).desc_nulls_last()).sortWithinPartitions(*order)
    names = [c.split()[0] for c in COMPARED.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held_id, held_text = TaskContext.get().partitionId(), None, None

        def rows(kind: pa.DataType, ids: list, columns: dict[str, list], first: str | None, last: str | None) -> pa.RecordBatch:
            n = len(ids)
            made = [pa.array(columns.get(name, [None]), k) for name, k in zip(names, kinds, strict=True)]
            ends = [pa.array([part] * n, pa.int32()), pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())]
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *made, *ends], [id_col, *names, "part", "first_text", "last_text"])

        for batch in slices(batches, "text"):
            kind, ids, text = batch.column(0).type, batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if held_text is None:
                yield rows(kind, [None], {}, text[0], None)
            else:
                ids, text = [held_id, *ids], [held_text, *text]
            if len(text) > 1:
                yield rows(kind, ids[:-1], _compare(text[:-1], text[1:]), None, None)
            held_id, held_text = ids[-1], text[-1]
        if held_text is not None:
            yield rows(kind, [held_id], {}, None, held_text)

    made = f"`{id_col}` {id_type}, {COMPARED}, part int, first_text string, last_text string"
    stored = session.materialise(dealt.mapInArrow(run, made), "fingerprints")
    done = stored.where("first_text IS NULL AND last_text IS NULL").select(id_col, *names)

    parts = sorted(r["part"] for r in stored.where("last_text IS NOT NULL").select("part").collect())
    if not parts:
        return done
    after = spark.createDataFrame(list(zip(parts, [*parts[1:], parts[0]], strict=True)), "part int, next_part int")
    heads = stored.where("first_text IS NOT NULL").select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    tails = stored.where("last_text IS NOT NULL").select(id_col, "part", "last_text")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "last_text"):
            compared = _compare(batch.column("last_text").to_pylist(), batch.column("next_text").to_pylist())
            made = [pa.array(compared[name], k) for name, k in zip(names, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], [id_col, *names])

    joined = tails.join(after, "part").join(heads, "next_part").select(id_col, "last_text", "next_text")
    return done.unionByName(joined.mapInArrow(finish, f"`{id_col}` {id_type}, {COMPARED}"))
