"""Near-duplicate documents: a Jaccard self-join on word shingles with Bayesian candidate pruning.

Texts with the same set of shingles become one entry first. Entries that agree
on a band of MinHash values are candidates. A pair is looked at in the first
band that it shares and nowhere else. Its MinHash values are compared step by
step, and it is dropped as soon as the posterior probability that its similarity
reaches the threshold is below a tolerance. What is left is verified on the whole shingle
sets. Pairs are never written out: a task returns the number of links of each
entry and a spanning forest of them, so output grows with the entries. Large
buckets are split into blocks that meet pairwise in different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.components import components
from tunelog.llm.support import MASK_BITS, bounded, masked, membership_mask, slices, text_udf, texts

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 32, 5  # a pair at the threshold shares no band with probability 3e-6
HASHES = BANDS * BAND_ROWS
STEP = 4 * BAND_ROWS
TOLERANCE = 1e-6
BLOCK = 512
PAIRS = 1 << 17

_RANDOM = np.random.default_rng(20)
_MIX = _RANDOM.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RANDOM.integers(0, 2**32, HASHES, np.uint32)
_SCALE = _RANDOM.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(text: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A shingle is five words in a row, in lower case, split at white space. A
    shorter text is one shingle; a text without words has none.
    """
    words = [t.lower().split() for t in text]
    words = [w + [""] * (WORDS - len(w)) if w else w for w in words]
    ends = np.cumsum([len(w) for w in words])
    flat = np.array([w for part in words for w in part], dtype=object)
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashed) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled += hashed[i : i + len(rolled)] * _MIX[i]
    rolled = _scramble(rolled)
    return [np.unique(rolled[end - len(w) : end - WORDS + 1]) if w else rolled[:0] for w, end in zip(words, ends, strict=True)]


def set_keys(sets: list[np.ndarray]) -> list[bytes]:
    """A 128-bit key for each set; the empty set has a key of its own."""
    with np.errstate(over="ignore"):
        return [
            np.array([s.sum(), _scramble(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes() for s in sets
        ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each of the MinHash values, one row per set, which must not be empty."""
    out = np.empty((len(sets), HASHES), np.uint16)
    if sets:
        flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
        for i in range(HASHES):
            out[:, i] = np.minimum.reduceat((flat ^ _FLIP[i]) * _SCALE[i], starts).astype(np.uint16)
    return out


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior the similarity's posterior is a Beta distribution, whose tail
    above the threshold is a binomial sum.
    """
    tail = 0.0
    for matches in range(compared + 1):
        ways = math.comb(compared + 1, matches)
        tail += ways * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if tail >= tolerance:
            return matches
    return compared


def candidate_pairs(group: np.ndarray, band: np.ndarray, side: np.ndarray, across: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pairs of rows worth verifying, as two rows of indices.

    Rows come sorted by ``group``. Of a group that lies ``across`` two blocks, only
    pairs from different sides count. A pair that shares an earlier band is left to that band.
    """
    kept, pending, held = [np.zeros((2, 0), np.int64)], [], 0
    rows, distance = np.arange(len(group)), 0
    while len(rows):
        distance += 1
        rows = rows[rows + distance < len(group)]
        rows = rows[group[rows] == group[rows + distance]]
        pairs = np.stack([rows, rows + distance])
        pending.append(pairs[:, ~across[rows] | (side[rows] != side[rows + distance])])
        held += pending[-1].shape[1]
        if held >= PAIRS or not len(rows):
            kept.append(_prune(np.concatenate(pending, axis=1), band, values))
            pending, held = [], 0
    return np.concatenate(kept, axis=1)


def _prune(pairs: np.ndarray, band: np.ndarray, values: np.ndarray) -> np.ndarray:
    matches = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, HASHES, STEP):
        a, b = pairs
        equal = values[a, start : start + STEP] == values[b, start : start + STEP]
        matches += equal.sum(axis=1)
        whole = equal.reshape(len(a), STEP // BAND_ROWS, BAND_ROWS).all(axis=2)
        first = np.where(whole.any(axis=1), start // BAND_ROWS + whole.argmax(axis=1), BANDS)
        keep = (first >= band[a]) & (matches >= least_matches(start + STEP))
        pairs, matches = pairs[:, keep], matches[keep]
    return pairs


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    codes, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    for start in range(0, len(codes), width):
        part = slice(*np.searchsorted(place, [start, start + width]))
        there = np.zeros((len(sets), width), np.float32)
        there[row[part], place[part] - start] = 1
        shared += there @ there.T
    return shared


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pd.DataFrame]:
    """Tables of about ``rows`` rows that end where a group (bucket, low, high) ends; input is sorted by group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            held.append(batch.slice(start, rows).to_pandas())
            table = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            keys = table[["bucket", "low", "high"]].to_numpy()
            cut = int((keys != keys[-1]).any(axis=1).sum())
            if cut:
                yield table.iloc[:cut]
            held = [table.iloc[cut:]]
    if held:
        yield held[0].reset_index(drop=True)


def _candidates(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = table[["bucket", "low", "high"]].to_numpy()
    group = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)])
    values = np.frombuffer(b"".join(table["signature"]), np.uint16).reshape(-1, HASHES)
    across = (table["low"] != table["high"]).to_numpy()
    return group, candidate_pairs(group, table["band"].to_numpy(), table["side"].to_numpy(), across, values)


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the rows that are in no candidate pair."""
    for table in _whole_groups(batches):
        _, pairs = _candidates(table)
        if pairs.size:
            yield pa.RecordBatch.from_pandas(table.iloc[np.unique(pairs)], preserve_index=False)


def _forest(pairs: np.ndarray) -> dict[int, int]:
    """The smallest row that each linked row is connected to."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up] if up in root else up
        return x

    for a, b in pairs.T.tolist():
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of each row, confirmed on the whole sets: their number, copies included, and one other row as root."""
    for table in _whole_groups(batches, 512):
        group, pairs = _candidates(table)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"]]
        sizes, copies = np.array([len(s) for s in sets]), table["copies"].to_numpy()
        linked = []
        order = np.argsort(group[pairs[0]], kind="stable")
        pairs = pairs[:, order]
        starts = np.flatnonzero(np.diff(group[pairs[0]], prepend=-1))
        for start, end in zip(starts, [*starts[1:], pairs.shape[1]], strict=True):
            a, b = pairs[:, start:end]
            rows, place = np.unique(pairs[:, start:end], return_inverse=True)
            place = place.reshape(2, -1)
            shared = overlaps([sets[r] for r in rows])[place[0], place[1]]
            near = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-6
            linked.append(pairs[:, start:end][:, near])
        links = np.concatenate(linked, axis=1) if linked else pairs
        number = np.zeros(len(table), np.int64)
        np.add.at(number, links[0], copies[links[1]])
        np.add.at(number, links[1], copies[links[0]])
        keys = table["set_key"].tolist()
        root = _forest(links)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([keys[r] for r in root], pa.binary()),
                pa.array([keys[r] for r in root.values()], pa.binary()),
                pa.array([int(number[r]) for r in root], pa.int64()),
            ],
            ["set_key", "root", "links"],
        )


@dataclass(frozen=True)
class NearCopies:
    """What the join found: ``rows`` with their set's key, and the ``sets`` that have company."""

    rows: DataFrame
    sets: DataFrame


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: its id, the key of its shingle set and the set's signature (NULL without words)."""
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            sets = shingle_sets(texts(batch, text_col))
            values = iter(signatures([s for s in sets if len(s)]))
            signed = [next(values).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(set_keys(sets)), pa.array(signed, pa.binary())],
                [id_col, "set_key", "signature"],
            )

    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, set_key binary, signature binary")


def _masked_sets(docs: DataFrame, text_col: str, mask: np.ndarray) -> DataFrame:
    """(set_key, shingles) of texts whose set may be among those of the mask, each set once."""
    shared = docs.sparkSession.sparkContext.broadcast(mask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            sets = shingle_sets(texts(batch, text_col))
            keys = set_keys(sets)
            hits = np.flatnonzero(masked(shared.value, _short(keys)))
            once = {keys[i]: i for i in hits}
            yield pa.RecordBatch.from_arrays(
                [pa.array([*once], pa.binary()), pa.array([sets[i].tobytes() for i in once.values()], pa.binary())],
                ["set_key", "shingles"],
            )

    found = docs.select(text_col).mapInArrow(run, "set_key binary, shingles binary")
    return found.groupBy("set_key").agg(F.first("shingles").alias("shingles"))


def _short(keys: list[bytes]) -> np.ndarray:
    """The first eight bytes of each key as a number."""
    return np.frombuffer(b"".join(keys), ">i8")[::2].astype(np.int64)


def _mask(keys: DataFrame, bits: int) -> np.ndarray:
    """A membership mask over the first eight bytes of ``set_key``."""
    short = F.conv(F.hex(F.substring("set_key", 1, 8)), 16, -10).cast("long")
    return membership_mask(keys.select(short.alias("h")), "h", bits)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, mask_bits: int = MASK_BITS
) -> NearCopies:
    """Join the documents with themselves on shingle similarity of at least ``threshold`` (0.8 or more)."""
    rows = session.materialise(sketch(docs, id_col, text_col), "sketches")
    sets = session.materialise(
        rows.groupBy("set_key").agg(F.count("*").alias("copies"), F.first("signature").alias("signature")), "sets"
    )
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    width = 2 * BAND_ROWS
    keys = sets.where("signature IS NOT NULL").select("set_key", "signature", band.alias("band")).select(
        "set_key", "band", F.xxhash64("band", F.col("signature").substr(F.col("band") * width + 1, F.lit(width))).alias("bucket")
    )
    crowded = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    split = (
        keys.join(crowded, "bucket")
        .select("bucket", "band", "set_key", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "band", "side", "set_key")
    )
    group = ["bucket", "low", "high"]
    signed = split.join(sets, "set_key").select(*group, "band", "side", "set_key", "copies", "signature")
    schema = signed.schema
    screened = session.materialise(
        signed.repartition(*group).sortWithinPartitions(*group).mapInArrow(_screen, schema), "candidates"
    )
    whole = _masked_sets(docs, text_col, _mask(screened.select("set_key"), mask_bits))
    verified = session.materialise(
        screened.join(whole, "set_key")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(lambda batches: _verify(batches, threshold), "set_key binary, root binary, links long"),
        "verified",
    )
    links = verified.groupBy("set_key").agg(F.sum("links").alias("links"))
    found = components(verified.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    company = (
        sets.select("set_key", "copies")
        .join(links, "set_key", "left")
        .join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
        .where("copies > 1 OR links > 0")
        .select(
            "set_key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "set_key").alias("component"),
        )
    )
    return NearCopies(rows.select(id_col, "set_key"), session.materialise(company, "near-copies"))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, mask_bits: int = MASK_BITS
) -> DataFrame:
    """For every row: ``id_col``, group_id, group_size and n_links.

    Groups are the connected components of the links; group_id is the largest id in
    the group. n_links counts the other rows whose similarity reaches the threshold, copies
    included. Rows without words form one group. A row alone has its own id, size 1 and no
    links. Repeated rows count as copies; an empty table gives no rows.
    """
    found = near_copies(docs, id_col, text_col, threshold, mask_bits)
    joined = found.rows.join(found.sets, "set_key", "left")
    sizes = (
        joined.where("component IS NOT NULL")
        .groupBy("component")
        .agg(F.max(id_col).alias("group_id"), F.count("*").alias("group_size"))
    )
    alone = F.col("component").isNull()
    return joined.join(sizes, "component", "left").select(
        id_col,
        F.when(alone, F.col(id_col)).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, mask_bits: int = MASK_BITS
) -> DataFrame:
    """The rows of ``docs`` with all their columns, one for each group: that with the largest id."""
    found = near_copies(docs, id_col, text_col, threshold, mask_bits)
    shared = docs.sparkSession.sparkContext.broadcast(_mask(found.sets, mask_bits))

    def crowded(column: pa.Array) -> pa.Array:
        keys = set_keys(shingle_sets(pc.fill_null(column, "").to_pylist()))
        return pa.array([k if hit else None for k, hit in zip(keys, masked(shared.value, _short(keys)), strict=True)], pa.binary())

    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.withColumn("__set", text_udf(crowded, "binary")(F.col(text_col)))
    company = found.sets.select(F.col("set_key").alias("__set"), F.col("component").alias("__component"))
    row = F.struct(F.col(id_col).alias("__order"), *columns)
    # Sets that hit the mask by chance are in no group and must all stay, so rows without one pass as well.
    joined = marked.where("__set IS NOT NULL").join(company, "__set", "left")
    best = joined.where("__component IS NOT NULL").groupBy("__component").agg(F.max(row).alias("__row"))
    return (
        marked.where("__set IS NULL")
        .select(*columns)
        .unionByName(joined.where("__component IS NULL").select(*columns))
        .unionByName(best.select(*[F.col(f"__row.`{c}`") for c in docs.columns]))
    )
