"""Shards of near-equal size from fixed virtual slots.

Every record hashes into one of a few thousand slots by its id, text and copy number,
and that never changes. Equal rows differ by their copy number alone, so they spread over the slots.
Only the small map from slots to shards is edited: a new map deals the slots
out by their bytes, and a rebalance moves as few slots as it takes. Maps are
kept as versions, so readers of an older version still find their records.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from tunelog import session

SLOTS = 8192
OVERHEAD_BYTES = 8
COPY_BLOCK = 1 << 16  # copies of a row that are numbered together


@dataclass(frozen=True)
class SlotMap:
    """Which shard owns each slot, in one version of the map."""

    version: int
    shards: int
    owner: tuple[int, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map table at ``path``; a version is written once."""
        rows = [(slot, shard, self.shards) for slot, shard in enumerate(self.owner)]
        spark.createDataFrame(rows, "virtual_slot int, shard int, shards int").coalesce(1).write.parquet(
            f"{path}/version={self.version}"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> "SlotMap":
        """The given version of the map table at ``path``, the newest by default."""
        if version is None:
            written = [n for n in session.list_dirs(spark, path) if session.exists(spark, f"{path}/{n}/_SUCCESS")]
            version = max(int(name.partition("=")[2]) for name in written)
        rows = spark.read.parquet(f"{path}/version={version}").orderBy("virtual_slot").collect()
        return cls(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def new_map(sizes: list[int], shards: int) -> SlotMap:
    """Deal the slots out, largest first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    owner = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return SlotMap(1, shards, tuple(owner))


def rebalance(current: SlotMap, sizes: list[int], shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next version of a map for changed sizes or another number of shards.

    Slots of removed shards move. After that the fullest shard gives the
    emptiest one the slot that best closes half their gap, until the fullest is within
    ``tolerance`` of the mean or no move helps. All other slots stay where they are.
    """
    owner = list(current.owner)
    held: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    homeless = [slot for slot, shard in enumerate(owner) if shard >= shards]
    for slot, shard in enumerate(owner):
        if shard < shards:
            held[shard].add(slot)
            loads[shard] += sizes[slot]

    def place(slot: int, shard: int) -> None:
        owner[slot] = shard
        held[shard].add(slot)
        loads[shard] += sizes[slot]

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        place(slot, loads.index(min(loads)))
    goal = sum(sizes) / shards * (1 + tolerance)
    while max(loads) > goal:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        slot = min(held[full], key=lambda s: (abs(2 * sizes[s] - gap), s))
        if not 0 < sizes[slot] < gap:
            break
        held[full].remove(slot)
        loads[full] -= sizes[slot]
        place(slot, empty)
    return SlotMap(current.version + 1, shards, tuple(owner))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """One narrow row per record: id, stored size, checksum of the text and virtual slot.

    A NULL text counts as empty. Equal rows are counted first and then numbered, so each has a slot of its own
    however they are spread over files.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + F.lit(OVERHEAD_BYTES)).cast("long")
    narrow = docs.select(F.col(id_col), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    counted = narrow.groupBy(id_col, "size", "text_crc32").agg(F.count("*").alias("copies"))
    # In two steps, so that no array grows with the number of copies.
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPY_BLOCK).cast("long"))).alias("first"))
    last = F.least(F.col("first") + COPY_BLOCK, F.col("copies")) - 1
    numbered = blocks.select(id_col, "size", "text_crc32", F.explode(F.sequence("first", last)).alias("copy"))
    slot = F.pmod(F.xxhash64(id_col, "text_crc32", "copy"), F.lit(slots)).cast("int")
    return numbered.select(id_col, "size", "text_crc32", slot.alias("virtual_slot"))


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = SLOTS,
    map_path: str | None = None,
) -> DataFrame:
    """Put every record into one of ``shards`` shards of near-equal bytes, with its place there.

    Returns ``id_col``, size, text_crc32, shard, slot (the place in the shard,
    gapless from 0) and virtual_slot. With ``map_path`` the newest map there is
    rebalanced and the outcome saved as its next version; otherwise a new map is
    saved under the shared folder. An empty table gives no rows. Only per-slot sums reach
    the driver; rows are ordered within a slot, never within a whole shard.
    """
    spark = docs.sparkSession
    rows = session.materialise(measure(docs, id_col, text_col, slots), "shard-sizes")
    sizes, counts = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():
        sizes[r["virtual_slot"]], counts[r["virtual_slot"]] = r["bytes"], r["n"]
    if map_path and session.list_dirs(spark, map_path):
        chosen = rebalance(SlotMap.load(spark, map_path), sizes, shards)
    else:
        chosen = new_map(sizes, shards)
    chosen.save(spark, map_path or session.fresh_dir(spark, "slot-map"))

    filled = [0] * shards
    places = []
    for slot, shard in enumerate(chosen.owner):
        places.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    schema = T.StructType(
        [T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType()), T.StructField("before", T.LongType())]
    )
    # One row per slot: the number of slots bounds what is broadcast.
    owners = F.broadcast(spark.createDataFrame(places, schema))
    within = F.row_number().over(W.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    return (
        rows.withColumn("place", within)
        .join(owners, "virtual_slot")
        .select(
            id_col, "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "virtual_slot"
        )
    )
