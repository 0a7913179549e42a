"""Repair the roles of conversations at the least cost, then render them for training.

A legal conversation is an optional system turn, then user and assistant in
alternation, ending with the assistant. A small automaton states this. For
every turn it may keep the role, relabel the turn, merge it into the one
before, or put an empty turn in between, each at a cost; dynamic programming
finds the cheapest way through. Turns are numbered in order over ranges of
rows, and a conversation of any length is cut into chunks of so many turns: each chunk is first reduced to a matrix of costs between states, these are chained,
and then every chunk is repaired on its own between the states found for its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.support import bounded

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; the others are the role of the last turn
STATES = 4
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
NEVER = float("inf")
CHUNK = 1024
LEADING = 256  # characters of a text that order turns of one number and role
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"

#: Roles that are put in, empty, between the last turn and the next where these may not follow each other.
BETWEEN = {
    (START, 0): (), (START, 1): (), (START, 2): (1,), (0, 1): (), (0, 2): (1,), (1, 2): (), (2, 1): (),
}


def step_cost(state: int, given: int | None, role: int) -> float:
    """The cost of taking a turn with role ``given`` (None if it is no known role) as ``role`` after ``state``."""
    relabel = RELABEL * (given != role)
    if state == role:
        return relabel + MERGE
    if (state, role) not in BETWEEN:
        return NEVER
    return relabel + INSERT * len(BETWEEN[state, role])


STEPS = {
    given: [(state, role, cost) for state in range(STATES) for role in range(3) if (cost := step_cost(state, given, role)) < NEVER]
    for given in (None, 0, 1, 2)
}


def known_role(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else None


def final_cost(state: int) -> float:
    """What it takes to end there: a conversation that ends before an answer gets empty turns."""
    return INSERT * len(closing_roles(state))


def closing_roles(state: int) -> tuple[int, ...]:
    return {2: (), 1: (2,)}.get(state, (1, 2))


def chunk_costs(given: list[int | None]) -> list[list[float]]:
    """The least cost of a chunk of turns from each state to each state."""
    costs = [[0.0 if a == b else NEVER for b in range(STATES)] for a in range(STATES)]
    for turn in given:
        new = [[NEVER] * STATES for _ in range(STATES)]
        for entry, (state, role, cost) in product(range(STATES), STEPS[turn]):
            new[entry][role] = min(new[entry][role], costs[entry][state] + cost)
        costs = new
    return costs


def cheapest_path(steps: list[list[tuple[int, int, float]]], entry: int, ends: list[float]) -> list[int]:
    """The states after each step on the cheapest way from ``entry``; ``ends`` is the cost of stopping in each."""
    costs, back = [NEVER] * STATES, []
    costs[entry] = 0.0
    for step in steps:
        new, origin = [NEVER] * STATES, [0] * STATES
        for state, to, cost in step:
            if costs[state] + cost < new[to]:
                new[to], origin[to] = costs[state] + cost, state
        costs = new
        back.append(origin)
    state = min(range(STATES), key=lambda s: costs[s] + ends[s])
    path = []
    for origin in reversed(back):
        path.append(state)
        state = origin[state]
    return path[::-1]


def _groups(tables: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of rows with equal ``keys`` from sorted tables."""
    held: pd.DataFrame | None = None
    for table in tables:
        table = table if held is None else pd.concat([held, table], ignore_index=True)
        parts = [part for _, part in table.groupby(keys, sort=False, dropna=False)]
        yield from parts[:-1]
        held = parts[-1] if parts else held
    if held is not None and len(held):
        yield held


def _reduce(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for part in _groups(tables, ["__conv", "__chunk"]):
        costs = chunk_costs([known_role(r) for r in part["__role"]])
        rows.append((part["__conv"].iloc[0], part["__chunk"].iloc[0], [c for row in costs for c in row]))
        if len(rows) == 4096:
            yield pd.DataFrame(rows, columns=["__conv", "__chunk", "costs"])
            rows = []
    yield pd.DataFrame(rows, columns=["__conv", "__chunk", "costs"])


def _chain(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk's first and last state on the cheapest way through its whole conversation."""
    columns = ["__conv", "__chunk", "entry", "exit", "last"]
    rows = []
    for part in _groups(tables, ["__conv"]):
        steps = [
            [(a, b, c[a * STATES + b]) for a in range(STATES) for b in range(STATES) if c[a * STATES + b] < NEVER]
            for c in part["costs"]
        ]
        path = cheapest_path(steps, START, [final_cost(s) for s in range(STATES)])
        last = [False] * (len(path) - 1) + [True]
        rows += zip(part["__conv"], part["__chunk"], [START, *path[:-1]], path, last, strict=True)
        if len(rows) >= 4096:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def _render(tables: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    for part in _groups(tables, ["__conv", "__chunk"]):
        entry, leave, last = int(part["entry"].iloc[0]), int(part["exit"].iloc[0]), bool(part["last"].iloc[0])
        given = [known_role(r) for r in part["__role"]]
        path = cheapest_path([STEPS[g] for g in given], entry, [0.0 if s == leave else NEVER for s in range(STATES)])
        actions, rendered = [], []
        for before, own, role, text in zip([entry, *path[:-1]], given, path, part["__text"], strict=True):
            added = () if before == role else BETWEEN[before, role]
            done = ["merge"] * (before == role) + ["relabel"] * (own != role) + ["insert"] * len(added)
            actions.append("+".join(done) or "keep")
            shown = "\n" if before == role else CLOSE * (before != START) + "".join(OPEN.format(ROLES[r]) + CLOSE for r in added) + OPEN.format(ROLES[role])
            rendered.append(shown + (text or ""))
        if last:
            rendered[-1] += CLOSE + "".join(OPEN.format(ROLES[r]) + CLOSE for r in closing_roles(path[-1]))
            if closing_roles(path[-1]):
                actions[-1] = "close" if actions[-1] == "keep" else f"{actions[-1]}+close"
        yield part[columns].assign(repaired_role=[ROLES[r] for r in path], action=actions, rendered=rendered)


def _count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with their task's number and their place, from 0, among the task's rows of their conversation."""
    part, conversation, seen = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("__conv"))
        sizes = np.diff(runs.run_ends.to_numpy(), prepend=0)
        places = np.arange(batch.num_rows) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        if runs.values[0].as_py() == conversation:
            places[: sizes[0]] += seen
        conversation, seen = runs.values[-1].as_py(), int(places[-1]) + 1
        added = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(places)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "__part", "__place"])


def number_turns(prepared: DataFrame, order: list[str]) -> DataFrame:
    """Rows with position, their place from 0 in their conversation (``__conv``) in the given order.

    Rows are dealt out by ranges of the order, so a conversation of any size spreads over tasks. One
    row per range reaches the driver, which tells how many turns came before in earlier ranges.
    """
    spark = prepared.sparkSession
    keys = ["__conv", *order]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = bounded(prepared).repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).drop("__leading", "__rest", "__row")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    stored = session.materialise(dealt.mapInArrow(_count_on, f"{fields}, __part int, __place long"), "chat-turns")
    before, conversation, total = [], None, 0
    tails = stored.groupBy("__part").agg(F.min("__conv").alias("first"), F.max(F.struct("__conv", "__place")).alias("tail"))
    for r in sorted(tails.collect(), key=lambda r: r["__part"]):
        earlier = total if r["first"] == conversation else 0
        before.append((r["__part"], r["first"], earlier))
        total = r["tail"]["__place"] + 1 + (earlier if r["tail"]["__conv"] == r["first"] else 0)
        conversation = r["tail"]["__conv"]
    offsets = F.broadcast(spark.createDataFrame(before, "__part int, __conv string, __before long"))
    position = F.col("__place") + F.coalesce("__before", F.lit(0))
    return stored.join(offsets, ["__part", "__conv"], "left").withColumn("position", position).drop("__part", "__place", "__before")


def repair_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Repair and render every conversation, one row per given turn.

    Returns ``conv_col``, ``turn_col``, position (from 0 in the conversation), ``role_col``, repaired_role, action
    and rendered. The rendered parts of a conversation, joined in the order of position, are
    its text for training; nothing is dropped. Turns with an unknown or missing role are
    relabelled, a missing text is empty, turns that repeat a number follow each other by role and the start of their
    text, and rows without a conversation's id form one conversation. An empty table gives no rows.
    """
    text = F.col(text_col)
    prepared = turns.select(
        F.col(conv_col).alias("__id"),
        F.col(turn_col).alias("__turn"),
        F.col(role_col).alias("__role"),
        F.coalesce(F.col(conv_col).cast("string"), F.lit("")).alias("__conv"),
        text.alias("__text"),
        F.substring(text, 1, LEADING).alias("__leading"),
        F.xxhash64(text).alias("__rest"),
        F.monotonically_increasing_id().alias("__row"),  # equal rows spread over ranges, too
    )
    numbered = number_turns(prepared, ["__turn", "__role", "__leading", "__rest", "__row"])
    numbered = numbered.withColumn("__chunk", F.floor(F.col("position") / CHUNK).cast("long"))
    keys = ["__conv", "__chunk"]
    costs = (
        numbered.select(*keys, "position", "__role")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "position")
        .select(*keys, "__role")
        .mapInPandas(_reduce, "__conv string, __chunk long, costs array<double>")
    )
    ends = (
        costs.repartition("__conv")
        .sortWithinPartitions(*keys)
        .mapInPandas(_chain, "__conv string, __chunk long, entry int, exit int, last boolean")
    )
    ends = session.materialise(ends, "chat-chunks")
    columns = ["__id", "__turn", "position", "__role"]
    given = ", ".join(f"{c} {numbered.schema[c].dataType.simpleString()}" for c in columns)
    repaired = (
        numbered.join(ends, keys)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "position")
        .mapInPandas(lambda t: _together(_render(t, columns)), f"{given}, repaired_role string, action string, rendered string")
    )
    named = [F.col("__id").alias(conv_col), F.col("__turn").alias(turn_col), "position", F.col("__role").alias(role_col)]
    return repaired.select(*named, "repaired_role", "action", "rendered")


def _together(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts put together to tables of some thousand rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= 4096:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def conversation_texts(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its whole rendered text, for conversations that fit a single value."""
    parts = F.sort_array(F.collect_list(F.struct("position", "rendered")))
    return repaired.groupBy(conv_col).agg(F.array_join(parts["rendered"], "").alias("text"))
