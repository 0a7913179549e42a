"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

A word's letter counts change little with one edit: a replaced letter adds one
and takes one away, an inserted letter adds one. So near words lie within a small box around a word's
counts. For each word length a k-d tree cuts the space of counts into cells; a word is
sent to the cells of its own length, one shorter and one longer that its box reaches. Within a cell
a finer tree rules out most words by their counts alone, and the order of the letters decides the rest.
A cell returns one row per word, not per pair, so words with very many variants cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog import session

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of these letters: basic Latin ones and the range from À to ÿ.
NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
FIRST_ACCENTED, LETTERS = 0xC0, 26 + 64
SAMPLED_WORDS = 100_000  # the trees that deal words out to tasks are fitted on about so many words
CELL_LETTERS = 1 << 17  # letters of the words in a cell
LEAF_WORDS = 24
COMPARED = 1 << 22  # values compared at a time

# What a row sent to a cell is for: a word that lies there, or one that looks for words as long, longer or shorter.
LIES, AS_LONG, LONGER, SHORTER = range(4)
#: How many letters may be added and taken away, by what a word looks for.
ADDED, TAKEN = np.array([0, 1, 1, 0]), np.array([0, 1, 0, 1])


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word (an array of strings)."""
    codes = words.view(np.uint32).reshape(len(words), -1)
    place = np.where(codes >= FIRST_ACCENTED, codes - FIRST_ACCENTED + 26, codes - ord("a"))
    row = np.arange(len(words))[:, None] * LETTERS
    found = np.bincount((row + place)[codes > 0], minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    return found.astype(np.int8 if codes.shape[1] < 120 else np.int32)


@dataclass
class Node:
    """A box of letter counts; a leaf has a number or the words in it."""

    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, Node] | None = None
    cell: int | np.ndarray | None = None


def halves(counts: np.ndarray) -> tuple[int, int, np.ndarray] | None:
    """The letter and count that part the rows most evenly, and which rows are at or below it; None if all are equal."""
    limit = np.median(counts, axis=0).astype(counts.dtype)
    limit = np.where(limit == counts.max(axis=0), limit - 1, limit)
    below = (counts <= limit).sum(axis=0)
    letter = int(np.minimum(below, len(counts) - below).argmax())
    if not 0 < below[letter] < len(counts):
        spread = np.ptp(counts, axis=0)
        if not spread.any():
            return None
        letter = int(spread.argmax())
        limit[letter] = counts[:, letter].min()
    return letter, int(limit[letter]), counts[:, letter] <= limit[letter]


def region_tree(sample: np.ndarray, most: float, first: int) -> tuple[Node, int]:
    """A tree whose leaves have numbers from ``first`` on and at most ``most`` rows of ``sample`` each.

    Its boxes cover all counts, also those that the sample lacks. Returns the tree and the next free number.
    """
    root = Node(np.zeros(LETTERS, np.int32), np.full(LETTERS, 1 << 30, np.int32))
    pending = [(root, sample)]
    while pending:
        node, rows = pending.pop()
        cut = halves(rows) if len(rows) > max(most, 1) else None
        if cut is None:
            node.cell, first = first, first + 1
            continue
        letter, limit, below = cut
        left, right = Node(node.low, node.high.copy()), Node(node.low.copy(), node.high)
        left.high[letter], right.low[letter] = limit, limit + 1
        node.children = (left, right)
        pending += [(left, rows[below]), (right, rows[~below])]
    return root, first


def word_tree(counts: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over the words ``rows`` with tight boxes; leaves hold a few words, or words with the same letters."""
    own = counts[rows]
    node = Node(own.min(axis=0), own.max(axis=0))
    cut = halves(own) if len(rows) > LEAF_WORDS else None
    if cut is None:
        node.cell = rows
    else:
        node.children = (word_tree(counts, rows[cut[2]]), word_tree(counts, rows[~cut[2]]))
    return node


def reached(tree: Node, counts: np.ndarray, added: np.ndarray, taken: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
    """Every leaf whose box rows of ``counts`` reach by adding and taking away so many letters, with these rows."""
    pending = [(tree, np.arange(len(counts)))]
    while pending:
        node, rows = pending.pop()
        own = counts[rows]
        missing = np.maximum(node.low - own, 0).sum(axis=1)
        surplus = np.maximum(own - node.high, 0).sum(axis=1)
        rows = rows[(missing <= added[rows]) & (surplus <= taken[rows])]
        if len(rows):
            if node.children:
                pending += [(child, rows) for child in node.children]
            else:
                yield node, rows


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length, given as rows of letters, differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each longer word is the shorter one with one more letter."""
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def near_words(words: pa.Table) -> pa.Table:
    """The words that look for near ones in a cell, with the number they find there and the most frequent of them."""
    role = words.column("role").to_numpy()
    n = words.column("n").to_numpy()
    text = words.column("word").to_pylist()
    lying = np.flatnonzero(role == LIES)
    asking = np.flatnonzero(role != LIES)
    number = np.zeros(len(asking), np.int64)
    best_n = np.zeros(len(asking), np.int64)
    best = np.full(len(asking), -1)
    if len(lying) and len(asking):
        # Words in code-point order, so that of equally frequent ones the smallest has the smallest index.
        lying = np.array(sorted(lying, key=text.__getitem__))
        points = np.array([text[i] for i in lying])
        length = points.dtype.itemsize // 4
        points_n = n[lying]
        seekers = np.array([text[i] for i in asking], f"U{length + 1}")
        kind = role[asking]
        there, here = letter_counts(points), letter_counts(seekers)
        used = there.any(axis=0) | here.any(axis=0)
        there, here = there[:, used].astype(np.int16), here[:, used].astype(np.int16)
        point_letters = points.view(np.uint32).reshape(len(points), -1)
        seeker_letters = seekers.view(np.uint32).reshape(len(seekers), -1)
        for leaf, rows in reached(word_tree(there, np.arange(len(points))), here, ADDED[kind], TAKEN[kind]):
            step = max(1, COMPARED // (len(leaf.cell) * there.shape[1]))
            for part in (rows[at : at + step] for at in range(0, len(rows), step)):
                change = there[leaf.cell][None] - here[part][:, None]
                fits = (np.maximum(change, 0).sum(axis=2) == ADDED[kind[part]][:, None]) & (
                    np.maximum(-change, 0).sum(axis=2) == TAKEN[kind[part]][:, None]
                )
                q, p = np.nonzero(fits)
                q, p = part[q], leaf.cell[p]
                near = np.zeros(len(q), bool)
                for role_, check in (
                    (AS_LONG, lambda a, b: one_replaced(a[:, :length], b)),
                    (LONGER, lambda a, b: one_inserted(a[:, : length - 1], b)),
                    (SHORTER, lambda a, b: one_inserted(b, a)),
                ):
                    these = np.flatnonzero(kind[q] == role_)
                    for at in range(0, len(these), some := max(1, COMPARED // length)):
                        block = these[at : at + some]
                        near[block] = check(seeker_letters[q[block]], point_letters[p[block]])
                q, p = q[near], p[near]
                np.add.at(number, q, 1)
                # The last one written stays: the most frequent, of these the first.
                order = np.lexsort((-p, points_n[p]))
                q, p = q[order], p[order]
                last = np.full(len(asking), -1)
                last[q] = p
                new = np.flatnonzero(last >= 0)
                found = last[new]
                better = (points_n[found] > best_n[new]) | ((points_n[found] == best_n[new]) & (found < best[new]))
                best[new[better]], best_n[new[better]] = found[better], points_n[found[better]]
    hit = np.flatnonzero(number)
    return pa.table(
        {
            "word": pa.array([text[asking[i]] for i in hit], pa.string()),
            "n_near": pa.array(number[hit]),
            "near_n": pa.array(best_n[hit]),
            "near": pa.array([text[lying[best[i]]] for i in hit], pa.string()),
        }
    )


def edited_word(run: Column, record: Column, every: int) -> Column:
    """The run, without one of its letters where ``every`` divides the checksum of record and run."""
    checksum = F.crc32(F.concat(record, F.lit(":"), run).cast("binary"))
    place = (checksum % F.char_length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.char_length(run)))
    return F.when(checksum % every == 0, shorter).otherwise(run)


def count_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, least: int = 3, misspell_every: int | None = None
) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters that occur at least ``least`` times in all whole texts.

    A to Z count as lower-case; accented letters stay as they are. With ``misspell_every``, about one in so many runs of
    letters loses a letter first, chosen by a checksum of record and run, to try the search on known misspellings.
    """
    runs = F.explode(F.split(F.translate(F.col(text_col), UPPER, LOWER), NOT_LETTERS))
    found = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("record"), runs.alias("run"))
    found = found.where(F.char_length("run") >= shortest)
    word = edited_word(F.col("run"), F.col("record"), misspell_every) if misspell_every else F.col("run")
    counted = found.select(word.alias("word")).where(F.char_length("word") >= shortest).groupBy("word")
    return counted.agg(F.count("*").alias("n")).where(F.col("n") >= least)


def dealing_trees(words: DataFrame, cell_letters: int) -> dict[int, Node]:
    """By word length, the tree that deals words out to cells of about ``cell_letters`` letters.

    It is fitted on about SAMPLED_WORDS words, chosen by hash; every word has its cell, sampled or not.
    """
    share = min(1.0, SAMPLED_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toArrow()
    by_length: dict[int, list[str]] = {}
    for word in sample.column("word").to_pylist():
        by_length.setdefault(len(word), []).append(word)
    trees, cells = {}, 0
    for length, own in sorted(by_length.items()):
        trees[length], cells = region_tree(letter_counts(np.array(own)), cell_letters * share / length, cells)
    return trees


def nearest_forms(words: DataFrame, cell_letters: int = CELL_LETTERS) -> DataFrame:
    """(word, n, n_near, near_n, near): the number of words one edit away and the most frequent of them.

    ``words`` has distinct words with their frequency n. Of equally frequent near words the first in code-point
    order counts; words without near ones get 0 and NULL.
    """
    trees = words.sparkSession.sparkContext.broadcast(dealing_trees(words, cell_letters))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trees.value
        everywhere = Node(np.zeros(LETTERS, np.int32), np.full(LETTERS, 1 << 30, np.int32), cell=-1)
        for batch in batches:
            text = np.array(batch.column("word").to_pylist(), object)
            lengths = np.fromiter(map(len, text), np.int64, len(text))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(text[rows].astype(f"U{length}")).astype(np.int32)
                for role, size in ((LIES, length), (AS_LONG, length), (LONGER, length + 1), (SHORTER, length - 1)):
                    free = [np.full(len(rows), limit[role]) for limit in (ADDED, TAKEN)]
                    for leaf, some in reached(known.get(int(size), everywhere), counts, *free):
                        # Lengths that the sample lacks are rare: each has one cell.
                        cell = leaf.cell if leaf.cell >= 0 else -int(size)
                        taken = batch.take(pa.array(rows[some]))
                        same = [pa.array(np.full(len(some), value, np.int32)) for value in (cell, role)]
                        yield pa.RecordBatch.from_arrays([*same, taken.column("word"), taken.column("n")], ["cell", "role", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "cell int, role int, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(near_words, "word string, n_near long, near_n long, near string")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("near_n", "long"), ("near", "string"))]
    rows = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), *none).unionByName(
        found.select("word", F.lit(None).cast("long").alias("n"), "n_near", "near_n", "near")
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    return rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", (-F.col("best.order")).alias("near_n"), "best.near"
    )


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for the links (word, form): the end of each chain of forms. Each round doubles the steps taken."""
    steps = session.materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = session.materialise(
            steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, times: int = 2, cell_letters: int = CELL_LETTERS) -> DataFrame:
    """Group words of ``words`` (word, n) under the spelling they are likely meant to have.

    Returns word, form, root, n, n_near and form_n. A word's form is its most frequent near word, if that is at least ``times``
    as frequent; near means exactly one letter inserted, deleted or replaced. Its root is where the chain of forms ends, the word
    itself if it has none. An empty table gives no rows.
    """
    near = session.materialise(nearest_forms(words, cell_letters), "near-words")
    enough = F.col("near_n") >= times * F.col("n")
    formed = near.select("word", F.when(enough, F.col("near")).alias("form"), "n", "n_near", F.when(enough, F.col("near_n")).alias("form_n"))
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
