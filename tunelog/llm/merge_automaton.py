"""Byte-pair encoding with a tokenization automaton compiled from the merges.

The automaton reads tokens, not bytes: a path from the start spells exactly the
token sequences that byte-pair encoding can produce. It begins with one state
where every byte may follow. Each merge, in order of its rank, then adds a gadget:
an arc for the merged token wherever its two halves could stand side by side,
and a copy of the state behind the left half from which the right half can no longer
follow. All arcs of a token lead to one state, so a table with a row per state
and a column per kind of token says which token may follow which.

Every word has one path, and encoding follows it by looking arcs up in the table.
Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tunelog.llm.byte_pairs import SPLIT, read_file
from tunelog.llm.support import bounded, slices, texts

REMEMBERED = 400_000  # words whose ids a worker keeps
SHORT = 64  # longer words are rare and are not kept


class Table:
    """A growing bit matrix whose rows and columns are shared until one of them changes."""

    def __init__(self) -> None:
        self.bits = np.zeros((1024, 128), np.uint8)
        self.size = [1, 1]
        self.bits[0, 0] = 1

    def _room(self, axis: int) -> int:
        new = self.size[axis]
        if new == self.bits.shape[axis] * (8 if axis else 1):
            more = [0, 0]
            more[axis] = self.bits.shape[axis] // 2
            self.bits = np.pad(self.bits, [(0, more[0]), (0, more[1])])
        self.size[axis] += 1
        return new

    def copy_row(self, old: int) -> int:
        new = self._room(0)
        self.bits[new] = self.bits[old]
        return new

    def copy_column(self, old: int) -> int:
        new = self._room(1)
        self.bits[:, new >> 3] |= (self.bits[:, old >> 3] >> (old & 7) & 1) << (new & 7)
        return new

    def get(self, row: int, column: int) -> bool:
        return bool(self.bits[row, column >> 3] >> (column & 7) & 1)

    def clear(self, row: int, column: int) -> None:
        self.bits[row, column >> 3] &= ~(1 << (column & 7)) & 255


@dataclass(frozen=True)
class Automaton:
    """Tokens by id with the state each leads to, its column, and the arcs that leave every state."""

    labels: list[bytes]
    special: dict[str, int]
    state: array
    column: array
    arcs: np.ndarray


def compile_merges(labels: list[bytes], merges: list[tuple[int, int, int]], special: dict[str, int] | None = None) -> Automaton:
    """Build the automaton of ``merges``, (left, right, merged) ids in order of rank.

    ``labels`` has every token's bytes; those of one byte are there from the start. A merge whose halves
    can never meet adds nothing.
    """
    table = Table()
    nowhere = table.copy_column(0)  # tokens that no merge has made yet
    table.clear(0, nowhere)
    state = array("i", [0]) * len(labels)
    column = array("i", [0 if len(label) == 1 else nowhere for label in labels])
    # How many share a row or a column: the start counts for row 0, and the empty column is never changed.
    sharing = ({0: len(labels) + 1}, {0: column.count(0), nowhere: len(labels) + 1})

    def own(axis: int, token: int) -> int:
        """The token's row or column, as a copy if others share it."""
        where, users = (state, column)[axis], sharing[axis]
        if users[where[token]] > 1:
            users[where[token]] -= 1
            where[token] = (table.copy_row, table.copy_column)[axis](where[token])
            users[where[token]] = 1
        return where[token]

    for left, right, merged in merges:
        if not table.get(state[left], column[right]):
            continue
        for axis, where, like in ((0, state, right), (1, column, left)):
            sharing[axis][where[merged]] -= 1
            where[merged] = where[like]
            sharing[axis][where[merged]] += 1
        after = own(0, left)
        table.clear(after, own(1, right))
        if left == right:  # a run is paired from its start: "aa" never follows a single "a"
            table.clear(after, own(1, merged))
    arcs = table.bits[: table.size[0], : (table.size[1] + 7) // 8]
    return Automaton(labels, special or {}, state, column, np.ascontiguousarray(arcs))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in tokenizer files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def compile_tokenizer(tokenizer: bytes) -> Automaton:
    """The automaton of a byte-level tokenizer file (JSON), with its special tokens."""
    loaded = json.loads(tokenizer)
    model, special = loaded["model"], {t["content"]: t["id"] for t in loaded["added_tokens"]}
    ids, byte_of = model["vocab"], byte_characters()
    labels = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for entry, i in ids.items():
        labels[i] = entry.encode() if entry in special else bytes(map(byte_of.__getitem__, entry))
    for entry, i in special.items():
        labels[i] = entry.encode()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return compile_merges(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class Codec(dict):
    """Encodes and decodes with an automaton; maps each word it has met to its ids."""

    def __init__(self, automaton: Automaton):
        self.labels, self.special = automaton.labels, automaton.special
        self.state, self.column = automaton.state, automaton.column
        self.arcs = [row.tobytes() for row in automaton.arcs]
        # Every beginning of a token, with the token's id or -1: a word is searched no further than these reach.
        self.begins = {label[:end]: -1 for label in self.labels for end in range(1, len(label))}
        special = set(self.special.values())
        self.begins |= {label: i for i, label in enumerate(self.labels) if label and i not in special}
        self.split = regex.compile(SPLIT)
        names = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def walk(self, word: bytes) -> list[int]:
        """The ids of a word: the only path of the automaton that spells it.

        Goes on with the longest token that may follow, and back to a shorter one where the word cannot be ended.
        Only one path leads to each place in a word, so no place is searched twice.
        """
        arcs, state, column, begins = self.arcs, self.state, self.column, self.begins
        path: list[int] = []
        choices: list[list[int]] = []
        row, start, size = arcs[0], 0, len(word)
        while start < size:
            fitting = []
            for end in range(start + 1, size + 1):
                token = begins.get(word[start:end])
                if token is None:
                    break
                if token >= 0 and row[(at := column[token]) >> 3] >> (at & 7) & 1:
                    fitting.append(token)
            while not fitting:
                fitting = choices.pop()
                start -= len(self.labels[path.pop()])
            token = fitting.pop()
            path.append(token)
            choices.append(fitting)
            start += len(self.labels[token])
            row = arcs[state[token]]
        return path

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.walk(word.encode()))
        if len(self) < REMEMBERED and len(word) <= SHORT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; the names of special tokens in it stand for these tokens."""
        parts = self.marks.split(text) if self.marks else [text]
        found: list[int] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self.special[part])
            else:
                found += chain.from_iterable(map(self.__getitem__, self.split.findall(part)))
        return found

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``id_col``, ids (array of int) and decoded; with ``digests``, in their place, n_tokens,
    ids_sha256 (of the decimal ids joined by commas) and decoded_sha256. A NULL text counts as empty and has no
    ids; repeated rows give repeated rows; an empty table gives none. The automaton is built once and sent to
    the workers; its size depends on the vocabulary alone (20 MB for 50,000 merges).
    """
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()
    spark = docs.sparkSession
    automaton = spark.sparkContext.broadcast(compile_tokenizer(read_file(spark, tokenizer_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(automaton.value)

        def digest(values: list[str]) -> pa.Array:
            return pa.array([hashlib.sha256(v.encode()).hexdigest() for v in values], pa.string())

        for batch in slices(batches, text_col):
            ids = [codec.encode(t) for t in texts(batch, text_col)]
            decoded = [codec.decode(i) for i in ids]
            if digests:
                columns = {
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": digest([",".join(map(str, i)) for i in ids]),
                    "decoded_sha256": digest(decoded),
                }
            else:
                columns = {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns.values()], [id_col, *columns])

    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, {made}")
