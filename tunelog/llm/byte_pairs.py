"""Byte-level BPE encoding and decoding with a model serialised from a public vocabulary.

The vocabulary lists byte strings by rank. Each byte is mapped to a printable
character, so every entry becomes a piece of text whose score is its negative
rank, and a sentencepiece BPE model with these pieces merges in rank order.
The model is written directly, nothing is trained. Texts are split into
pre-tokens first; a pre-token never merges with its neighbours, so each
different one is encoded and decoded once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tunelog.llm.support import bounded, slices, texts

# How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 600_000


def read_ranks(lines: bytes) -> list[bytes]:
    """Vocabulary entries by rank, from a file of base64 entry and rank per line."""
    ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """A character for each byte that is neither white space nor a control character."""
    return {byte: chr(0x2800 + byte) for byte in range(256)}


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: an integer or a length-delimited value."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def serialise(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model with one piece per entry, in rank order, and an unknown piece at the end."""
    mapped = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece("".join(mapped[b] for b in entry), -float(rank), normal) for rank, entry in enumerate(vocabulary)]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    # No dummy prefix, no white-space folding or escaping: the text is encoded as it is.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class BytePairs(dict):
    """A codec that maps each pre-token it has met to its ids, and so encodes it once."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = {entry: rank for rank, entry in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise(vocabulary))
        self.mapped = byte_characters()
        self.decimal = [str(rank) for rank in range(len(vocabulary))]
        self.split = regex.compile(SPLIT)

    def __missing__(self, token: str) -> tuple[int, ...]:
        data = token.encode()
        rank = self.whole.get(data)
        # An entry of the vocabulary is one token, whichever merges lead to it.
        ids = (rank,) if rank is not None else tuple(self.model.encode(data.decode("latin-1").translate(self.mapped)))
        if len(self) < REMEMBERED:
            self[token] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split.findall(text))))

    def spell(self, ids: list[int]) -> str:
        """The ids as decimal numbers, joined by spaces."""
        return " ".join(map(self.decimal.__getitem__, ids))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes: from the local disk, or through Spark where the path names a store."""
    if "://" not in path and os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> BytePairs:
    return BytePairs(read_ranks(ranks))


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ids (array of int) and decoded (binary, equal to the
    text's UTF-8). A NULL text counts as empty and has no ids; repeated rows give
    repeated rows; an empty table gives none.
    """
    return _map_ids(docs, ranks_path, id_col, text_col, digests=False)


def encode_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_and_decode`, but digests in place of the ids and bytes, so that neither is moved.

    Returns ``id_col``, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256.
    """
    return _map_ids(docs, ranks_path, id_col, text_col, digests=True)


def _map_ids(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, digests: bool) -> DataFrame:
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in slices(batches, text_col):
            ids = [codec.encode(t) for t in texts(batch, text_col)]
            decoded = [codec.decode(i) for i in ids]
            if digests:
                columns = {
                    "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(codec.spell(i).encode()).hexdigest() for i in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string()),
                }
            else:
                columns = {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.binary())}
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns.values()], [id_col, *columns])

    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded binary"
    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, {made}")
