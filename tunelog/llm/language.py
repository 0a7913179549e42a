"""Language identification with unigram piece models, summed over all segmentations.

The pieces come from a fixed public vocabulary. For each language a unigram
model gives every piece a probability. A word can be cut into pieces in many
ways; a forward pass adds up the probabilities of all of them, so no single
segmentation has to be chosen. A text's score is the product over its words.
Piece probabilities are learned from labelled texts by expectation maximisation:
forward and backward passes share each word's count out among its pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.byte_pairs import read_file
from tunelog.llm.support import bounded, slices, texts

UNKNOWN = "und"
TRAINING_ROWS = 20_000
ROUNDS = 2
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"  # marks the start of a word in the vocabulary
LONGEST_WORD = 24
REMEMBERED = 150_000
PORTION = 1 << 20  # characters whose words are held at a time
NEW_WORDS = 5_000
HASH_FACTOR = 0x9E3779B97F4A7C15


def read_pieces(model: bytes) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary that can occur in lower-case words."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()) if not vocabulary.is_control(i)]
    fit = re.compile(rf"{START}?[^\W\d_]*")
    return [p for p in pieces if p and p == p.lower() and fit.fullmatch(p)]


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return LETTERS.findall(text.lower())


@dataclass
class Lattice:
    """All segmentations of words of one length: the piece behind every (start, end)."""

    spans: list[tuple[int, int]]
    pieces: np.ndarray  # a row per word, a column per span

    def forward(self, chance: np.ndarray) -> list[np.ndarray]:
        """Per position, the probability of all segmentations of what comes before it, by word and language."""
        length = self.spans[-1][1]
        reached = [np.ones((len(self.pieces), chance.shape[1]))] + [0.0] * length
        for column, (start, end) in enumerate(self.spans):
            reached[end] = reached[end] + reached[start] * chance[self.pieces[:, column]]
        return reached

    def backward(self, chance: np.ndarray) -> list[np.ndarray]:
        length = self.spans[-1][1]
        left = [0.0] * length + [np.ones((len(self.pieces), chance.shape[1]))]
        for column in range(len(self.spans) - 1, -1, -1):
            start, end = self.spans[column]
            left[start] = left[start] + left[end] * chance[self.pieces[:, column]]
        return left


class Pieces:
    """The vocabulary as a lookup table. One more entry stands for letters it lacks, another for no piece.

    Pieces are found by a 64-bit hash that grows letter by letter, so that one
    pass over many words looks up all their parts of a length together.
    """

    def __init__(self, pieces: list[str]):
        self.letter, self.none = len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([reduce(lambda h, c: (h * HASH_FACTOR + ord(c)) % (1 << 64), piece, 0) for piece in pieces], np.uint64)
        self.places = np.argsort(hashes)
        self.hashes = hashes[self.places]

    def find(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], missing)

    def lattices(self, words: list[str]) -> Iterator[tuple[list[int], Lattice]]:
        """The words' lattices by length, with the words' indices. A long word is cut into parts."""
        by_length: dict[int, tuple[list[int], list[str]]] = {}
        for i, word in enumerate(words):
            marked = START + word
            for at in range(0, len(marked), LONGEST_WORD):
                part = marked[at : at + LONGEST_WORD]
                indices, parts = by_length.setdefault(len(part), ([], []))
                indices.append(i)
                parts.append(part)
        for length, (indices, parts) in by_length.items():
            # In order of their end, so that all ways to a start are known before it is used.
            spans = [(s, e) for e in range(1, length + 1) for s in range(max(0, e - self.longest), e)]
            column = {span: i for i, span in enumerate(spans)}
            letters = np.array(parts, f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)
            found = np.empty((len(parts), len(spans)), np.int32)
            hashes = np.zeros_like(letters)
            for size in range(1, min(length, self.longest) + 1):
                hashes = hashes[:, : length - size + 1] * np.uint64(HASH_FACTOR) + letters[:, size - 1 :]
                columns = [column[s, s + size] for s in range(length - size + 1)]
                found[:, columns] = self.find(hashes, self.letter if size == 1 else self.none)
            yield indices, Lattice(spans, found)


@dataclass(frozen=True)
class Model:
    """Piece probabilities by language; ``chance`` has a row per piece and a column per language."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray


class Scorer:
    """Scores texts under a model, remembering the first words it has met: common ones come early."""

    def __init__(self, model: Model):
        self.model, self.pieces = model, Pieces(model.pieces)
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def learn(self, words: set[str]) -> None:
        while len(self.known) > REMEMBERED:
            self.known.popitem()  # the latest
        self.table = self.table[: len(self.known)]
        new = [w for w in words if w not in self.known]
        scores = np.zeros((len(new), len(self.model.languages)))
        for start in range(0, len(new), NEW_WORDS):
            for indices, lattice in self.pieces.lattices(new[start : start + NEW_WORDS]):
                np.add.at(scores, np.array(indices) + start, np.log(lattice.forward(self.model.chance)[-1]))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.table = np.concatenate([self.table, scores.astype(np.float32)])

    def predict(self, text: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's most probable language and its posterior probability."""
        words = [words_of(t) for t in text]
        self.learn(set(chain.from_iterable(words)))
        sizes = np.array([len(w) for w in words])
        flat = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        total = np.zeros((len(text), self.table.shape[1]))
        if len(flat):
            some = sizes > 0
            total[some] = np.add.reduceat(self.table[flat].astype(np.float64), (np.cumsum(sizes) - sizes)[some])
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = [any(map(str.isalpha, w)) for w in words]
        return [self.model.languages[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)], np.where(letters, score, 0.0)


def word_counts(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, word, n) over all given texts; each task adds up its own words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch.column(lang_col).to_pylist(), texts(batch, text_col), strict=True):
                counts.setdefault(lang, Counter()).update(words_of(text))
            langs = [lang for lang, own in counts.items() for _ in own]
            words = [word for own in counts.values() for word in own]
            n = [n for own in counts.values() for n in own.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64())], ["lang", "word", "n"]
            )

    found = labelled.select(lang_col, text_col).mapInArrow(run, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def train(
    labelled: DataFrame, vocabulary_path: str, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS, rounds: int = ROUNDS
) -> Model:
    """Fit piece probabilities on about ``rows`` labelled texts, chosen by hash; fewer if there are no more.

    Rows without a text or a label are left out. Without any labelled words the model knows no
    language: every text is then ``und``. Only sums per piece and language reach the driver.
    """
    spark = labelled.sparkSession
    pieces = read_pieces(read_file(spark, vocabulary_path))
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = session.materialise(word_counts(chosen, text_col, lang_col), "word-counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    size = len(pieces) + 2
    chance = np.full((size, max(1, len(languages))), 1 / size)
    for _ in range(rounds if languages else 0):
        chance[-1] = 0.0  # no piece
        used = np.zeros_like(chance)
        current = spark.sparkContext.broadcast((pieces, languages, chance))
        sums = counts.mapInArrow(lambda b: _expected(b, *current.value), "piece int, lang int, n double")
        found = sums.groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()  # pieces times languages at most
        used[found["piece"].to_numpy(), found["lang"].to_numpy()] = found["n"].to_numpy()
        # What a language has not shown is taken from all languages together, and a little from nowhere.
        shared = (used.sum(axis=1, keepdims=True) + 0.01) / (used.sum() + 0.01 * size)
        chance = (used + 10 * shared) / (used.sum(axis=0) + 10)
    chance[-1] = 0.0
    return Model(languages or [UNKNOWN], pieces, chance)


def _expected(batches: Iterator[pa.RecordBatch], pieces: list[str], languages: list[str], chance: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each piece is used in the words of a task, over all their segmentations."""
    lookup = Pieces(pieces)
    used = np.zeros_like(chance)
    for batch in batches:
        table = batch.to_pandas()
        for lang, own in table.groupby("lang"):
            column = languages.index(lang)
            n = own["n"].to_numpy(np.float64)
            model = chance[:, [column]]
            for indices, lattice in lookup.lattices(own["word"].tolist()):
                before, after = lattice.forward(model), lattice.backward(model)
                weight = n[indices] / before[-1][:, 0]
                for at, (start, end) in enumerate(lattice.spans):
                    piece = lattice.pieces[:, at]
                    share = weight * (before[start] * model[piece] * after[end])[:, 0]
                    used[:, column] += np.bincount(piece, share, len(chance))
    piece, lang = np.nonzero(used)
    yield pa.RecordBatch.from_arrays(
        [pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(used[piece, lang])], ["piece", "lang", "n"]
    )


def language_of(frame: DataFrame, model: Model, text_col: str = "text") -> Column:
    """A column (lang, score) for the whole texts of ``frame``.

    Texts without a letter, empty and NULL ones get the language ``und`` and score 0.
    """
    shared = bounded(frame).sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for column in batches:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            found = [scorer.predict(texts(part, "text")) for part in slices([batch], "text", PORTION)]
            langs = pa.array([x for lang, _ in found for x in lang], pa.string())
            scores = pa.array(np.concatenate([s for _, s in found] or [np.zeros(0)]))
            yield pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    return predict(F.col(text_col))


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is identified with a score of at least ``least``, unchanged.

    A model that was trained without labels can identify none; then all rows whose text has a letter are kept.
    """
    marked = docs.withColumn("__language", language_of(docs, model, text_col))
    if model.languages == [UNKNOWN]:
        return marked.where("__language.score > 0").drop("__language")
    return marked.where((F.col("__language.lang") != UNKNOWN) & (F.col("__language.score") >= least)).drop("__language")
