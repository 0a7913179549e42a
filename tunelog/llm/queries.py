"""Ready-to-run corpus queries: each takes a session and a data folder and returns a DataFrame.

They read the whole ``documents``, ``pages``, ``embeddings`` or ``conversations`` table. The
folder with the public tokenizer files comes from the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm import (
    byte_pairs,
    chat_turns,
    edit_fingerprints,
    exact_copies,
    language,
    merge_automaton,
    packing,
    page_text,
    pivot_clusters,
    private_data,
    sharding,
    shingle_join,
    spelling_variants,
)
from tunelog.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 of near-equal bytes, and its place there."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document, plain and disguised, with their spans."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, private_data.KINDS), F.sha2(joined(F.col("plain_spans")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    return byte_pairs.encode_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def edit_fingerprints_with_next(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, compared with each other and the next document's."""
    return edit_fingerprints.compare_with_next(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and number of links, at a similarity of 0.8 on five-word shingles."""
    return shingle_join.near_copy_groups(read_table(spark, folder, "documents"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered turn by turn."""
    return chat_turns.repair_turns(read_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, chosen by id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def automaton_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document by a tokenizer with special tokens, with digests of its ids and of what they decode to."""
    docs = read_table(spark, folder, "documents")
    return merge_automaton.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), digests=True)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding's cluster of sixteen, after the centroids have moved three times."""
    return pivot_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=16, rounds=3)


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """All frequent words with the spelling they are a variant of; one run of letters in 97 is misspelt on purpose."""
    docs = read_table(spark, folder, "documents")
    words = session.materialise(spelling_variants.count_words(docs, misspell_every=97), "words")
    return spelling_variants.spelling_variants(words)
