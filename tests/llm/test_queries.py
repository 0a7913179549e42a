"""The corpus queries over whole tables, column by column against plain Python and the tokenizers' own libraries."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tunelog.llm import queries
from tunelog.llm.byte_pairs import SPLIT
from tunelog.sources.tables import read_table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def results(spark, folder, query):
    return [r.asDict() for r in query(spark, folder).collect()]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """Texts by id; a missing one is None."""
    return {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_shards_balance_bytes(spark, sf0001, docs):
    rows = results(spark, sf0001, queries.shard_documents)
    sizes = {i: len((t or "").encode()) for i, t in docs.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (sizes[i] + 8, zlib.crc32((t or "").encode())) for i, t in docs.items()
    }
    slots, loads = defaultdict(list), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)}
    # No shard exceeds the mean by more than the longest document.
    assert max(loads.values()) <= sum(loads.values()) / 24 + max(sizes.values()) + 8


def test_edited_texts_are_made_with_the_next_document(spark, sf0001, docs):
    order = sorted(docs, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    rows = {r["doc_id"]: r for r in results(spark, sf0001, queries.edit_fingerprints_with_next)}
    assert rows.keys() == docs.keys()
    for i, row in rows.items():
        text, after = docs[i] or "", docs[following[i]] or ""
        half = len(text) // 2
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(text[: len(text) - half] + after[:half]))
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        if text == after:
            assert row["fingerprint"] == rows[following[i]]["fingerprint"] and row["near_next"] == 1


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """Kind, start and end of plain identifiers, by kind and place."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
    }
    for kind, (pattern, valid) in patterns.items():
        for m in re.finditer(pattern, text):
            if valid(m[0], re.sub("[^0-9]", "", m[0])):
                yield f"{kind}:{m.start()}:{m.end()}"


def test_plain_private_data_is_all_found(spark, sf0001, docs):
    rows = results(spark, sf0001, queries.private_data_spans)
    assert Counter(r["doc_id"] for r in rows) == Counter(docs.keys())
    some = 0
    for r in rows:
        plain = list(plain_spans(docs[r["doc_id"]] or ""))
        spans = r["spans"].split(",") if r["spans"] else []
        some += len(plain)
        assert r["base_sha256"] == sha(",".join(plain)) and set(plain) <= set(spans)
        kinds = Counter(s.split(":")[0] for s in spans)
        assert all(r[f"n_{kind}"] == kinds[kind] for kind in ("email", "ip", "card", "phone"))
    assert some


def test_largest_id_of_each_text_stays(spark, sf0001, docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups = defaultdict(list)
    for i, text in docs.items():
        groups[(text or "").translate(lower)].append(i)
    want = {i: (max(own), len(own), i == max(own), sha(text)) for text, own in groups.items() for i in own}
    rows = results(spark, sf0001, queries.exact_copy_groups)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == want
    assert len(rows) == len(docs)


def test_pieces_hold_every_token_once(spark, sf0001, docs, library):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in results(spark, sf0001, queries.packed_sequences):
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for i, own in pieces.items():
        ids = np.array([*library.encode(docs[i] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, (piece, start, length, checksum) in enumerate(sorted(own)):
            assert (piece, start, checksum) == (number, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 2048 or number == 0
            at += length
        assert at == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048


def test_languages_of_held_out_documents(spark, sf0001, docs):
    rows = {r["doc_id"]: r for r in results(spark, sf0001, queries.document_languages)}
    lang = {r.doc_id: r.lang for r in read_table(spark, sf0001, "documents").collect()}
    assert rows.keys() == docs.keys()
    right = []
    for i, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        if not any(c.isalpha() for c in docs[i] or ""):
            assert row["lang_pred"] == "und"
        elif row["held_out"] and lang[i]:
            right.append(row["lang_pred"] == lang[i])
    assert np.mean(right) > 0.9


def test_tokens_equal_the_libraries(spark, sf0001, docs, library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for query, encode, between in (
        (queries.byte_pair_round_trip, plain.encode_ordinary, " "),
        (queries.automaton_round_trip, lambda t: library.encode(t, add_special_tokens=False).ids, ","),
    ):
        rows = results(spark, sf0001, query)
        assert len(rows) == len(docs)
        for r in rows:
            text = docs[r["doc_id"]] or ""
            ids = encode(text)
            assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), sha(between.join(map(str, ids))), sha(text))


def test_clusters_follow_their_centroids(spark, sf0001):
    rows = results(spark, sf0001, queries.embedding_clusters)
    vectors = {}
    for r in read_table(spark, sf0001, "embeddings").collect():
        own = np.array([np.nan if x is None else x for x in r.embedding or []], np.float64)
        if len(own) == 64 and np.isfinite(own).all():
            vectors[r.vec_id] = np.floor(64 * own).astype(np.int64)
    ids = sorted(vectors)
    table = np.array([vectors[i] for i in ids])
    centroids = np.array([vectors[i] for i in sorted(ids, key=lambda i: sha(f"1:{i}"))[:16]])
    for moves in range(4):
        distance = ((table[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster.tolist()) if moves < 3 else ():
            centroids[c] = table[cluster == c].sum(axis=0) // (cluster == c).sum()
    near = distance.min(axis=1)
    want = {
        i: (c, d, near[cluster == c].sum(), near.sum(), sha(",".join(map(str, centroids[c]))))
        for i, c, d in zip(ids, cluster.tolist(), near.tolist(), strict=True)
    }
    columns = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert {r["vec_id"]: tuple(r[c] for c in columns) for r in rows} == want


def test_variants_are_the_counted_words(spark, sf0001, docs):
    counts = Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, text in docs.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{i}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1 :] if h % 97 == 0 else run] += 1
    rows = {r["word"]: r for r in results(spark, sf0001, queries.word_variants)}
    assert {w: r["n"] for w, r in rows.items()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    for r in rows.values():
        assert (r["form"] is None) == (r["form_n"] is None)
        assert r["form"] is None or rows[r["form"]]["n"] == r["form_n"] >= 2 * r["n"]
        assert r["root"] == (rows[r["form"]]["root"] if r["form"] else r["word"])


def test_pages_and_conversations_are_complete(spark, sf0001):
    pages = results(spark, sf0001, queries.page_articles)
    assert Counter(p["page_id"] for p in pages) == Counter(r.page_id for r in read_table(spark, sf0001, "pages").collect())
    assert all(p["n_chars"] == len(p["text"]) and p["text"] == p["text"].strip() for p in pages)
    given = {r.conv_id for r in read_table(spark, sf0001, "conversations").collect()}
    assert {r["conv_id"] for r in results(spark, sf0001, queries.repaired_conversations)} == given
