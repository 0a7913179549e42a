"""Fingerprints, near copies, languages, chat repair and the pipeline against brute force and held-out data."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tunelog.llm import chat_turns, edit_fingerprints, language, shingle_join
from tunelog.llm.components import components

# Made-up rows: nulls, empty and repeated texts and ids, and an extra column with a name the operators use.
SOME = " ".join(f"w{i}" for i in range(60))
ODD = [
    (1, SOME, "x"),
    (2, SOME.replace("w59", "end"), "x"),
    (3, SOME.upper(), None),
    (4, None, "x"),
    (5, "", "x"),
    (6, "two words", "x"),
    (6, "two words", "x"),
    (7, "Two  words", "x"),
    (8, " ".join(f"v{i}" for i in range(9000)), "x"),
    (None, "no id at all but some words in here", "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, set_key string").repartition(3)


@pytest.fixture(scope="module")
def pieces_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_groups(rows):
    sets = [shingles(r[1]) for r in rows]
    links, root = Counter(), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                root[find(a)] = find(b)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[find(i)].append(i)
    out = []
    for members in groups.values():
        largest = max((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        out += [(rows[i][0], largest, len(members), links[i]) for i in members]
    return sorted(out, key=str)


def near_copies_of(rng, copies):
    words = [f"t{rng.randrange(5000)}" for _ in range(rng.randrange(20, 120))]
    for _ in range(copies):
        own = list(words)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = f"t{rng.randrange(5000)}"
        yield " ".join(own)


@pytest.mark.parametrize("block", [512, 8])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)  # small blocks make groups meet across tasks
    rng = random.Random(block)
    rows = [(i, t, "x") for i, t in enumerate(t for n in [40, 9, 2, 2, *[1] * 20] for t in near_copies_of(rng, n))] + ODD
    df = spark.createDataFrame(rows, "doc_id long, text string, set_key string")
    got = sorted(map(tuple, shingle_join.near_copy_groups(df).collect()), key=str)
    assert got == brute_force_groups(rows)


def test_dropping_near_copies_keeps_one_row_of_each_group(odd):
    left = shingle_join.drop_near_copies(odd)
    assert left.columns == odd.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [3, 5, 7, 8, None]
    assert shingle_join.drop_near_copies(odd.limit(0)).count() == shingle_join.near_copy_groups(odd.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    root = {n: n for e in edges for n in e}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    alone = {a for a, b in edges if a == b} - got.keys()
    assert got == {n: find(n) for n in root if n not in alone}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abc", max_size=9), st.text(alphabet="abc", max_size=9))
def test_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    assert edit_fingerprints.edit_distance(a, b, 20) == row[-1]
    assert edit_fingerprints.edit_distance(a, b, row[-1] - 1) is None


def test_fingerprints_follow_the_edits():
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400))
    other = " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400))
    few = text[:300] + "z" + text[300:900] + text[901:]
    own, same, near, half, far = edit_fingerprints.fingerprints([text, text, few, edit_fingerprints.edited_text(text, other), other])
    like = lambda x: edit_fingerprints.likeness(own, x)
    assert like(same) == 1 and like(near) > 0.85 and 0.2 < like(half) < 0.8 and like(far) < 0.15


@pytest.mark.parametrize("size", [1, 20, 60, 90, edit_fingerprints.LONGEST])
def test_every_character_of_a_passage_counts(size):
    def uncut(text):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return len(edit_fingerprints._cuts(codes, np.array([size]))) == 1

    rng = random.Random(size)
    text = next(t for _ in range(10_000) if uncut(t := "".join(rng.choices("abcdefgh", k=size))))
    changed = [c for i in range(size) if uncut(c := text[:i] + "z" + text[i + 1 :])]
    assert len(changed) > size / 2
    own, *others = edit_fingerprints.fingerprints([text, *changed])
    assert all(edit_fingerprints.likeness(own, other) < 1 for other in others)


def test_texts_are_compared_with_the_next_document(spark, odd):
    rows = [(i * 7 % 101, f"text {i} " * (i % 9)) for i in range(100)]
    for given_rows, df in ((rows, spark.createDataFrame(rows, "doc_id long, text string")), (ODD, odd)):
        order = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in given_rows), reverse=True)
        want = []
        for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            own, changed, following = edit_fingerprints.fingerprints([text, edited, after])
            like = edit_fingerprints.likeness
            digest = hashlib.sha256(edited.encode()).hexdigest()
            want.append((doc_id, len(text), digest, own.tobytes().hex(), changed.tobytes().hex(), like(own, changed), like(own, following)))
        got = [tuple(r) for r in edit_fingerprints.compare_with_next(df).fillna({"doc_id": -1}).collect()]
        assert sorted(got) == sorted(want)
    assert edit_fingerprints.compare_with_next(odd.limit(0)).count() == 0


def test_similar_documents_are_verified(odd):
    found = edit_fingerprints.similar_documents(odd.where("doc_id = 1"), odd, most=5)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0), (1, 2, 3)}


@pytest.mark.parametrize(("size", "changes"), [(200, 5), (500, 12), (1000, 20)])
def test_similar_documents_are_found(spark, size, changes):
    # Made-up texts of random words, and the same texts with letters replaced, dropped and added.
    draw = random.Random(size)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(2000)]
    originals, changed = [], []
    for i in range(150):
        text = " ".join(draw.choices(words, k=size))[:size]
        originals.append((i, text))
        letters = list(text)
        for _ in range(changes):
            at = draw.randrange(len(letters))
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "e", "x"])
        changed.append((i, "".join(letters)))
    frames = [spark.createDataFrame(rows, "doc_id long, text string") for rows in (changed, originals)]
    found = {(r.query_id, r.doc_id) for r in edit_fingerprints.similar_documents(*frames, most=changes).collect()}
    assert found <= {(i, i) for i in range(150)} and len(found) >= 135


def test_lattice_sums_all_segmentations():
    lookup = language.Pieces(["▁", "▁a", "a", "b", "ab", "▁ab"])
    chance = np.array([[0.1], [0.2], [0.15], [0.25], [0.05], [0.2], [0.01], [0.0]])
    ((_, lattice),) = lookup.lattices(["ab"])
    # ▁ a b, ▁ ab, ▁a b, ▁ab
    want = 0.1 * 0.15 * 0.25 + 0.1 * 0.05 + 0.2 * 0.25 + 0.2
    assert lattice.forward(chance)[-1][0, 0] == pytest.approx(want)
    assert lattice.backward(chance)[0][0, 0] == pytest.approx(want)


def test_language_of_held_out_documents(spark, sf001, odd, pieces_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    model = language.train(docs.where(~held_out), pieces_path)
    found = docs.where(held_out).select("lang", language.language_of(docs, model).alias("found"))
    right = found.where("lang = found.lang").count()
    assert right >= 0.97 * found.count()
    got = odd.select("text", language.language_of(odd, model).alias("found")).collect()
    assert all((r.found.lang == "und") == (not r.text) and 0 <= r.found.score <= 1 for r in got)
    assert language.keep_identified(odd, model, least=0).columns == odd.columns
    nothing = language.train(odd.limit(0).withColumn("lang", F.lit("en")), pieces_path)
    assert odd.limit(0).select(language.language_of(odd, nothing)).count() == 0


def test_documents_without_any_label_are_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(50).withColumn("lang", F.lit(None).cast("string"))
    digits = docs.limit(1).withColumn("text", F.lit("12 34"))
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(digits), sf001)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 40


def cheapest(given_roles):
    """The least cost over all ways to name the turns."""
    best = float("inf")
    for roles in product(range(3), repeat=len(given_roles)):
        state, cost = chat_turns.START, 0.0
        for given_role, role in zip(given_roles, roles, strict=True):
            cost += chat_turns.step_cost(state, chat_turns.known_role(given_role), role)
            state = role
        best = min(best, cost + chat_turns.final_cost(state))
    return best


PRICES = {"merge": chat_turns.MERGE, "relabel": chat_turns.RELABEL}


@pytest.mark.parametrize("chunk", [1024, 3])
def test_roles_are_repaired_at_least_cost(spark, monkeypatch, chunk):
    monkeypatch.setattr(chat_turns, "CHUNK", chunk)  # small chunks cut conversations apart
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "User ", None, "tool"]
    # Made-up turns.
    chats = {c: [rng.choice(roles) for _ in range(rng.randrange(1, 8))] for c in range(40)}
    rows = [(c, t, r, f"{c}.{t}", 0) for c, chat in chats.items() for t, r in enumerate(chat)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int").repartition(5)
    repaired = chat_turns.repair_turns(df)
    texts = {r.conv_id: r.text for r in chat_turns.conversation_texts(repaired).collect()}
    for c, chat in chats.items():
        shown = [line[2:-2] for line in texts[c].split("\n") if line.startswith("<|") and line != "<|end|>"]
        assert shown[shown[0] == "system" :] == ["user", "assistant"] * ((len(shown) - (shown[0] == "system")) // 2), c
        places = [texts[c].index(f"{c}.{t}") for t in range(len(chat))]
        assert places == sorted(places)
    cost = Counter()
    for r in repaired.collect():
        cost[r.conv_id] += sum(PRICES.get(a, 0) for a in r.action.split("+"))
    for c, chat in chats.items():
        turns_shown = texts[c].count("<|end|>")
        merged = sum("merge" in r.action for r in repaired.where(f"conv_id = {c}").collect()) if c < 3 else None
        if merged is not None:
            inserted = turns_shown - (len(chat) - merged)
            assert cost[c] + chat_turns.INSERT * inserted == cheapest(chat)
        else:
            assert cost[c] <= cheapest(chat)


def test_a_conversation_that_repeats_its_numbers_is_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(chat_turns, "CHUNK", 50)
    written, materialise = {}, chat_turns.session.materialise

    def watched(df, purpose):
        written[purpose] = materialise(df, purpose)
        return written[purpose]

    monkeypatch.setattr(chat_turns.session, "materialise", watched)
    # Made-up turns: most have no conversation, few numbers and equal texts.
    rows = [(None, i % 3, "user", f"t{i % 2}") for i in range(2000)] + [(i % 40, i // 40, "assistant", f"a{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    found = chat_turns.repair_turns(df).collect()
    places = defaultdict(list)
    for r in found:
        places[r.conv_id].append((r.position, r.turn))
    assert len(found) == len(rows)
    assert written["chat-chunks"].where("__conv = ''").count() == 2000 / 50
    for own in places.values():
        own.sort()
        assert [p for p, _ in own] == list(range(len(own))) and [t for _, t in own] == sorted(t for _, t in own)


def test_chats_of_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert chat_turns.repair_turns(df).count() == 4 and chat_turns.repair_turns(df.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / name))
        docs, before = spark.read.parquet(str(tmp_path / name)), docs.count()
        assert 0.85 * before < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
