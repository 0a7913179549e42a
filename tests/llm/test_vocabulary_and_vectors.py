"""The tokenization automaton, clustering with pivots and spelling variants, against libraries and brute force."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunelog.llm import merge_automaton, pivot_clusters, spelling_variants

ODD = [
    (1, "The <|endoftext|> mark, don't  stop\n\n naïve 日本 🎉 123½", "a"),
    (2, None, "b"),
    (3, "", None),
    (4, "a" * 5000 + " " * 300 + "-" * 999, "c"),
    (4, "a" * 5000 + " " * 300 + "-" * 999, "c"),
    (None, "no id", "d"),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    with open(tokenizer_path, "rb") as f:
        return merge_automaton.Codec(merge_automaton.compile_tokenizer(f.read()))


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet="aetinosh THE'.,\n19-", max_size=200))
def test_ids_equal_the_librarys(codec, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert codec.encode(text) == ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(data=st.data())
def test_automaton_of_small_merges_pairs_in_rank_order(data):
    letters = [b"a", b"b", b"c"]
    labels, merges = list(letters), []
    for _ in range(data.draw(st.integers(1, 8))):
        left, right = data.draw(st.integers(0, len(labels) - 1)), data.draw(st.integers(0, len(labels) - 1))
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    codec = merge_automaton.Codec(merge_automaton.compile_merges(labels, merges))
    word = data.draw(st.text(alphabet="abc", min_size=1, max_size=12)).encode()
    ids = [letters.index(bytes([b])) for b in word]
    for left, right, merged in merges:
        joined = []
        for i in ids:
            if i == right and joined and joined[-1] == left:
                joined[-1] = merged
            else:
                joined.append(i)
        ids = joined
    assert codec.walk(word) == ids


def test_encoding_odd_rows(spark, tokenizer_path, library):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, ids string").repartition(3)
    rows = merge_automaton.encode_texts(docs, tokenizer_path).collect()
    want = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, _ in ODD)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in rows) == want
    digests = merge_automaton.encode_texts(docs, tokenizer_path, digests=True).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert Counter(map(tuple, digests)) == Counter((i, len(ids), sha(",".join(map(str, ids))), sha(t)) for i, ids, t in want.elements())
    assert merge_automaton.encode_texts(docs.limit(0), tokenizer_path).count() == 0


def clustered(rows, clusters, rounds):
    """Brute force with plain integers: (id, cluster, distance) of every complete vector, and the centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assigned():
        squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
        return [min((squared(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assigned()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, near, strict=True) if c == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return [(i, c, d) for (i, _), (d, c) in zip(kept, assigned(), strict=True)], centroids


def test_clusters_match_brute_force(spark):
    chance = random.Random(5)
    middles = [[chance.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + chance.gauss(0, 0.2) for x in middles[i % 5]]) for i in range(300)]
    rows += rows[:20]  # repeated rows
    rows += [(900, None), (901, [0.5] * 63), (902, [None] + [0.1] * 63), (903, [math.nan] + [0.1] * 63), (904, [math.inf] + [0.1] * 63)]
    frame = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = pivot_clusters.cluster_vectors(frame, clusters=9, rounds=3, pivots=4).collect()
    want, centroids = clustered(rows, 9, 3)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found) == Counter(want)
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_pivots_rule_out_most_centroids_of_separate_groups():
    chance = np.random.default_rng(1)
    middles = chance.integers(-4000, 4000, (16, 64))
    vectors = np.repeat(middles, 50, axis=0) + chance.integers(-20, 20, (800, 64))
    pivots = pivot_clusters.spread_out(vectors[::25], 8)
    bound = np.abs(pivot_clusters.distances(vectors, pivots)[:, None] - pivot_clusters.distances(middles, pivots)[None]).max(axis=2)
    cluster, squared = pivot_clusters.nearest(vectors, pivot_clusters.distances(vectors, pivots), middles, pivots)
    assert (cluster == np.repeat(np.arange(16), 50)).all()
    assert (bound**2 <= squared[:, None]).mean() < 0.1


def test_clusters_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (3, [1e30] * 64)], schema)
    found = {r.vec_id: r for r in pivot_clusters.cluster_vectors(few).collect()}
    assert (found[1].cluster, found[2].cluster, found[2].inertia) == (0, 0, 0)  # equal vectors: the smaller number
    assert found[3].cluster is None and found[3].distance is None and found[3].inertia is None
    assert pivot_clusters.cluster_vectors(few.limit(0)).count() == 0


def misspelt(record, run, every):
    checksum = zlib.crc32(f"{record}:{run}".encode())
    place = checksum % len(run)
    return run[:place] + run[place + 1 :] if checksum % every == 0 else run


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("cell", [1 << 17, 200])
def test_variants_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 4)
    chance = random.Random(3)
    stems = ["".join(chance.choice("abcdeéß") for _ in range(chance.randint(5, 9))) for _ in range(40)]
    texts = []
    for _ in range(500):
        word = stems[int(chance.triangular(0, 39.99, 0))]
        place = chance.randrange(len(word))
        kind = chance.random()
        if kind < 0.2:
            word = word[:place] + chance.choice("abcé") + word[place + (kind < 0.1) :]
        texts.append(" ".join([word.upper() if kind > 0.9 else word] * 3))
    rows = [*enumerate(texts), (None, "abcdea, abcdea; abcdea"), (7, None), (8, ""), (9, "x1y2 " + "long" * 90)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    words = spelling_variants.count_words(docs, misspell_every=5)
    count = Counter()
    lower = str.maketrans(spelling_variants.UPPER, spelling_variants.LOWER)
    for i, text in rows:
        letters = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        count.update(misspelt("" if i is None else i, run.translate(lower), 5) for run in letters.split())
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    assert dict(map(tuple, words.select("word", "n").collect())) == count
    want, form = set(), {}
    near = {w: [v for v in count if one_edit_apart(w, v)] for w in count}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        if best and count[best] >= 2 * count[w]:
            form[w] = best
    for w in count:
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, count[w], len(near[w]), count.get(form.get(w))))
    assert len(form) > 20
    found = spelling_variants.spelling_variants(words, cell_letters=cell).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_variants_of_an_empty_table(spark):
    words = spelling_variants.count_words(spark.createDataFrame([], "doc_id long, text string"))
    assert spelling_variants.spelling_variants(words).count() == 0
