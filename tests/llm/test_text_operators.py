"""Sharding, exact copies, packing, byte pairs, private data and page text against brute force and round trips."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunelog.llm import byte_pairs, exact_copies, packing, page_text, private_data, sharding
from tunelog.llm.support import masked, membership_mask
from tunelog.session import fresh_dir

# Made-up rows: nulls, empty, repeated and long texts, letters that differ only in case, clashing extra columns.
ODD = [
    (1, "Same words here", 1, "a"),
    (2, "same WORDS here", 2, "b"),
    (3, None, 3, None),
    (4, "", None, "c"),
    (5, "É stays É", 5, "d"),
    (6, "é stays é", 6, "e"),
    (7, "don't  stop\n\n naïve 日本 🎉 123½ " * 400, 7, "f"),
    (7, "don't  stop\n\n naïve 日本 🎉 123½ " * 400, 7, "f"),
    (None, "no id", 8, "g"),
    (None, "no id", 9, "h"),
]
SCHEMA = "doc_id long, text string, shard int, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i * 7919 % 997)) for i in range(3000)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    load, place = Counter(), defaultdict(list)
    for r in out:
        load[r.shard] += r["size"]
        place[r.shard].append(r.slot)
        assert r.text_crc32 == zlib.crc32(rows[r.doc_id][1].encode()) and r["size"] == len(rows[r.doc_id][1]) + 8
    assert len(out) == 3000 and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in place.values())


def test_shards_are_even_when_an_id_repeats(spark):
    rows = [(i if i % 3 else None if i % 2 else 0, "x" * 50) for i in range(6000)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    load, place = Counter(r.shard for r in out), defaultdict(list)
    for r in out:
        place[r.shard].append(r.slot)
    assert len(out) == 6000 and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in place.values())


def test_shards_of_odd_rows(spark, odd):
    assert sharding.assign_shards(odd, 4).count() == len(ODD)
    assert sharding.assign_shards(odd.limit(0), 4).count() == 0


def test_rebalance_moves_little_and_keeps_versions(spark):
    sizes = [100 + i % 13 for i in range(400)]
    first = sharding.new_map(sizes, 4)
    grown = sharding.rebalance(first, sizes, 5)
    moved = [(a, b) for a, b in zip(first.owner, grown.owner, strict=True) if a != b]
    assert {b for _, b in moved} == {4} and len(moved) <= 85
    shrunk = sharding.rebalance(grown, sizes, 4)
    assert set(shrunk.owner) == {0, 1, 2, 3}
    path = fresh_dir(spark, "test-map")
    first.save(spark, path)
    grown.save(spark, path)
    assert sharding.SlotMap.load(spark, path) == grown and sharding.SlotMap.load(spark, path, 1) == first


def test_mask_has_every_member(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2000)
    mask = membership_mask(spark.createDataFrame([(int(h),) for h in hashes], "h long"), "h", 1 << 16)
    assert masked(mask, hashes).all() and masked(mask, hashes + 12345).mean() < 0.1


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_match_brute_force(odd):
    groups = defaultdict(list)
    for row in ODD:
        groups[ascii_lower(row[1])].append(row[0])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), i == keep, digest) for i in ids]
    # With so few bits every text counts as a possible copy, so its bytes alone decide.
    got = [tuple(r) for r in exact_copies.exact_copies(odd, mask_bits=64).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(map(tuple, exact_copies.exact_copies(odd).collect()), key=str) == sorted(want, key=str)
    left = exact_copies.drop_exact_copies(odd)
    assert left.columns == odd.columns
    assert sorted(ascii_lower(r.text) for r in left.collect()) == sorted(groups)
    assert exact_copies.exact_copies(odd.limit(0)).count() == exact_copies.drop_exact_copies(odd.limit(0)).count() == 0


def test_filters_split_further_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "GROUP_ROWS", 1)
    hashes = [int(h) for h in np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)]
    rows = spark.createDataFrame([(h,) for h in hashes + hashes[:700]], "fingerprint long").repartition(3)
    bits = exact_copies.quotient_bits(5700)
    filters = exact_copies.build_filters(rows, bits)
    assert bits == 13 and filters.select("quotient").distinct().count() > 1024
    assert sorted(r[0] for r in exact_copies.repeated_fingerprints(filters, bits).collect()) == sorted(hashes[:700])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_packing_plan_places_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=65)
    plan = packing.best_two_fit(counts)
    held = Counter()
    for mix in plan:
        assert sum(length * number for length, number in mix.pieces) <= 64
        for length, number in mix.pieces:
            held[length] += number * mix.copies
    assert held == Counter(lengths)
    assert sum(m.copies for m in plan) <= max(-(-sum(lengths) * 11 // (9 * 64)) + 1, sum(n > 32 for n in lengths) + sum(lengths) // 32)


def test_packed_sequences_hold_whole_documents(spark, odd, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = packing.pack_documents(odd, path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.piece, r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    for doc_id, text in ((5, ODD[4][1]), (3, ""), (4, "")):
        ids = [i for _, _, part in sorted(pieces[doc_id]) for i in part]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    long = [i for _, _, part in sorted(pieces[7])[::2] for i in part]  # the row is there twice
    assert long == [*tokenizer.encode(ODD[6][1], add_special_tokens=False).ids, 0]
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_byte_pairs_agree_with_the_vocabularys_tokenizer(odd, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        vocabulary = byte_pairs.read_ranks(f.read())
    ranks = {entry: rank for rank, entry in enumerate(vocabulary)}
    expected = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.encode_and_decode(odd, path).join(odd, "doc_id").collect():
        assert r.ids == expected.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    codec = byte_pairs.BytePairs(vocabulary)
    for text in (" " * 300 + "x", "a" * 5000, "\x00\x01�", "ſ 's 'S 12½", "<|endoftext|>"):
        assert codec.encode(text) == expected.encode_ordinary(text)
    digests = {r.doc_id: r for r in byte_pairs.encode_digests(odd, path).collect()}
    ids = expected.encode_ordinary(ODD[4][1])
    assert digests[5].n_tokens == len(ids)
    assert digests[5].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[5].decoded_sha256 == hashlib.sha256(ODD[4][1].encode()).hexdigest()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and private_data.luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1295.@+- (", max_size=60))
def test_plain_spans_match_the_patterns(text):
    assert sorted(private_data.plain_spans(text)) == sorted(by_pattern(text))


def test_disguised_identifiers_are_found_at_their_place():
    # Made-up identifiers.
    text = (
        "write to jo.doe [at] example (dot) com or ann at mail dot example dot org, "
        "jоe@exаmple.com; card ４５２４132264652876; plus one five five five two one two three four five six. "
        "look at one dot. We met at seven, two or three of us."
    )
    plain, every = private_data.all_spans(text)
    assert [(k, text[s:e]) for k, s, e in every if (k, s, e) not in plain] == [
        ("email", "jo.doe [at] example (dot) com"),
        ("email", "ann at mail dot example dot org"),
        ("email", "jоe@exаmple.com"),
        ("card", "４５２４132264652876"),
        ("phone", "plus one five five five two one two three four five six"),
    ]
    assert private_data.redact("mail a.b@c.de now") == "mail [EMAIL] now"


# Made-up identifiers, each disguised in part or in another mix.
MIXED = [
    ("email", "john [at] example dot com"),
    ("email", "john@example dot com"),
    ("email", "john at example (dot) com"),
    ("email", "john.doe at example.com"),
    ("email", "john88 at example.com"),
    ("email", "ann at mail.a.b.c.d.example dot org"),
    ("email", "john dot doe at example dot com"),
    ("email", "john dot doe@example.com"),
    ("email", "john (dot) doe at mail.example dot com"),
    ("ip", "10 dot 0 dot 0 dot 1"),
    ("ip", "one two seven dot 0.zero [dot] 1"),
    ("phone", "+49 30 123 four five six"),
    ("phone", "+49 30 12345 six seven"),
    ("card", "4111 1111 1111 111 one"),
    ("card", "four 111 1111-1111 one one one 1"),
]


@pytest.mark.parametrize("kind, hidden", MIXED)
def test_partly_disguised_identifiers_are_found_whole(kind, hidden):
    text = f"So, {hidden}, as they said."
    plain, every = private_data.all_spans(text)
    assert set(plain) <= set(every)
    assert [(k, text[s:e]) for k, s, e in every if (k, s, e) not in plain] == [(kind, hidden)]
    assert private_data.redact(text) == f"So, [{kind.upper()}], as they said."


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot on the map. She worked at a dot com company for one or two years, at three sites.",
        "Find us at example.com, or at www.example.com/shop; we met at home.Then we left at 7.30 for two days.",
        "She bought shoes at zappos.com after reviews at yelp.com and news at bbc.co.uk. Contact us at example.com, or write to us @ example.com.",
        "Look at polka dot dresses. The check-in at example.com is open until 5 at example.org.",
        "One, two, three, four, five, six, seven, eight, nine, zero, one, two, three, four, five, six. Two plus two is four.",
    ],
)
def test_prose_has_no_private_data(text):
    assert private_data.all_spans(text) == ([], [])


def test_words_that_lead_to_an_address():
    # Made-up addresses.
    for lead in ("email", "Contact", "write to", "her e-mail is:"):
        assert private_data.redact(f"{lead} john at example.com.") == f"{lead} [EMAIL]."


def test_a_number_does_not_grow_by_one_word():
    plain, every = private_data.all_spans("call +49 30 1234567 one day")
    assert plain == every == [("phone", 5, 19)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"ab1@.+ ", " at ", " dot ", "[at]", "(dot)", " one", "com", "ａ", "4111 1111 1111 1111", "+4930123456", "10.0.0.1"]), max_size=25))
def test_plain_spans_stay_beside_disguised_ones(parts):
    text = "".join(parts)
    plain, every = private_data.all_spans(text)
    assert plain == sorted(private_data.plain_spans(text), key=lambda s: (private_data.KINDS.index(s[0]), s[1]))
    assert not Counter(plain) - Counter(every) and len(set(every)) == len(every)
    assert all(0 <= start < end <= len(text) for _, start, end in every)


def test_very_many_disguised_addresses_take_linear_time():
    text = "jo.doe at example dot com, " * 100_000
    started = time.monotonic()
    assert len(private_data.all_spans(text)[1]) == 100_000
    assert time.monotonic() - started < 30


def test_private_data_of_odd_rows(odd):
    assert private_data.find_private_data(odd).where("size(spans) = 0").count() == len(ODD)
    assert sorted(map(tuple, private_data.redact_documents(odd).collect()), key=str) == sorted(ODD, key=str)
    assert private_data.find_private_data(odd.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies a lot.</div>
<div id="wrap"><div class="post"><h1>Title &amp; more</h1><p>First <b>bold</b>ly put.<br>Next   line.<p>Second
paragraph with a <a href="/x">link</a>, long enough to matter.</p></div><div class="sidebar">Other things</div>
<section id="comments"><p>First! I am a reader with a long opinion on this article and more.</p></section></div>
<form><input value="q"><button>Go</button></form><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article_alone():
    want = "Title & more First boldly put. Next line. Second paragraph with a link, long enough to matter."
    assert page_text.main_text(PAGE) == want


@pytest.mark.parametrize(
    "old, new",
    [
        ('<div id="wrap">', '<div id="wrap" class="content with-sidebar">'),
        ('<div id="wrap">', '<div class="site header-fixed"><main>'),
        ("</head><body>", '</head><body><form action="/" id="page">'),
        ("</head><body>", "<body>"),
        ("</head><body>", ""),
    ],
)
def test_wrappers_of_the_article_are_kept(old, new):
    want = "Title & more First boldly put. Next line. Second paragraph with a link, long enough to matter."
    assert old in PAGE and page_text.main_text(PAGE.replace(old, new)) == want


PLAIN_WORDS = "Plain words of an article that is long enough. " * 4
UNNAMED = f"""<html><body><div><a href="/">Home</a> <a href="/b">Blog</a> <a href="/c">About us</a></div>
<div><h1>A title</h1><p>{PLAIN_WORDS}</p><p>Short.</p><div><a href="/d">More of this</a></div><p>{PLAIN_WORDS}</p></div>
<div>Copyright 2024 Example Company, all rights reserved</div></body></html>"""


def test_density_finds_the_article_among_unnamed_blocks():
    assert page_text.main_text(UNNAMED) == f"A title {PLAIN_WORDS}Short. {PLAIN_WORDS}".strip()


def test_parts_of_an_article_are_joined():
    half = f"<div><p>{PLAIN_WORDS}</p><p>{PLAIN_WORDS}</p></div>"
    page = f"<div><h2>Title</h2><p>By Jo</p>{half}<div><a href=x>Other</a></div>{half}</div><div>Imprint</div>"
    assert page_text.main_text(page) == f"Title By Jo {PLAIN_WORDS * 4}".strip()


def test_text_straight_in_the_body():
    page = f"<body><ul><li><a href=x>Home</a></ul><h1>Title</h1><p>{PLAIN_WORDS}<p>End.</p><div>Imprint</div>"
    assert page_text.main_text(page) == f"Title {PLAIN_WORDS}End."


def test_names_are_only_hints_on_the_given_pages(spark, sf001):
    """Without class and id values, and with every named block a plain one, nearly all given pages give the same text."""
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect() if r.html]
    want = [page_text.main_text(p) for p in pages]
    bare = [re.sub(r'\s(class|id)="[^"]*"', "", p) for p in pages]
    assert [page_text.main_text(p) for p in bare] == want
    blocks = [re.sub(r"<(/?)(nav|article|footer)\b", r"<\1div", p) for p in bare]
    same = [page_text.main_text(p) == w for p, w in zip(blocks, want, strict=True)]
    assert sum(same) >= 0.97 * len(same)


@pytest.mark.parametrize("junk", ["<script ", "<svg ", "<! ", '<a "', "<!-- ", "<a '<b \""])
def test_broken_markup_is_read_in_linear_time(junk):
    started = time.monotonic()
    page_text.main_text("<p>x</p>" + junk * (5_000_000 // len(junk)))
    assert time.monotonic() - started < 20


def test_text_after_an_open_head_is_kept():
    assert page_text.main_text("<html><head><meta charset=utf-8><title>T</title> Plain words.") == "Plain words."


def test_pages_with_odd_markup(spark):
    pages = [
        (1, "u", None, 1),
        (2, "u", "", 2),
        (3, None, "plain words, no tags", 3),
        (4, "u", "<p>cut off <b>here <a hre", 4),
        (4, "u", "<p>cut off <b>here <a hre", 4),
        (5, "u", "<div>" * 3000 + "deep", 5),
        (6, "u", "</p></div><nav>only a menu</nav>", 6),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in page_text.extract_pages(df).collect())
    assert got == [
        (1, ""), (2, ""), (3, "plain words, no tags"), (4, "cut off here"), (4, "cut off here"), (5, "deep"), (6, ""),
    ]
    assert page_text.extract_pages(df.limit(0)).count() == 0
