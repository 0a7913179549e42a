"""Personal data in texts, also when disguised, with spans in the original characters.

Plain identifiers are matched in the text as it is. Then a chain of small
transducers rewrites disguises: look-alike letters and digits of other
scripts, spelled-out digits, and "at" and "dot" in words or brackets. Each word
is rewritten by itself, so disguised and plain parts can mix; whether an
identifier comes out is for the patterns to say. A map of offsets is kept, so what
is found in the rewritten text is reported at its place in the source. Spans are in code points, their end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.llm.support import bounded, slices, text_udf, texts

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, each above its twin.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaopviABEZHIKMNOPTYX",
) | {wide: wide - 0xFEE0 for wide in range(0xFF01, 0xFF5F)}  # full-width forms follow ASCII's order
FOREIGN = re.compile(f"[{''.join(map(chr, LOOKALIKES))}]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5"} | {
    "six": "6", "seven": "7", "eight": "8", "nine": "9"
}
_NAMES = "|".join(DIGITS)
#: A spelled digit, with what parts it from a next one, or a plus before a digit.
SPELLED = re.compile(rf"\b(?:({_NAMES})\b(?:[ -]{{1,2}}(?=(?:{_NAMES})\b))?|plus\s{{1,3}}(?=[0-9]|(?:{_NAMES})\b))", re.IGNORECASE)
BRACKETED = re.compile(r"\s{0,3}[\[({<]\s{0,3}(at|@|dot|\.)\s{0,3}[\])}>]\s{0,3}", re.IGNORECASE)
DOT_WORD = re.compile(r"(?<=[a-z0-9_-])\s{1,3}dot\s{1,3}(?=[a-z0-9])", re.IGNORECASE)
_HIDDEN_DOT = r"(?:\s{1,3}dot\s{1,3}|\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3})"
#: "at" or a lone sign before a domain, whose dots may be hidden too. Whether it stands for the sign is for the words around it to say.
AT_WORD = re.compile(rf"\s{{1,3}}(?:at|@)\s{{1,3}}(?=([a-z0-9-]++(?:(?:\.|{_HIDDEN_DOT})[a-z0-9-]++)++))", re.IGNORECASE)
HIDDEN_BEFORE = re.compile(rf"{_HIDDEN_DOT}\Z", re.IGNORECASE)
#: Local parts that no word of prose looks like: parts joined by dots or underscores, or a name with a number.
NOT_A_WORD = re.compile(r"[A-Za-z][A-Za-z0-9+-]*(?:[._][A-Za-z0-9+-]+)+|[A-Za-z]{2,}[0-9]+")
#: What leads to an address: "email", "contact me", "write to", "e-mail is:".
LEADS_TO_ADDRESS = re.compile(r"\b(?:e-?mail|mail|contact|write|reach|address)(?:\s(?:me|us|him|her|them))?(?:\s(?:to|is|at))?\s?:?\s{1,3}\Z", re.IGNORECASE)
PRONOUNS = frozenset("me us him her them you it".split())
DETERMINERS = frozenset("the a an this that each every any some".split())


class Edit(NamedTuple):
    start: int
    end: int
    text: str


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised identifiers, leftmost and without overlaps in a kind."""
    found = []
    after = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            after = m.end()
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _spelled(text: str) -> Iterator[Edit]:
    for m in SPELLED.finditer(text):
        yield Edit(*m.span(), DIGITS[m[1].lower()] if m[1] else "+")


def _stands_for_sign(text: str, at: re.Match) -> bool:
    """Whether "at" before a domain makes an address of the word before it; in "shoes at example.com" it names a place.

    An address shows by a local part that is no plain word, by a domain with hidden dots, or by words such as "email" that lead to it.
    """
    domain, end = at[1], at.end(1)
    start = at.start()
    while start and text[start - 1] in LOCAL_PART:
        start -= 1
    local = text[start : at.start()]
    last = re.split(r"[^A-Za-z0-9]", domain)[-1]
    if not local or not (last.isalpha() and len(last) > 1 and (last.islower() or last.isupper())):
        return False
    if domain.lower().startswith("www.") or text[end : end + 1] == "/":
        return False
    if NOT_A_WORD.fullmatch(local) or HIDDEN_BEFORE.search(text[max(0, start - 12) : start]):
        return True
    if local.lower() not in PRONOUNS and LEADS_TO_ADDRESS.search(text[max(0, start - 30) : start]):
        return True
    # "At the dot com" and "at polka dot dresses" are prose.
    return not re.fullmatch(r"[A-Za-z0-9.-]+", domain) and re.match("[A-Za-z0-9-]+", domain)[0].lower() not in DETERMINERS and len(last) <= 4


def _at_and_dot(text: str) -> Iterator[Edit]:
    for m in BRACKETED.finditer(text):
        yield Edit(*m.span(), "@" if m[1].lower() in ("at", "@") else ".")
    for m in DOT_WORD.finditer(text):
        yield Edit(*m.span(), ".")
    for m in AT_WORD.finditer(text):
        if _stands_for_sign(text, m):
            yield Edit(*m.span(), "@")


def undisguise(text: str) -> tuple[str, list[Edit]]:
    """The text with disguises rewritten, and the edits to the source that do it, in order."""
    plain = text.translate(LOOKALIKES) if FOREIGN.search(text) else text  # one character for one: offsets hold
    letters = [Edit(*m.span(), plain[m.start()]) for m in FOREIGN.finditer(text)] if plain != text else []
    edits: list[Edit] = []
    # A longer edit comes before the letters in it.
    for edit in sorted([*letters, *_spelled(plain), *_at_and_dot(plain)], key=lambda e: (e.start, -e.end)):
        if edits and edit.start < edits[-1].end:
            continue
        edits.append(edit)
    parts, at = [], 0
    for edit in edits:
        parts += [plain[at : edit.start], edit.text]
        at = edit.end
    return "".join([*parts, plain[at:]]), edits


def disguised_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, spelled) in the source of identifiers that show only once disguises are rewritten.

    ``spelled`` is the number of rewritten parts in it.
    """
    rewritten, edits = undisguise(text)
    if not edits:
        return []
    # Where each edit's text lies in the rewritten text, and how far later characters have moved.
    starts, shifts, moved = [], [0], 0
    for edit in edits:
        starts.append(edit.start - moved)
        moved += edit.end - edit.start - len(edit.text)
        shifts.append(moved)

    def source(at: int, end: bool) -> int:
        k = bisect_right(starts, at)
        if k and at < starts[k - 1] + len(edits[k - 1].text):
            return edits[k - 1].end if end else edits[k - 1].start
        return at + shifts[k] + end

    found = []
    for kind, start, end in plain_spans(rewritten):
        if held := bisect_right(starts, end - 1) - bisect_right(starts, start - 1):
            found.append((kind, source(start, False), source(end - 1, True), held))
    return found


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and all spans, disguised ones included; by kind, then start.

    Plain spans always stay. A disguised one may overlap them, but adds something: it is no part of a plain one, and a number that
    is complete without it takes two spelled digits at least to grow ("+49 30 1234567 one day" has one number).
    """
    order = lambda span: (KINDS.index(span[0]), *span[1:])
    plain = sorted(plain_spans(text), key=order)
    ends = {kind: [end for k, _, end in plain if k == kind] for kind in KINDS}
    starts = {kind: [start for k, start, _ in plain if k == kind] for kind in KINDS}
    new = []
    for kind, start, end, parts in disguised_spans(text):
        first = bisect_right(ends[kind], start)  # the first plain one that ends behind its start
        if first < len(ends[kind]) and (at := starts[kind][first]) < end:
            inside = at <= start and end <= ends[kind][first]
            if inside or (kind in ("card", "phone") and parts < 2):
                continue
        new.append((kind, start, end))
    return plain, sorted(plain + new, key=order)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: ``id_col``, spans and plain_spans, arrays of (kind, start, end).

    ``spans`` has all identifiers; ``plain_spans`` has what shows without rewriting disguises.
    A NULL or empty text has no spans; repeated rows give repeated rows; an empty table gives none.
    """
    narrow = bounded(docs).select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = [all_spans(text) for text in texts(batch, text_col)]
            plain, every = (pa.array([[dict(zip(span.names, s, strict=True)) for s in f[i]] for f in found], pa.list_(span)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), every, plain], [id_col, "spans", "plain_spans"])

    kinds = "array<struct<kind: string, start: int, end: int>>"
    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, spans {kinds}, plain_spans {kinds}")


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets, such as ``[EMAIL]``.

    Identifiers that overlap are replaced together, by the kind of the one that starts first, the longest of these.
    """
    parts, at = [], 0
    for kind, start, end in sorted(all_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind; NULL texts and other columns stay.

    With ``length_col``, that column gets the new number of characters.
    """

    def clean(column: pa.Array) -> pa.Array:
        return pa.array([t if t is None else redact(t) for t in column.to_pylist()], pa.string())

    redacted = bounded(docs).withColumn(text_col, text_udf(clean, "string")(F.col(text_col)))
    if length_col:
        redacted = redacted.withColumn(length_col, F.char_length(text_col).cast("long"))
    return redacted.select(*[F.col(f"`{c}`") for c in docs.columns])
