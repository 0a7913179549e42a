"""The main text of web pages, found by composite text density.

A page is read into a tree. Every element gets its characters per tag,
lowered by the share of links in it. An element's density sum adds up its
children's densities; it is largest where many dense blocks stand side by
side, which is the article. What lies beside the path from the body to that element is judged
piece by piece: it joins if it is at least as dense as the least dense element on the path and holds a fair
share of the article's density. So menus, adverts and footers go whether or not their markup names them.

Tag names and class words serve as hints. Named menus, notices and comments are left out before, but never an element
that only wraps the page's content; and an <article> is taken as a whole.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tunelog.llm.support import bounded, slices, texts

#: A comment, a tag with its attributes, or a declaration. None reaches over an unquoted "<", so broken markup is read once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^<>]*>""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements whose content is no text of the page, each with what ends it.
OPAQUE = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
    for tag in ("script", "style", "template", "noscript", "textarea", "title", "iframe", "svg")
}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset("nav footer header aside button select dialog menu head object canvas audio video".split())
#: What a head can hold, besides scripts and the like; anything else begins the body.
HEAD = frozenset("base link meta".split())
#: Words in class, id or role that mark menus, notices, adverts, sidebars and reader comments.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A new element of these closes an open one of the same kind.
SIBLINGS = frozenset("p li dt dd option tr td th".split())
#: Inside an article, its own header holds the title, not the site's.
CONTENT = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are parts of a running text, never the whole of it.
FLOW = HEADINGS | frozenset("p ul ol dl li dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption address".split())
#: What lies beside the densest element needs this share of its density sum to be a further part of the article.
FAIR_SHARE = 0.3


class Element:
    """An element of the page with what its density needs."""

    __slots__ = ("tag", "parent", "children", "dropped", "doubtful", "chars", "tags", "link_chars", "link_tags", "own", "density", "sum")

    def __init__(self, tag: str, parent: "Element | None", dropped: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, False
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.own = 0
        self.density = self.sum = 0.0


def _boilerplate(tag: str, open_tags: dict[str, int]) -> bool:
    return tag in BOILERPLATE and not (tag == "header" and any(open_tags.get(t) for t in CONTENT))


def _marked(tag: str, attributes: str) -> bool:
    """Whether an element looks like a form or a part beside the content; it may still wrap the content."""
    if tag == "form":
        return True
    if tag in CONTENT or tag in BOILERPLATE or not attributes:
        return False
    return any(not MARKS.isdisjoint(WORDS.findall(m[1].lower())) for m in NAMES.finditer(attributes))


def _drop_marked(root: Element) -> None:
    """Drop marked elements that lie beside the content; those that wrap it stay.

    One that holds an article stays. So does one with more text than all that is unmarked around it, in the
    article it lies in or, on a page without any, in the page. Text in links does not count.
    """
    found = elements(root)
    if not any(e.doubtful for e in found):
        return
    text: dict[Element, int] = {}
    unmarked: dict[Element, int] = {}  # text outside marked elements within
    content: set[Element] = set()
    for e in reversed(found):
        kids = [c for c in e.children if isinstance(c, Element) and not c.dropped]
        own = 0 if e.tag == "a" else sum(len(c.strip()) for c in e.children if isinstance(c, str))
        text[e] = own + sum(text[k] for k in kids if e.tag != "a")
        unmarked[e] = own + sum(unmarked[k] for k in kids if e.tag != "a" and not k.doubtful)
        if e.tag in CONTENT and text[e] or any(k in content for k in kids):
            content.add(e)
    # Per element: whether it can wrap content, all text there, and the unmarked text around.
    around = {root: (root not in content, text[root], unmarked[root])}
    for e in found[1:]:
        possible, total, beside = around[e.parent]
        if e.doubtful:
            e.dropped = e not in content and not (possible and text[e] > beside and 4 * text[e] >= total)
            beside += unmarked[e]
        around[e] = (True, text[e], unmarked[e]) if e.tag in CONTENT else (possible, total, beside)


def parse(page: str) -> Element:
    """Read a page into a tree; unclosed, misnested and cut-off markup is tolerated."""
    root = Element("body", None)
    current, open_tags, at = root, {}, 0

    def close(tag: str) -> None:
        nonlocal current
        while current.parent is not None:
            ended, current = current.tag, current.parent
            open_tags[ended] -= 1
            if ended == tag:
                return

    while m := MARKUP.search(page, at):
        if m.start() > at:
            if current.tag == "head" and not page[at : m.start()].isspace():
                close("head")
            current.children.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in OPAQUE:
            if not m[1]:
                at = OPAQUE[tag].search(page, at).end()
            continue
        if open_tags.get("head") and not m[1] and tag not in HEAD:
            close("head")
        if m[1]:
            if open_tags.get(tag):
                close(tag)
        elif tag in VOID:
            current.children.append(" ")
        elif tag not in ("html", "body"):
            if tag in SIBLINGS and open_tags.get(tag) and not (tag == "li" and current.tag in ("ul", "ol")):
                close(tag)
            current = Element(tag, current, current.dropped or _boilerplate(tag, open_tags))
            current.doubtful = not current.dropped and _marked(tag, m[3])
            current.parent.children.append(current)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    rest = page[at:]
    broken = re.search(r"<(?:[a-zA-Z/!][^<>]*)?\Z", rest)  # a tag that the end of the page cuts off
    rest = rest[: broken.start()] if broken else rest
    if current.tag == "head" and rest.strip():
        close("head")
    current.children.append(rest)
    _drop_marked(root)
    return root


def elements(root: Element) -> list[Element]:
    """All elements that are not boilerplate, parents first."""
    found, pending = [], [root]
    while pending:
        element = pending.pop()
        found.append(element)
        pending += [c for c in element.children if isinstance(c, Element) and not c.dropped]
    return found


def composite_density(e: Element, link_share: float) -> float:
    """Characters per tag, lowered by links within the element relative to the page's share of link text."""
    if not e.chars:
        return 0.0
    plain = max(1, e.chars - e.link_chars)
    base = math.log(e.chars / plain * e.link_chars + link_share * e.chars + math.e)
    ratio = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
    return e.chars / max(1, e.tags) * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base), 1.0)


def measure(root: Element) -> list[Element]:
    """Fill in counts, densities and density sums from the leaves up."""
    found = elements(root)
    for e in reversed(found):
        e.own = sum(len(c.strip()) for c in e.children if isinstance(c, str))
        kids = [c for c in e.children if isinstance(c, Element) and not c.dropped]
        e.chars = e.own + sum(k.chars for k in kids)
        e.tags = sum(k.tags + 1 for k in kids)
        link = e.tag == "a"
        e.link_chars = e.chars if link else sum(k.link_chars for k in kids)
        e.link_tags = sum(k.link_tags + (k.tag == "a") for k in kids)
    share = root.link_chars / max(1, root.chars)
    for e in reversed(found):
        e.density = composite_density(e, share)
        blocks = [c for c in e.children if isinstance(c, Element) and not c.dropped]
        e.sum = e.own + sum(b.density for b in blocks)
    return found


def _kids(e: Element) -> list[Element]:
    return [c for c in e.children if isinstance(c, Element) and not c.dropped]


def _mostly_links(e: Element) -> bool:
    return 2 * e.link_chars > e.chars


def densest(root: Element) -> Element:
    """The element with the largest density sum, the outermost of equal ones; a part of a text gives way to the whole."""
    found = measure(root)
    best = max(found, key=lambda e: e.sum * (4 if e.tag in CONTENT else 1))
    while best.parent is not None and (best.tag in FLOW or best.tag in INLINE):
        best = best.parent
    while True:
        # The blocks of a short article add up to less than all that surrounds it: go down while one block outweighs the running text.
        blocks = [k for k in _kids(best) if k.tag not in FLOW and k.tag not in INLINE and not _mostly_links(k)]
        text = best.own + sum(k.density for k in _kids(best) if (k.tag in FLOW or k.tag in INLINE) and not _mostly_links(k))
        largest = max(blocks, key=lambda k: k.sum, default=None)
        if best.parent is not None or largest is None or largest.sum <= text:
            break
        best = largest
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    return article or best


def select(root: Element) -> None:
    """Drop all that is not the article: what lies beside the path to the densest element and does not join it."""
    best = densest(root)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    for e in elements(best)[1:]:
        e.dropped = e.chars > 0 and e.tag not in FLOW and e.tag not in INLINE and _mostly_links(e)  # menus within

    def joins(density: float, total: float) -> bool:
        return density >= threshold and total >= FAIR_SHARE * best.sum

    if best is root:
        for k in _kids(root):
            k.dropped = _mostly_links(k) if k.tag in FLOW else k.tag not in INLINE and not joins(k.density, k.sum)
        return
    for inner, outer in zip(path, path[1:]):
        if best.tag == "article" and outer.tag != "article":
            joined = set()
        else:
            joined = {c for c in _kids(outer) if not _mostly_links(c) and joins(c.density, c.sum)}
            # A title, and what stands between it and the text, such as the author's name.
            before = [c for c in outer.children[: outer.children.index(inner)] if isinstance(c, Element) and not c.dropped]
            lead = []
            while before and before[-1].tag in FLOW and not _mostly_links(before[-1]):
                lead.append(before.pop())
                if lead[-1].tag in HEADINGS:
                    joined.update(lead)
        outer.children = [
            c if c is inner or c in joined or (isinstance(c, str) and best.tag != "article" and joins(len(c.strip()), len(c.strip()))) else " "
            for c in outer.children
        ]


def text_of(element: Element) -> str:
    """The element's text: references decoded, white space folded, blocks joined by one space."""
    parts, pending = [], [element]
    while pending:
        node = pending.pop()
        if isinstance(node, str):
            parts.append(node)
        elif not node.dropped:
            edge = [] if node.tag in INLINE else [" "]
            pending += [*edge, *reversed(node.children), *edge]
    return " ".join(html.unescape("".join(parts)).split())


def main_text(page: str) -> str:
    """The article of a page, empty if it has no text."""
    root = parse(page)
    select(root)
    return text_of(root)


def extract_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The main text of every whole page: the columns ``keep`` and text.

    A NULL or empty page gives an empty text; repeated rows give repeated rows; an empty table gives none.
    """
    narrow = bounded(pages).select(*keep, html_col)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema if f.name != html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            found = pa.array([main_text(p) for p in texts(batch, html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, "text"])

    return narrow.mapInArrow(run, f"{kept}, text string")
