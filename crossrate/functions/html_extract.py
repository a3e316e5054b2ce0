"""Field extraction from stored HTML pages (runs inside Spark tasks).

The standard library's ``html.parser`` tokenises a page; a small tree
builder applies the HTML parsing rules the extraction depends on: void
elements never have children, ``script``, ``style``, ``title`` and
``textarea`` hold text rather than elements, a self-closing slash on an
ordinary element is ignored, an end tag closes nothing beyond the block it
stands in, and ``p``, ``li``, ``dt``, ``dd``, links and table cells close
implicitly.  Only the fields of film cards, review-page headers and review
items are read; everything here is called per Arrow batch from
``mapInArrow`` and returns plain Python rows.

Text of an element: descendant text with entities decoded, script and style
left out, runs of space, tab, LF, FF and CR collapsed to one space, ends
trimmed.  Several matching elements give their texts joined by one space.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
# Elements that hold text and character references, but no elements.
ESCAPABLE_TEXT_ELEMENTS = frozenset(("title", "textarea"))
# Newer tokenizers treat these elements rightly by themselves.
_TOKENIZER_KNOWS_ESCAPABLE_TEXT = hasattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS")
# Start tags that end an open paragraph.
_P_CLOSERS = frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul".split())
# Blocks and other structural elements; the end tag of an inline element has no effect beyond them.
_BLOCKS = _P_CLOSERS | frozenset(
    "applet body button caption center colgroup frameset head html iframe marquee noscript object script select "
    "style summary tbody td template textarea tfoot th thead title tr".split())
_FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements whose content no end tag outside them can close.
_SCOPES = frozenset("applet caption html marquee object table td template th".split())
_TABLE = frozenset(("table", "template"))
_P_SCOPES = _SCOPES | {"button"}
_ITEM_WALLS = _BLOCKS - {"address", "div", "p"}
# Start tag -> the open elements it closes, and the elements that shield those.
CLOSED_BY_START = {
    "li": (("li",), _ITEM_WALLS),
    "dt": (("dt", "dd"), _ITEM_WALLS),
    "dd": (("dt", "dd"), _ITEM_WALLS),
    "option": (("option",), _BLOCKS),
    "optgroup": (("option", "optgroup"), _BLOCKS),
    "tr": (("tr",), _TABLE),
    "td": (("td", "th"), _TABLE),
    "th": (("td", "th"), _TABLE),
}
# End tag -> the elements that shield an open element from it, where these are not the usual ones.
END_TAG_WALLS = {
    "li": _SCOPES | {"ol", "ul"},
    "p": _P_SCOPES,
    **dict.fromkeys(("table", "thead", "tbody", "tfoot", "tr", "td", "th"), _TABLE),
}
# So many nested blocks leave an inline element at its end tag; the standard sets this limit.
MOST_SPLITS = 8
_SPACES = re.compile(r"[ \t\n\f\r]+")
_NO_CLASSES: frozenset = frozenset()


class Element:
    __slots__ = ("tag", "attrs", "children", "kids", "parent", "class_set", "pos", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []          # text and elements, in order
        self.kids: list[Element] = []     # child elements only
        self.parent = parent
        classes = attrs.get("class")
        self.class_set = frozenset(classes.split()) if classes else _NO_CLASSES
        self.pos = 0                      # pre-order position in the document
        self.end = 0                      # position of the last descendant

    def move_to(self, parent: "Element") -> None:
        """Make this element, the last child of its parent or without one, the last child of another."""
        if self.parent is not None:
            self.parent.children.pop()
            self.parent.kids.pop()
        self.parent = parent
        parent.children.append(self)
        parent.kids.append(self)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.open_tags = Counter()        # spares a walk up the stack for tags that are not open

    def _close(self, tags, walls) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless a wall stands between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self.open_tags.subtract(node.tag for node in self.stack[i:])
                del self.stack[i:]
                return
            if tag in walls:
                return

    def _close_formatting(self, tag) -> None:
        """Close an inline element; what follows in blocks that were opened inside it is no longer part of it."""
        for _ in range(MOST_SPLITS):
            if not self.open_tags[tag]:
                return
            at = next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].tag == tag or self.stack[i].tag in _SCOPES)
            if self.stack[at].tag != tag:
                return
            block = next((i for i in range(at + 1, len(self.stack)) if self.stack[i].tag in _BLOCKS), None)
            if block is None:
                self.open_tags.subtract(node.tag for node in self.stack[at:])
                del self.stack[at:]
                return
            self._split(at, block)

    def _split(self, at: int, block: int) -> None:
        """Move an open block out of the inline element around it, and put a copy of that around the block's content.

        Inline elements between the two are copied around the block; other
        elements between them end.  An open element is its parent's last child.
        """
        outer, inner = self.stack[at], self.stack[block]
        between, moved = [], inner
        for node in reversed(self.stack[at + 1:block]):
            if node.tag in _FORMATTING:
                copy = Element(node.tag, node.attrs, None)
                moved.move_to(copy)
                moved = copy
                between.insert(0, copy)
            else:
                self.open_tags[node.tag] -= 1
        moved.move_to(self.stack[at - 1])
        content = Element(outer.tag, outer.attrs, None)
        content.children, inner.children = inner.children, []
        content.kids, inner.kids = inner.kids, []
        for kid in content.kids:
            kid.parent = content
        content.move_to(inner)
        self.stack[at:block + 1] = [*between, inner, content]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSED_BY_START:
            self._close(*CLOSED_BY_START[tag])
        elif tag == "a":
            self._close_formatting(tag)
        if tag in _P_CLOSERS:
            self._close(("p",), _P_SCOPES)
        # The first of repeated attributes wins: later pairs are applied first.
        first = {name: ("" if value is None else value) for name, value in reversed(attrs)}
        parent = self.stack[-1]
        node = Element(tag, first, parent)
        parent.children.append(node)
        parent.kids.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
            self.open_tags[tag] += 1
        if tag in ESCAPABLE_TEXT_ELEMENTS and not _TOKENIZER_KNOWS_ESCAPABLE_TEXT:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in _FORMATTING:
            self._close_formatting(tag)
        elif tag not in VOID_ELEMENTS:
            self._close((tag,), END_TAG_WALLS.get(tag, _SCOPES if tag in _BLOCKS else _BLOCKS))

    def handle_data(self, data):
        if self.stack[-1].tag in ESCAPABLE_TEXT_ELEMENTS and not _TOKENIZER_KNOWS_ESCAPABLE_TEXT:
            data = unescape(data)
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


class Document:
    """A parsed page with its elements indexed by class, tag and id.

    Elements are numbered in document order and each knows the number of its
    last descendant, so "descendants of X matching Y" is a range lookup in
    the sorted index of Y.
    """

    def __init__(self, html: str | None):
        self.root = parse_html(html)
        # Each index entry holds the positions of its elements and the elements themselves.
        self.by_class: dict[str, tuple[list[int], list[Element]]] = {}
        self.by_tag: dict[str, tuple[list[int], list[Element]]] = {}
        self.first_by_id: dict[str, Element] = {}
        counter = 0
        stack = [(self.root, False)]
        while stack:
            node, done = stack.pop()
            if done:
                node.end = counter
                continue
            node.pos = counter
            counter += 1
            if node is not self.root:
                for index, names in ((self.by_class, node.class_set), (self.by_tag, (node.tag,))):
                    for name in names:
                        positions, nodes = index.setdefault(name, ([], []))
                        positions.append(node.pos)
                        nodes.append(node)
                ident = node.attrs.get("id")
                if ident is not None and ident not in self.first_by_id:
                    self.first_by_id[ident] = node
            stack.append((node, True))
            stack.extend((kid, False) for kid in reversed(node.kids))

    @staticmethod
    def _within(indexed: tuple[list[int], list[Element]], roots) -> list[Element]:
        positions, candidates = indexed
        picked: dict[int, Element] = {}
        for root in roots:
            lo = bisect.bisect_right(positions, root.pos)
            hi = bisect.bisect_right(positions, root.end - 1)
            for c in candidates[lo:hi]:
                picked[c.pos] = c
        return [picked[k] for k in sorted(picked)]

    def with_class(self, name: str, roots=None) -> list[Element]:
        """Descendants of any of ``roots`` (the whole page by default) having class ``name``."""
        return self._within(self.by_class.get(name, ([], [])),[self.root] if roots is None else roots)

    def with_tag(self, tag: str, roots=None) -> list[Element]:
        return self._within(self.by_tag.get(tag, ([], [])),[self.root] if roots is None else roots)

    def release(self) -> None:
        """Cut the links from elements to their parents, so that the page's memory is free at once and not at some later time."""
        for _, nodes in self.by_tag.values():
            for node in nodes:
                node.parent = None


def raw_text(node: Element, skip: frozenset = frozenset()) -> str:
    parts: list[str] = []
    todo = [node]
    while todo:
        current = todo.pop()
        if isinstance(current, str):
            parts.append(current)
        elif current.tag not in RAW_TEXT_ELEMENTS and (current is node or current.tag not in skip):
            todo.extend(reversed(current.children))
    return "".join(parts)


def text(node: Element, skip: frozenset = frozenset()) -> str:
    return _SPACES.sub(" ", raw_text(node, skip)).strip(" ")


def joined_text(nodes, skip: frozenset = frozenset()) -> str | None:
    """Texts of ``nodes`` joined by one space; None when there is no node."""
    if not nodes:
        return None
    return " ".join(text(n, skip) for n in nodes)


_SKIP_A = frozenset(("a",))
_SKIP_BR = frozenset(("br",))


def movie_cards(html: str | None) -> list[tuple]:
    """Raw fields of every film card: (movie_id, rating, votes, title, year) texts."""
    doc = Document(html)
    rows = []
    for card in doc.with_class("movie-card-1"):
        titles = doc.with_class("mc-title", [card])
        links = [c for t in titles for c in t.kids if c.tag == "a"]
        rows.append((
            card.attrs.get("data-movie-id", ""),
            joined_text(doc.with_class("avgrat-box", [card])),
            joined_text(doc.with_class("ratcount-box", [card])),
            joined_text(links),
            joined_text(titles, _SKIP_A),
        ))
    doc.release()
    return rows


def _film_country(doc: Document) -> str:
    for dt in doc.with_tag("dt", doc.with_class("movie-info")):
        if text(dt) == "País":
            siblings = dt.parent.kids if dt.parent is not None else []
            pos = next(i for i, s in enumerate(siblings) if s is dt)
            return text(siblings[pos + 1]) if pos + 1 < len(siblings) else "-"
    return "-"


def _bar_percent(doc: Document, item: Element) -> str | None:
    divs = [c for bar in doc.with_class("reviews-useful-bar", [item]) for c in bar.kids if c.tag == "div"]
    if not divs:
        return None
    for div in divs:
        if "data-percent" in div.attrs:
            return div.attrs["data-percent"]
    return ""


def _or(value: str | None, default: str | None) -> str | None:
    return default if value is None else value


def review_page(html: str | None) -> tuple[tuple, list[tuple]]:
    """Header fields (country, rating, votes texts) and the raw fields of each review item."""
    doc = Document(html)
    rating = doc.first_by_id.get("movie-rat-avg")
    votes = doc.first_by_id.get("movie-count-rat")
    header = (_film_country(doc),
              text(rating) if rating is not None else "",
              text(votes) if votes is not None else "")
    items = []
    for item in doc.with_class("rw-item"):
        scope = [item]
        useful = doc.with_tag("b", doc.with_class("review-useful", scope))
        items.append((
            _or(joined_text(doc.with_class("mr-user-nick", scope)), ""),
            _or(joined_text(doc.with_class("mr-user-country", scope)), "-"),
            joined_text(doc.with_class("review-date", scope)),
            joined_text(doc.with_class("user-reviews-movie-rating", scope)),
            _or(joined_text(doc.with_class("review-text1", scope), _SKIP_BR), ""),
            _or(joined_text(doc.with_class("review-text2", scope), _SKIP_BR), ""),
            _bar_percent(doc, item),
            [text(b) for b in useful],
        ))
    doc.release()
    return header, items


# --- Arrow batch adapters used with DataFrame.mapInArrow ---------------------

# Parsed rows are handed on after so many characters of HTML, since an Arrow batch can hold thousands of long pages.
CHUNK_CHARS = 2_000_000


def _parsed_chunks(batches, parse, schema):
    """Parse pages one at a time and yield the rows of a bounded number of pages together.

    ``parse`` takes the columns of one page and returns rows as dictionaries.
    """
    import pyarrow as pa

    rows, size = [], 0
    for batch in batches:
        for page in zip(*batch.columns):
            values = {name: value.as_py() for name, value in zip(batch.schema.names, page)}
            rows += parse(**values)
            size += len(values["html"] or "")
            if size >= CHUNK_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def card_batches(batches):
    """(page_id, html) batches -> one row per film card."""
    def parse(page_id, html):
        return [dict(zip(CARD_FIELDS, (page_id, no, *card))) for no, card in enumerate(movie_cards(html), 1)]

    return _parsed_chunks(batches, parse, CARD_ARROW_SCHEMA())


def review_page_batches(batches):
    """(page_id, movie_id, html) batches -> one row per page with its items nested."""
    def parse(page_id, movie_id, html):
        (country, rating, votes), items = review_page(html)
        return [{"page_id": page_id, "movie_id": movie_id, "movie_country": country, "rating_text": rating, "votes_text": votes,
                 "items": [dict(zip(ITEM_FIELDS, (no, *item))) for no, item in enumerate(items, 1)]}]

    return _parsed_chunks(batches, parse, REVIEW_PAGE_ARROW_SCHEMA())


CARD_FIELDS = ("page_id", "card_no", "movie_id", "rating_text", "votes_text", "title_text", "year_text")
ITEM_FIELDS = ("item_no", "user_name", "location_text", "date_text", "score_text",
               "review1", "review2", "bar_percent", "useful_counts")


def CARD_ARROW_SCHEMA():
    import pyarrow as pa
    s = pa.string()
    return pa.schema([("page_id", pa.int64()), ("card_no", pa.int32()), ("movie_id", s), ("rating_text", s),
                      ("votes_text", s), ("title_text", s), ("year_text", s)])


def REVIEW_PAGE_ARROW_SCHEMA():
    import pyarrow as pa
    s = pa.string()
    item = pa.struct([("item_no", pa.int32()), ("user_name", s), ("location_text", s), ("date_text", s),
                      ("score_text", s), ("review1", s), ("review2", s), ("bar_percent", s),
                      ("useful_counts", pa.list_(s))])
    return pa.schema([("page_id", pa.int64()), ("movie_id", s), ("movie_country", s), ("rating_text", s),
                      ("votes_text", s), ("items", pa.list_(item))])
