"""The main text of web pages.

Markup settles most of a page: what stands in an article or main element is
text, what stands in menus, footers, forms, adverts and the like is not.
Where the markup leaves it open, the host decides: on pages that do not mark
their article, and for parts of an article whose class or id only hints at
boilerplate (``share-price``).  The words outside plain article text form one
token stream per page, and the suffixes of all streams of a host are brought
together by their first words, as in a suffix array; equal ones on different
pages are a long repeated substring.  Words covered by such a substring are
boilerplate, the runs between them are kept.

Plain article text is never cut this way: a text that a site carries on
several pages is still the text of each.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.bitmaps import bitmap_parts, flagged
from crossrate.llm.texts import chunks, string_hash, window_hashes, word_hashes
from crossrate.session import checkpointed

RUN_WORDS = 8
MIN_PAGES = 2

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HOST = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", re.IGNORECASE)

RAW = {"script", "style", "template", "noscript", "title", "textarea", "iframe", "svg", "math", "object", "select", "head"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
OUTSIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "header"}
# Words in class, id and role names that name what is not the article.
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "overlay", "popup", "promo", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that say nothing of their own beside one of those (``sidebar-left``, ``has-sidebar``).
LAYOUT_NAMES = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "column", "container", "content", "form", "has", "icons",
    "inner", "items", "layout", "left", "links", "list", "main", "outer", "page", "panel", "posts", "right", "row", "section",
    "site", "slot", "top", "with", "wrap", "wrapper"}
MAIN_NAMES = {"main", "articlebody"}

# Unmarked text counts on pages without an article, hinted text is part of an article.
ARTICLE, OPEN, BOILERPLATE, HINTED = 0, 1, 2, 5
# While a page is read: below a class or id that names boilerplate, and in an article below such a name.
NAMED, NESTED = 3, 4


def outside_names(attributes: list[tuple[str, str]]) -> tuple[set[str], bool]:
    """The attributes with a name that stands for boilerplate, and whether another one hints at it with some of its words."""
    clear, hint = set(), False
    for attribute, value in attributes:
        for name in value.split():
            parts = set(re.findall("[a-z]+", name))
            if not parts.isdisjoint(OUTSIDE_NAMES):
                if parts <= OUTSIDE_NAMES | LAYOUT_NAMES:
                    clear.add(attribute)
                else:
                    hint = True
    return clear, hint


def blocks(page: str) -> list[tuple[int, str]]:
    """The text blocks of a page in order, each with what its markup says about it.

    A class or id may name a part of the layout that holds the article too
    (``has-sidebar``), so a main element inside is an article all the same.
    An article element inside may also be a teaser; it counts only where the
    page marks no other article.
    """
    found: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    kind, parts, at = OPEN, [], 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((kind, text))

    match = TOKEN.search(page)
    while match:
        parts.append(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close_block()
        if tag and match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if tag not in INLINE and stack[depth][1] != kind:
                        close_block()
                    kind = stack[depth][1]
                    del stack[depth:]
                    break
        elif tag in RAW and not (tag in ("svg", "math") and match[3].endswith("/")):
            end = re.compile(rf"</{re.escape(tag)}\s*>" + ("|(?=<body)" if tag == "head" else ""), re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag and tag not in EMPTY and not match[3].endswith("/"):
            named = [(name.lower(), "".join(value).lower()) for name, *value in NAMES.findall(match[3])]
            names = {name for _, value in named for name in re.findall("[a-z]+", value)}
            new = kind
            if kind != BOILERPLATE:
                outside, hint = outside_names(named)
                if tag in OUTSIDE and not (tag == "header" and kind in (ARTICLE, HINTED, NESTED)):
                    new = BOILERPLATE
                elif outside and tag not in ("html", "body", "article", "main"):
                    new = BOILERPLATE if "role" in outside else NAMED
                elif kind in (NAMED, NESTED):
                    if tag == "main":
                        new = ARTICLE
                    elif tag == "article":
                        new = NAMED if outside else NESTED
                elif kind in (ARTICLE, HINTED):
                    new = HINTED if hint else kind
                elif tag in ("article", "main") or not names.isdisjoint(MAIN_NAMES):
                    new = ARTICLE
            if new != kind:
                close_block()
            stack.append((tag, kind))
            kind = new
        match = TOKEN.search(page, at)
    parts.append(page[at:])
    close_block()
    kinds = {kind for kind, _ in found}
    nested = BOILERPLATE if ARTICLE in kinds else OPEN if OPEN in kinds else ARTICLE
    return [({NAMED: BOILERPLATE, NESTED: nested}.get(kind, kind), text) for kind, text in found]


def _unmarked(found: list[tuple[int, str]]) -> bool:
    return all(kind not in (ARTICLE, HINTED) for kind, _ in found)


def _suffixes(found: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """The words outside plain articles: a hash of the first words of every suffix, and for which words the host decides."""
    unclear = (OPEN,) if _unmarked(found) else (HINTED,)
    stream = [(word_hashes(text), kind in unclear) for kind, text in found if kind != ARTICLE]
    if not stream:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    words = np.concatenate([w for w, _ in stream])
    return window_hashes(words, min(RUN_WORDS, len(words))), np.repeat([o for _, o in stream], [len(w) for w, _ in stream])


def _suffix_table(pages: DataFrame) -> DataFrame:
    """Suffixes of all pages: host, hash of the first words, page, start, and whether the page asks for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "html"):
                rows = []
                for page, url, text in zip(part.column("page").to_pylist(), part.column("url").to_pylist(), texts):
                    found = blocks(text)
                    keys, unclear = _suffixes(found)
                    if len(keys):
                        host = string_hash((HOST.match(url or "") or [None, ""])[1].lower())
                        # equal pages count as one, however often they were fetched
                        content = string_hash("\n".join(t for _, t in found))
                        # a suffix covers the words that follow its start, too
                        asks = np.convolve(unclear, np.ones(RUN_WORDS))[RUN_WORDS - 1:][:len(keys)] > 0
                        rows.append([np.full(len(keys), host, np.uint64).view(np.int64), keys.view(np.int64),
                                     np.full(len(keys), content, np.uint64).view(np.int64), np.full(len(keys), page),
                                     np.arange(len(keys), dtype=np.int32), asks])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                     names=["host", "suffix", "content", "page", "start", "asks"])

    return pages.mapInArrow(run, "host long, suffix long, content long, page long, start int, asks boolean")


def _texts(pages: DataFrame) -> DataFrame:
    """The main text of pages; ``starts`` names the repeated suffixes that touch unclear text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "html"):
                result = []
                for text, starts in zip(texts, part.column("starts").to_pylist()):
                    found = blocks(text)
                    covered = {s + i for s in starts or () for i in range(RUN_WORDS)}
                    unclear = OPEN if _unmarked(found) else HINTED
                    place, kept = 0, []
                    for kind, own in found:
                        if kind == ARTICLE:
                            kept.append(own)
                            continue
                        words = own.split(" ")
                        if kind == unclear:
                            kept += [w for i, w in enumerate(words, place) if i not in covered]
                        place += len(words)
                    # a page that repeats as a whole is a copied article
                    result.append(" ".join(kept or (own for kind, own in found if kind == OPEN == unclear)))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(result, pa.string())],
                                                 names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, text string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, empty
    when the page has none or its html is null.  Blocks are joined by one
    space in page order.  A page whose unmarked text repeats as a whole keeps it.
    """
    source = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url").alias("page"))
    suffixes = checkpointed(_suffix_table(source.select("page", "url", "html")), "suffixes")
    repeated = (suffixes.select("host", "suffix", "content").distinct().groupBy("host", "suffix")
                .agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= MIN_PAGES))
    covers = checkpointed(suffixes.filter("asks").join(repeated, ["host", "suffix"])
                          .groupBy("page").agg(F.collect_set("start").alias("starts")), "suffixes")
    # Only pages that lose words meet their repeated runs in a shuffle.
    marked = flagged(source, "page", bitmap_parts(covers, "page"), "_touched")
    clean = marked.filter("NOT _touched").select("page_id", "url", "html", F.lit(None).cast("array<int>").alias("starts"))
    touched = marked.filter("_touched").join(covers, "page", "left").select("page_id", "url", "html", "starts")
    return _texts(clean.union(touched))
