"""Extraction round trip: render known field values as pages, parse them back.

The rows are generated here and include odd values: entities, markup-like
text, whitespace runs, missing fields, nested cards and line breaks.
"""

from __future__ import annotations

import datetime as dt
import html
import random

from crossrate import schemas
from crossrate.operators import extract
from crossrate.plans import crawl as crawl_plan

HOST = "https://films.example/es"
WORDS = ["sol", "mar", "Ñandú", "a&b", "<b>x</b>", "1 < 2", "\"q\"", "it's", "a|b", "uno  dos", "tab\there"]


def norm(text: str) -> str:
    return " ".join(text.replace("\t", " ").split(" ")).strip()


def collapse(text: str) -> str:
    out = []
    for ch in text:
        if ch in " \t\n\r\f":
            if not out or out[-1] != " ":
                out.append(" ")
        else:
            out.append(ch)
    return "".join(out).strip(" ")


def make_card(rng: random.Random, i: int):
    movie_id = str(1000 + i) if rng.random() > 0.1 else None
    title = " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 4)))
    rating = rng.choice(["7,4", "--", "10", None])
    votes = rng.choice(["12.345", "1,234", "7", None])
    year = rng.choice(["(2004)", "(1999) (TV)", ""])
    attr = f' data-movie-id="{movie_id}"' if movie_id is not None else ""
    parts = [f'<div class="x movie-card-1 y"{attr}>',
             f'<div class="mc-title"><a href="#">{html.escape(title)}</a> {year} <img src="p.png"></div>']
    if rating is not None:
        parts.append(f'<div class="avgrat-box">{rating}</div>')
    if votes is not None:
        parts.append(f'<div class="ratcount-box"> {votes}\n</div>')
    parts.append("</div>")
    expected = (movie_id or "", rating, votes, collapse(title), collapse(year))
    return "".join(parts), expected


def test_cards_round_trip(spark):
    rng = random.Random(7)
    pages, expected = [], []
    for p in range(1, 6):
        cards = [make_card(rng, p * 100 + i) for i in range(rng.randint(0, 8))]
        body = "<script>var s='<div class=\"movie-card-1\">';</script>" + "\n".join(c for c, _ in cards)
        pages.append((p, f"{HOST}/allfilms_B_{p}.html", 200, dt.datetime(2019, 1, 1), body))
        expected += [(p, n, *e) for n, (_, e) in enumerate(cards, 1)]
    df = spark.createDataFrame(pages, schemas.PAGES)
    got = sorted(tuple(r) for r in extract.extract_movie_cards(df, crawl_plan.kept_runs(df)).collect())
    assert got == sorted(expected)


def make_item(rng: random.Random):
    nick = rng.choice(["u1", "Ana María", "x&y"])
    location = rng.choice(["Lima (Perú)", "Santiago (RM) (Chile)", None, "  Quito  "])
    date = rng.choice(["5 de marzo de 2010", "ayer", None])
    score = rng.choice(["9", "7,5", None])
    text1 = rng.choice(["uno<br>dos", "a &amp; b", "", None, "x  <i>y</i>\n z"])
    bar = rng.choice([None, "80%", ""])
    counts = rng.choice([[], ["3", "4"], ["1.200"]])
    parts = ['<div class="rw-item">', f'<div class="mr-user-nick"><a href="#">{html.escape(nick)}</a></div>']
    if location is not None:
        parts.append(f'<div class="mr-user-country">{location}</div>')
    if date is not None:
        parts.append(f'<div class="review-date">{date}</div>')
    if score is not None:
        parts.append(f'<div class="user-reviews-movie-rating">{score}</div>')
    if bar is not None:
        attr = f' data-percent="{bar}"' if bar else ""
        parts.append(f'<div class="reviews-useful-bar"><div{attr}></div></div>')
    if counts:
        parts.append('<div class="review-useful">' + " de ".join(f"<b>{c}</b>" for c in counts) + " usuarios</div>")
    if text1 is not None:
        parts.append(f'<div class="review-text1">{text1}</div>')
    parts.append("</div>")
    review1 = {"uno<br>dos": "unodos", "a &amp; b": "a & b", "": "", None: "", "x  <i>y</i>\n z": "x y z"}[text1]
    expected = (nick, collapse(location) if location is not None else "-", date, score, review1, "",
                None if bar is None else bar, counts)
    return "".join(parts), expected


def test_review_items_round_trip(spark):
    rng = random.Random(11)
    pages, expected = [], []
    for p in range(1, 5):
        items = [make_item(rng) for _ in range(rng.randint(0, 6))]
        header = ('<dl class="movie-info"><dt>Año<dd>2001<dt> País </dt><dd>Aldoria</dd></dl>'
                  '<div id="movie-rat-avg">6,1</div>')
        body = header + "\n".join(i for i, _ in items)
        pages.append((p, f"{HOST}/reviews/{p}/77.html", 200, dt.datetime(2019, 1, 1), body))
        expected += [(p, n, "77", "Aldoria", "6,1", "", *e) for n, (_, e) in enumerate(items, 1)]
    df = spark.createDataFrame(pages, schemas.PAGES)
    items = extract.review_items(extract.parse_review_pages(df, crawl_plan.kept_runs(df)))
    got = sorted((tuple(r)[:-1] + (list(r.useful_counts),)) for r in items.collect())
    want = sorted(tuple(e[:-1]) + (list(e[-1]),) for e in expected)
    assert got == want
