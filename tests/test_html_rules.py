"""The page parser follows the HTML rules the extraction depends on."""

from __future__ import annotations

import gc
import time

import pyarrow as pa

from crossrate.functions import html_extract as h


def test_stray_inline_end_tag_does_not_leave_its_block():
    page = ('<span><div class="rw-item"><div class="mr-user-nick">ana</span></div>'
            '<div class="mr-user-country">Lugo (Aldoria)</div><div class="review-date">1 de mayo de 2004</div></div></span>')
    _, (item,) = h.review_page(page)
    assert item[:3] == ("ana", "Lugo (Aldoria)", "1 de mayo de 2004")


def test_items_close_open_items_with_inline_elements_inside():
    (country, _, _), _ = h.review_page('<dl class="movie-info"><dt><span>País<dd>Castelia</dl>')
    assert country == "Castelia"


def test_paragraph_with_open_inline_element_closes_before_a_block():
    page = '<div class="rw-item"><p class="review-text1"><b>uno<div class="review-text2">dos</div></div>'
    _, (item,) = h.review_page(page)
    assert item[4:6] == ("uno", "dos")


def test_titles_and_text_areas_hold_text_only():
    card = '<div class="movie-card-1" data-movie-id="1"></div>'
    assert h.movie_cards(f"<title>{card}</title><textarea>{card}</textarea>") == []
    _, (item,) = h.review_page('<div class="rw-item"><div class="mr-user-nick"><textarea>a &amp; <b></textarea></div></div>')
    assert item[0] == "a & <b>"


def test_a_link_closes_an_open_link():
    page = '<div class="movie-card-1"><div class="mc-title"><a>Uno<a>Dos</a></div></div>'
    assert h.movie_cards(page)[0][3] == "Uno Dos"


def useful_counts(inner: str) -> list[str]:
    _, (item,) = h.review_page(f'<div class="rw-item"><div class="review-useful">{inner}</div></div>')
    return item[7]


def test_text_after_an_end_tag_is_outside_in_every_block():
    assert useful_counts("<b>3<p>of</b> 4") == ["3", "of"]
    assert useful_counts("<b>3<p>of</p> 4</b> 5") == ["3of 4"]
    assert useful_counts("<b>1<div>2<p>3</b>4</p>5</div>6") == ["1", "2", "3"]
    assert useful_counts("<b>1<i>2<p>3</b>4</i>5</p><b>6</b>") == ["12", "3", "6"]
    assert useful_counts("<b>1<span>2<p>3</b>4</p>5<b>6</b>") == ["12", "3", "6"]


def test_cost_grows_with_the_page():
    def seconds(items):
        page = '<div class="rw-item"><div class="mr-user-nick">a</div><div class="review-date">b</div></div>' * items
        start = time.process_time()
        assert len(h.review_page(page)[1]) == items
        return time.process_time() - start

    # four times the items; a cost that grows with the square would take sixteen times as long
    assert min(seconds(8000) for _ in range(2)) < 10 * min(seconds(2000) for _ in range(3))


def test_definition_lists_without_end_tags():
    page = ('<DL class="movie-info"><dt>Año<dd>2004<dt>País<dd><img src=x> Aldoria<dt>Género<dd>Drama</DL>'
            '<div id=movie-rat-avg>6,1</div>')
    (country, rating, votes), items = h.review_page(page)
    assert (country, rating, votes, items) == ("Aldoria", "6,1", "", [])


def test_comments_scripts_and_styles_hold_no_elements():
    page = ('<!-- <div class="rw-item"><div class="mr-user-nick">ghost</div></div> -->'
            '<script>document.write("<div class=\\"rw-item\\">")</script><style>.rw-item{}</style>'
            '<div class="rw-item"><div class="mr-user-nick">real <script>var x="<b>";</script>one</div></div>')
    _, items = h.review_page(page)
    assert [i[0] for i in items] == ["real one"]


def test_paragraphs_close_before_blocks_and_stray_end_tags_are_dropped():
    page = ('<div class="rw-item"><p>intro<div class="review-text1">uno<br/>dos</span></div></div>'
            '<div class="rw-item"><div class="mr-user-nick">b</div></div>')
    _, items = h.review_page(page)
    assert len(items) == 2
    assert items[0][4] == "unodos"
    assert items[1][0] == "b"


def test_self_closing_slash_on_ordinary_element_is_ignored():
    # <div/> opens a div (the slash means nothing on a non-void element), so the card holds the box.
    page = '<div class="movie-card-1" data-movie-id="1"/><div class="avgrat-box">7,0</div></div>'
    assert h.movie_cards(page)[0][1] == "7,0"


def test_entities_in_text_and_attributes():
    page = ('<div class="movie-card-1" data-movie-id="4&#50;"><div class="mc-title">'
            '<a>Sol &amp; sal &lt;3&gt; &eacute;</a> (2001)</div></div>')
    (movie_id, rating, votes, title, year), = h.movie_cards(page)
    assert (movie_id, title, year, rating, votes) == ("42", "Sol & sal <3> é", "(2001)", None, None)


def test_nested_cards_and_first_matching_id():
    page = ('<div class="movie-card-1" data-movie-id="1"><div class="avgrat-box">5,0</div>'
            '<div class="movie-card-1" data-movie-id="2"><div class="avgrat-box">6,0</div></div></div>'
            '<div id="movie-rat-avg">1</div><div id="movie-rat-avg">2</div>')
    cards = h.movie_cards(page)
    assert [(c[0], c[1]) for c in cards] == [("1", "5,0 6,0"), ("2", "6,0")]
    assert h.review_page(page)[0][1] == "1"


def test_empty_and_missing_pages():
    assert h.movie_cards(None) == [] and h.movie_cards("") == []
    assert h.review_page(None) == (("-", "", ""), [])


def test_parsed_pages_are_handed_on_in_small_parts():
    page = f'<div class="rw-item">{"x" * 400_000}</div>'
    batch = pa.RecordBatch.from_pydict({"page_id": range(40), "movie_id": ["1"] * 40, "html": [page, None] * 20})
    parts = list(h.review_page_batches(iter([batch])))
    assert len(parts) == 5 and [i for part in parts for i in part.column("page_id").to_pylist()] == list(range(40))


def test_memory_of_a_parsed_page_is_free_at_once():
    page = '<div class="rw-item"><p class="review-text1"><b>uno</b></p></div>' * 200
    gc.collect()
    gc.disable()
    try:
        h.review_page(page)
        h.movie_cards(page)
        assert gc.collect() < 100
    finally:
        gc.enable()
