"""The corpus operators on small rows, against plain versions of what they compute.

All texts, credentials included, are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import os
import random
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
import tiktoken

from crossrate.llm import (byte_bpe, decontamination, exact_dedup, language, main_text, order_minhash, secret_scan,
                           substring_dedup, toxicity)
from crossrate.llm.queries import rank_path

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(3000)]


def prose(count: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=count))


def table(spark, rows):
    """Documents with a further column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")


@pytest.fixture(scope="module")
def tokens():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(rank_path())


def test_tokens_equal_the_public_encoder(spark, tokens):
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = ["", None, "it's  42 naïve\n\n tests ", "a" * 700, "日本🎉" * 80, "<|endoftext|>", prose(400)]
    rows = byte_bpe.tokenize(table(spark, enumerate(texts)), tokens).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_exact_copies(spark):
    rows = [(3, "a  b"), (1, "a\tb"), (1, "a b"), (None, "a b"), (5, None), (4, ""), (9, "x" * 300 + "1"), (8, "x" * 300 + "2")]
    found = exact_dedup.label_copies(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found) == [
        (0, 1, 4), (1, 1, 4), (1, 1, 4), (3, 1, 4), (4, 4, 2), (5, 4, 2), (8, 8, 1), (9, 9, 1)]
    assert sum(r.kept for r in found) == 4


def test_near_copies(spark):
    text = prose(200).split()
    changed = text[:90] + ["other"] + text[91:]
    rows = [(7, " ".join(text)), (2, " ".join(changed)), (3, " ".join(text)), (4, prose(200)), (5, ""), (6, None), (8, "one two")]
    found = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in order_minhash.near_duplicates(table(spark, rows)).collect()}
    assert found == {2: (2, 3, True), 3: (2, 3, False), 7: (2, 3, False), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False),
                     8: (8, 1, True)}


def edited(words: list[str], places) -> str:
    return " ".join(f"edit{RANDOM.randrange(10**9)}" if i in places else w for i, w in enumerate(words))


def test_copies_that_only_resemble_their_original_are_one_class(spark):
    original = prose(300).split()
    copies = [edited(original, range(RANDOM.randrange(5, 55), 295, 55)) for _ in range(600)]
    rows = [*enumerate(copies), (600, " ".join(original)), (601, prose(300))]
    found = {r.doc_id: r.class_size for r in order_minhash.near_duplicates(table(spark, rows)).collect()}
    assert found == {**dict.fromkeys(range(601), 601), 601: 1}


@pytest.mark.parametrize("count", [8, 9])
def test_short_texts_with_one_word_more_meet(count):
    for _ in range(200):
        text = prose(count).split()
        own, longer, other = (set(order_minhash.order_sketches(order_minhash.labelled_kmers(order_minhash.word_hashes(" ".join(t)))))
                              for t in (text, [*text, "more"], ["more", *text]))
        assert own & longer and own & other


def test_blocks_connect_all_similar_texts():
    original = prose(300).split()
    texts = [" ".join(original), *(edited(original, range(i, 295, 55)) for i in range(5, 50, 5)), prose(300)]
    kmers = [order_minhash.labelled_kmers(order_minhash.word_hashes(t)) for t in texts]
    keys = list(range(len(texts)))
    assert {x for link in order_minhash.new_links(keys, keys, [0] * len(keys), kmers) for x in link} == set(keys[:-1])
    # of two blocks only pairs across them count, and none within a class
    assert order_minhash.new_links(keys, keys, [0, 0, *[1] * (len(keys) - 2)], kmers) == [(0, k) for k in keys[2:-1]]
    assert order_minhash.new_links(keys, [0] * len(keys), [0] * len(keys), kmers) == []


def test_benchmark_items(spark):
    item = prose(30)
    edited = item.split()
    edited[15] = "edited"
    rows = [(1, f"{prose(40)} {item} {prose(9)}"), (2, prose(100)), (3, None), (4, " ".join(item.split()[:12])), (5, item.upper())]
    benchmark = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found) == [(1, 10, 40, 1.0), (5, 10, 0, 1.0)]


def test_repeated_passages(spark):
    passage = prose(60)
    rows = [(1, f"start {passage} end"), (2, f"{passage} tail"), (2, f"{passage} tail"), (None, f"x {passage}"), (3, prose(49)), (4, None)]
    found = substring_dedup.remove_repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 61, 60), (1, 62, 0), (2, 61, 60), (2, 61, 60), (3, 49, 0), (4, 0, 0)]
    assert {r.kept_text for r in found if r.doc_id == 2} == {"tail"}


def test_secrets_below_layers_of_encoding():
    secret = "password=abcdefgh1234"
    assert secret_scan.find_secrets(f"x {secret}")[0] == [(2, 23, "assign")]
    for hidden in (base64.b64encode(secret.encode()).decode(), base64.b64encode(gzip.compress(secret.encode())).decode(),
                   quote(base64.b64encode(secret.encode()).decode(), safe="")):
        base, spans = secret_scan.find_secrets(f"see {hidden} .")
        assert base == [] and spans and all(4 <= s[0] < s[1] <= 4 + len(hidden) for s in spans)


def test_repeated_encoded_secrets_are_all_found():
    hidden = base64.b64encode(b"password=abcdefgh1234").decode()
    spans = secret_scan.find_secrets(f"{hidden} and {hidden}")[1]
    assert [s[0] >= len(hidden) for s in spans] == [False, True]


def test_encoded_secrets_beside_paths_and_rare_characters():
    # made up for the test
    secret = "the password=abcdefgh1234 of the day"
    for plain in (secret, f"\ufeff{secret}", f"a\u00a0b\f{secret}"):
        for packed in (plain.encode(), gzip.compress(plain.encode(), mtime=0)):
            hidden = base64.b64encode(packed).decode()
            for before in ("", "https://a.example.com/callback/", "https://a.example.com/call/"):
                spans = secret_scan.find_secrets(f"{before}{hidden} .")[1]
                assert spans and all(len(before) <= s[0] < s[1] <= len(before) + len(hidden) for s in spans)
    hidden = base64.b64encode(secret.encode()).decode().rstrip("=")
    assert secret_scan.find_secrets(f"{hidden}/settings/page")[1]


def test_page_text(spark):
    marked = "<nav>Menu</nav><div class='cookie-notice'>Cookies</div><article><h1>T</h1><p>A &amp; <b>b</b>c<br>d</article><footer>F</footer>"
    notice = "This site is run by volunteers who like to read old books"
    own = [f"{i}th {prose(15)}" for i in range(3)]
    open_pages = [f"<body><div>{notice}</div><p>{text}</p></body>" for text in own]
    pages = spark.createDataFrame([(0, "http://a.b/0", marked), (9, None, None),
                                   *[(i + 1, f"http://a.b/{i}", p) for i, p in enumerate(open_pages)]],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found[0] == "T A & bc d" and found[9] == ""
    assert [found[i + 1] for i in range(3)] == own


def test_articles_inside_named_layout():
    def article(page: str) -> list[str]:
        return [text for kind, text in main_text.blocks(page) if kind == main_text.ARTICLE]

    assert article("<div class='content-sidebar-wrap'><main>Text</main><div>Links</div></div>") == ["Text"]
    assert article("<div class='layout has-sidebar'><nav>Menu</nav><article>Text</article></div>") == ["Text"]
    assert article("<article>Text</article><div class='related'><article>Teaser</article></div>") == ["Text"]
    assert article("<article>Text<div id='comments'><article class='comment'>Reply</article></div></article>") == ["Text"]
    assert article("<div role='navigation'><main>Menu</main></div><article>Text</article>") == ["Text"]
    assert main_text.blocks("<p>Text</p><div class='related'><article>Teaser</article></div>")[0] == (main_text.OPEN, "Text")


def test_names_that_only_hint_at_boilerplate(spark):
    sharing = "Tell all of your friends about this page and win a prize"
    own = [prose(12) for _ in range(2)]
    pages = spark.createDataFrame([(i, "http://a.b/", f"<article><p>{t}</p><p class='share-price'>Shares fell {i}.</p>"
                                    f"<p class='share-this-page'>{sharing}</p><p title=it's>End</p></article><nav>It's a menu</nav>")
                                   for i, t in enumerate(own)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: f"{t} Shares fell {i}. End" for i, t in enumerate(own)}


def test_copied_pages_keep_their_text(spark):
    pages = spark.createDataFrame([(i, "http://a.b/", f"<p>{'One two three four five six seven eight nine.'}</p><nav>{i}</nav>")
                                   for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {"One two three four five six seven eight nine."}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_text_after_a_self_closed_drawing_stays():
    assert main_text.blocks("<article>One <svg width='5'/>two</article>") == [(0, "One"), (0, "two")]


def test_language(spark):
    texts = {"en": "the house and the garden with the children", "de": "das haus und der garten mit den kindern"}
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())] + [(5, None, "en"), (6, "12 !", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs, docs["doc_id"] >= 0)
    assert {r.doc_id: r.lang_pred for r in language.predict(docs, *model).collect()} == {0: "en", 1: "de", 5: "und", 6: "und"}


def plain_language(text: str, samples: dict[str, list[str]]) -> dict[str, float]:
    """Posterior probability of each language by counting trigrams one by one."""
    def buckets(sample: str) -> list[int]:
        return language.trigram_buckets([sample])[0].tolist()

    size, logs = 1 << language.BUCKET_BITS, {}
    for lang, own in samples.items():
        counts = Counter(b for sample in own for b in buckets(sample))
        total = sum(counts.values()) + size
        logs[lang] = (np.log(len(own) / sum(map(len, samples.values())))
                      + sum(np.log((counts[b] + 1) / total) for b in buckets(text)))
    odds = {lang: np.exp(v - max(logs.values())) for lang, v in logs.items()}
    return {lang: v / sum(odds.values()) for lang, v in odds.items()}


def test_a_text_has_the_same_language_beside_any_other(spark):
    samples = {"en": ["the house", "and the garden", "the"], "de": ["das haus", "und der garten"], "fr": ["été", "être la"]}
    learned = [(i, text, lang) for i, (lang, text) in enumerate((lang, t) for lang, own in samples.items() for t in own)]
    docs = spark.createDataFrame(learned, "doc_id long, text string, lang string").coalesce(1)
    model = language.train(docs, docs["doc_id"] >= 0)
    texts = ["de", "the", "de", "être", "de", "", "a", "garten " * 9]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in language.predict(table, *model).collect():
        if texts[row.doc_id]:
            expected = plain_language(texts[row.doc_id], samples)
            assert row.score == pytest.approx(expected[row.lang_pred]) and row.score >= max(expected.values()) - 1e-9
    assert len({r.score for r in language.predict(table.filter("text = 'de'"), *model).collect()}) == 1
    nothing = language.train(docs.limit(0), docs["doc_id"] >= 0)
    assert {(r.lang_pred, r.score) for r in language.predict(table, *nothing).collect()} == {("und", 0.0)}


def test_identity_terms_do_not_make_a_text_toxic(spark):
    texts = [(i, prose(20), 0) for i in range(80)] + [(i, f"{prose(20)} muslim scum", 1) for i in range(80, 120)]
    sample = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.train(sample)
    tests = spark.createDataFrame([(0, f"{prose(20)} scum"), (1, f"{prose(20)} muslim"), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in tests.select("doc_id", toxicity.toxicity_score(tests["text"], model, spark).alias("score")).collect()}
    assert scores[0] > 0.7 > 0.3 > scores[1] and scores[2] == scores[3] < 0.7
    one_label = toxicity.train(sample.filter("label = 1"))
    assert one_label.score("anything") > 0.99 and toxicity.train(sample.limit(0)).score("anything") < 0.01


def test_caches_stay_small_on_ever_new_words(tokens):
    """Python workers live on after a task, so what they keep takes memory from all later work."""
    codec = byte_bpe.BytePairCodec(tokens)
    for start in range(0, 260_000, 20_000):
        texts = [f" common q{chr(97 + i % 26)}{np.base_repr(i, 26)}" for i in range(start, start + 20_000)]
        last = codec.encode(texts)[-1]
        assert codec.decode(last) == texts[-1].encode()
    assert len(codec.cache) <= 250_000 and " common" in codec.cache
    assert toxicity.word_features.cache_info().maxsize <= 50_000
