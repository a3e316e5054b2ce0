"""Shared tastes, predictions, search and name repair against plain calculations over all rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crossrate import jobs, schemas
from crossrate.operators import name_repair, tastes_sql, timelines
from crossrate.plans import review_search, score_model
from crossrate.sources import tables
from tests.helpers import duckdb_rows


def reviews(spark, rows):
    """Review rows from (movie_id, user_name, user_country, user_rating)."""
    return spark.createDataFrame([(m, "F", 5.0, 1, u, "c", c, s, 0.0, 0, None, None) for m, u, c, s in rows], schemas.REVIEWS)


def test_similar_countries(spark, odd):
    found = {(r.country_a, r.country_b): (r.films, r.correlation) for r in jobs.similar_countries(spark, odd).collect()}
    expected = {row[:2]: row[2:] for row in duckdb_rows(odd, tastes_sql.SIMILAR_COUNTRIES_SQL)[1]}
    assert found.keys() == expected.keys() and found
    for pair, (films, correlation) in expected.items():
        assert found[pair][0] == films
        assert found[pair][1] == (None if correlation is None else pytest.approx(correlation, abs=1e-6))


def test_predictions_are_better_than_country_means(spark, sf001, tmp_out):
    found = jobs.predict_review_scores(spark, sf001, f"{tmp_out}/model").toPandas()
    stored = tables.film_reviews(spark, sf001).toPandas()
    old = stored[(stored.timestamp_ms < score_model.LEARN_UNTIL_MS) & stored.user_rating.notna()]
    assert len(found) == (stored.timestamp_ms >= score_model.LEARN_UNTIL_MS).sum() and found.predicted_rating.notna().all()
    sums = defaultdict(lambda: [0.0, 0])
    for user, film, score in zip(old.user_country.fillna("\0"), old.movie_country, old.user_rating):
        sums[user, film][0] += score
        sums[user, film][1] += 1
    scored = found[found.user_rating.notna()]
    plain = [(sums[u, m][0] + 20 * old.user_rating.mean()) / (sums[u, m][1] + 20)
             for u, m in zip(scored.user_country.fillna("\0"), scored.movie_country)]
    error, yardstick = (((guess - scored.user_rating) ** 2).mean() ** 0.5 for guess in (scored.predicted_rating, plain))
    assert error <= 1.02 * yardstick + 0.01
    again = score_model.predict(spark.read.parquet(f"{tmp_out}/model"), spark.createDataFrame(
        [("none", None, "nobody", None)], "movie_id string, movie_country string, user_name string, user_country string"))
    assert 1 <= again.first()["predicted_rating"] <= 10


def test_recommendations_are_the_best_unseen_films(spark):
    rows = [(f"m{m:02}", f"u{u}", "X" if u % 2 else None, float((m * u) % 10 + 1)) for m in range(30) for u in range(8) if (m + u) % 3]
    table = reviews(spark, rows)
    model = score_model.fit(table)
    found = defaultdict(list)
    for row in score_model.recommend(model, table, 4).orderBy("rank").collect():
        found[row.user_name, row.user_country].append((row.movie_id, row.predicted_rating))
    people = {(u, c) for _, u, c, _ in rows}
    every = spark.createDataFrame([(f"m{m:02}", "F", u, c) for m in range(30) for u, c in people],
                                  "movie_id string, movie_country string, user_name string, user_country string")
    scores = {(r.user_name, r.user_country, r.movie_id): r.predicted_rating for r in score_model.predict(model, every).collect()}
    for person in people:
        unseen = {f"m{m:02}" for m in range(30)} - {m for m, u, c, _ in rows if (u, c) == person}
        best = sorted((scores[*person, film] for film in unseen), reverse=True)[:4]
        assert [score for _, score in found[person]] == pytest.approx(best) and {f for f, _ in found[person]} <= unseen


def test_search_equals_scoring_every_review(spark, sf0001, tmp_out):
    searches = ["mar lor", "GUTÚ", "tú ñe bré", "", "nowherefound"]
    review_search.build_index(tables.film_reviews(spark, sf0001), tmp_out)
    found = defaultdict(list)
    for row in review_search.search(spark, tmp_out, searches).orderBy("rank").collect():
        found[row.search].append(row.score)
    texts = [review_search.words_of(r.review1) + review_search.words_of(r.review2)
             for r in tables.film_reviews(spark, sf0001).distinct().collect()]
    mean = sum(map(len, texts)) / len(texts)
    holding = Counter(word for words in texts for word in set(words))
    for search in searches:
        scores = []
        for words in texts:
            counts, asked = Counter(words), set(review_search.words_of(search))
            if asked & counts.keys():
                scores.append(sum(math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * counts[w]
                                  / (counts[w] + 0.3 + 0.9 * len(words) / mean) for w in asked if counts[w]))
        assert found[search] == pytest.approx(sorted(scores, reverse=True)[:10])


def test_words_are_letters_digits_and_marks_in_any_script():
    for code in (*range(0x3000), 0x1F600):
        assigned = unicodedata.category(chr(code)) != "Cn"  # later versions of Unicode may make others letters
        if assigned and unicodedata.normalize("NFC", chr(code).lower()) == chr(code):
            inside = unicodedata.category(chr(code))[0] in "LM" or unicodedata.category(chr(code)) == "Nd"
            text = unicodedata.normalize("NFC", f"x{chr(code)}y")
            assert review_search.words_of(text) == ([text] if inside else ["x", "y"]), hex(code)


def test_index_counts_the_words_of_each_review_once(spark, tmp_out, monkeypatch):
    counted = spark.sparkContext.accumulator(0)
    count_words = review_search._word_counts

    def watched(numbered):
        def run(batches):
            for batch in batches:
                counted.add(batch.num_rows)
                yield batch

        return count_words(numbered.mapInArrow(run, numbered.schema))

    monkeypatch.setattr(review_search, "_word_counts", watched)
    rows = spark.range(50).selectExpr("string(id) movie_id", "'ana' user_name", "id timestamp_ms", "concat('mar ', id) review1", "'' review2")
    review_search.build_index(rows, tmp_out)
    assert counted.value == 50
    assert review_search.search(spark, tmp_out, ["mar 7"]).filter("rank = 1").first().movie_id == "7"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    known = ["Castelia", "Marovia", "Perú", "Perú", "Ox", "Kestria"]
    names = [" castelia ", "Castlia", "Maroviaxx", "Maroviaxxx", "Peru", "PERÚ", "O", "xO", "Kastrja", "a" * 5000, "Morovjas"]
    countries = spark.createDataFrame([(i, n, "XX", f"C{i}") for i, n in enumerate(known)], schemas.COUNTRIES)
    found = name_repair.country_name_suggestions(spark.createDataFrame([(n,) for n in names], "name string"), countries).collect()
    plain = [n.replace("ú", "ú").lower() for n in known]
    expected = set()
    for name in names[:-2] + names[-1:]:
        distances = [edits(name.strip().lower(), p) for p in plain]
        expected |= {(name, known[i], f"C{i}", d) for i, d in enumerate(distances) if d == min(distances) <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_the_version_of_a_moment(spark, sf0001):
    history = jobs.page_history(spark, sf0001)
    first = history.orderBy("valid_from").first()
    assert timelines.versions_at(history, first.valid_from, first.url).count() == 1
    latest = history.agg(F.max("valid_from")).first()[0]
    assert timelines.versions_at(history, latest).count() == history.select("url").distinct().count()


@pytest.mark.parametrize("direction, use_avg", [("given", True), ("received", False)])
def test_one_map_view_equals_its_part_of_all(spark, sf0001, direction, use_avg):
    layers = jobs.publish_map_layers(spark, sf0001)
    country = layers.filter("votes > 0").orderBy("view_country").first()["view_country"]
    found = jobs.country_map_view(spark, sf0001, country, direction, use_avg)
    part = layers.filter((F.col("view_country") == country) & (F.col("direction") == direction) & (F.col("use_avg") == use_avg))
    assert found.exceptAll(part.select(*found.columns)).isEmpty() and found.count() == part.count() > 0
    assert jobs.country_map_view(spark, sf0001, "no such", direction, use_avg).count() == 0
