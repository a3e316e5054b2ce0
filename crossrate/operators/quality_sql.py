"""DuckDB statements that state the data-quality reports independently.

Test oracles for ``quality.py``; ``CATALOG_ROWS_SQL`` is what a catalogue
round trip (or reuse of the stored catalogue) must give back.
"""

CATALOG_COVERAGE_SQL = """
WITH ids AS (SELECT movie_id FROM film_catalog UNION SELECT movie_id FROM film_reviews)
SELECT i.movie_id,
       (SELECT count(*) FROM film_catalog c WHERE c.movie_id = i.movie_id) AS catalog_rows,
       (SELECT count(*) FROM film_reviews r WHERE r.movie_id = i.movie_id) AS review_rows,
       (SELECT count(r.user_rating) FROM film_reviews r WHERE r.movie_id = i.movie_id) AS scored_rows
FROM ids i
"""

DUPLICATE_CATALOG_FILMS_SQL = """
SELECT movie_id, count(*) AS listings,
       count(DISTINCT (movie_id, name, year, rating, votes)) AS variants
FROM film_catalog GROUP BY movie_id HAVING count(*) > 1
"""

REPEATED_REVIEW_BLOCKS_SQL = """
WITH grouped AS (
  SELECT movie_id, count(*) AS n
  FROM film_reviews
  GROUP BY ALL_COLUMNS
)
SELECT movie_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM grouped GROUP BY movie_id HAVING max(n) > 1
""".replace("ALL_COLUMNS", "movie_id, movie_country, rating, votes, user_name, user_city, user_country, "
                           "user_rating, rating_utility, timestamp_ms, review1, review2")

CATALOG_ROWS_SQL = "SELECT movie_id, name, year, rating, votes FROM film_catalog"
