"""DuckDB statements that state the further analyses independently (test oracles)."""

from crossrate.operators.countries_sql import ENCODED_REVIEWS_CTE

# The encoding of ``countries_sql`` with the extra review columns these analyses read.
_ENCODED_WIDE_CTE = ENCODED_REVIEWS_CTE.replace(
    "r.user_rating\n  FROM film_reviews r", "r.user_rating, r.rating, r.timestamp_ms\n  FROM film_reviews r")

COUNTRY_RATING_BIAS_SQL = _ENCODED_WIDE_CTE + """
SELECT user_country, movie_country, count(*) AS scored,
       avg(user_rating) AS mean_score, avg(rating) AS mean_site_rating,
       avg(user_rating) - avg(rating) AS bias
FROM encoded WHERE user_rating IS NOT NULL AND rating IS NOT NULL
GROUP BY user_country, movie_country
"""

REVIEWS_PER_YEAR_SQL = _ENCODED_WIDE_CTE + """
SELECT user_country AS country,
       CAST(year(DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS reviews, count(user_rating) AS votes, avg(user_rating) AS avg_rating
FROM encoded WHERE timestamp_ms IS NOT NULL
GROUP BY 1, 2
"""

TOP_COUNTERPARTS_SQL = ENCODED_REVIEWS_CTE + """,
pairs AS (
  SELECT user_country, movie_country, avg(user_rating) AS avg_rating, count(user_rating) AS votes
  FROM encoded GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_country ORDER BY avg_rating DESC, movie_country) AS rank
  FROM pairs WHERE votes >= 5 AND movie_country <> ''
)
SELECT user_country AS country, CAST(rank AS INTEGER) AS rank, movie_country AS counterpart, avg_rating, votes
FROM ranked WHERE rank <= 3
"""

COUNTRY_PAIR_SIGNIFICANCE_SQL = ENCODED_REVIEWS_CTE + """
SELECT user_country, movie_country, count(user_rating) AS votes, avg(user_rating) AS avg_rating,
       CASE WHEN count(user_rating) >= 2 THEN stddev_samp(user_rating) END AS stddev,
       CASE WHEN count(user_rating) >= 2
            THEN 1.959963984540054 * stddev_samp(user_rating) / sqrt(count(user_rating)) END AS ci_half_width
FROM encoded GROUP BY user_country, movie_country
"""

FILM_COUNTRY_TREND_SQL = ENCODED_REVIEWS_CTE + """,
years AS (SELECT movie_id, min(year) AS year FROM film_catalog GROUP BY movie_id)
SELECT e.movie_country AS country, y.year, count(DISTINCT e.movie_id) AS films,
       count(e.user_rating) AS votes, avg(e.user_rating) AS avg_rating
FROM encoded e LEFT JOIN years y ON y.movie_id = e.movie_id
GROUP BY 1, 2
"""
