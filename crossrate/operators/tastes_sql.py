"""DuckDB statements that state the results of the taste operators independently."""

from crossrate.operators.countries_sql import ENCODED_REVIEWS_CTE

SIMILAR_COUNTRIES_SQL = ENCODED_REVIEWS_CTE + """,
scores AS (
  SELECT user_country AS country, movie_id, avg(user_rating) AS score
  FROM encoded WHERE user_rating IS NOT NULL GROUP BY ALL
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS films,
       CASE WHEN max(a.score) - min(a.score) > 1e-9 AND max(b.score) - min(b.score) > 1e-9
            THEN corr(a.score, b.score) END AS correlation
FROM scores a JOIN scores b ON a.movie_id = b.movie_id AND a.country < b.country
GROUP BY ALL
"""
