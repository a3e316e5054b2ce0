"""DuckDB statements that state the country-pair aggregates independently.

Test oracles for ``aggregates.py``; see ``countries_sql.py`` for the shared
encoding of review rows.
"""

from crossrate.operators.countries_sql import ENCODED_REVIEWS_CTE

COUNTRY_PAIR_STATS_SQL = ENCODED_REVIEWS_CTE + """
SELECT user_country, movie_country,
       count(*) AS reviews,
       count(user_rating) AS votes,
       sum(user_rating) AS rating_sum,
       avg(user_rating) AS avg_rating
FROM encoded GROUP BY user_country, movie_country
"""

RATING_GIVEN_SQL = ENCODED_REVIEWS_CTE + """
SELECT user_country AS country, movie_country AS counterpart, avg(user_rating) AS avg_rating
FROM encoded GROUP BY 1, 2
"""

RATING_RECEIVED_SQL = ENCODED_REVIEWS_CTE + """
SELECT movie_country AS country, user_country AS counterpart, avg(user_rating) AS avg_rating
FROM encoded GROUP BY 1, 2
"""

VOTES_GIVEN_SQL = ENCODED_REVIEWS_CTE + """
SELECT user_country AS country, movie_country AS counterpart, count(user_rating) AS votes
FROM encoded GROUP BY 1, 2
"""

VOTES_RECEIVED_SQL = ENCODED_REVIEWS_CTE + """
SELECT movie_country AS country, user_country AS counterpart, count(user_rating) AS votes
FROM encoded GROUP BY 1, 2
"""

AVG_RATING_GIVEN_SQL = ENCODED_REVIEWS_CTE + """
SELECT user_country AS country, avg(user_rating) AS avg_rating_given
FROM encoded GROUP BY 1
"""

AVG_RATING_RECEIVED_SQL = ENCODED_REVIEWS_CTE + """
SELECT movie_country AS country, avg(user_rating) AS avg_rating_received
FROM encoded GROUP BY 1
"""

FILMS_PER_COUNTRY_SQL = ENCODED_REVIEWS_CTE + """
SELECT movie_country AS country, count(DISTINCT movie_id) AS films
FROM encoded GROUP BY 1
"""

# Profiles with DuckDB maps: one row per resolved code, null maps where the
# country has no rows in that role, defaults 0.0 and 0 for the scalars.
BUILD_COUNTRY_PROFILES_SQL = ENCODED_REVIEWS_CTE + """,
codes AS (SELECT DISTINCT code AS country FROM mapping),
pairs AS (
  SELECT user_country, movie_country, avg(user_rating) AS avg_rating, count(user_rating) AS votes,
         sum(user_rating) AS rating_sum
  FROM encoded GROUP BY user_country, movie_country
),
given AS (
  SELECT user_country AS country,
         map_from_entries(list({'k': movie_country, 'v': avg_rating})) AS rating_given,
         map_from_entries(list({'k': movie_country, 'v': votes})) AS votes_given,
         sum(rating_sum) / nullif(sum(votes), 0) AS avg_rating_given
  FROM pairs GROUP BY user_country
),
received AS (
  SELECT movie_country AS country,
         map_from_entries(list({'k': user_country, 'v': avg_rating})) AS rating_received,
         map_from_entries(list({'k': user_country, 'v': votes})) AS votes_received,
         sum(rating_sum) / nullif(sum(votes), 0) AS avg_rating_received
  FROM pairs GROUP BY movie_country
),
films AS (SELECT movie_country AS country, count(DISTINCT movie_id) AS films FROM encoded GROUP BY 1)
SELECT c.country, g.rating_given, r.rating_received, g.votes_given, r.votes_received,
       coalesce(g.avg_rating_given, 0.0) AS avg_rating_given,
       coalesce(r.avg_rating_received, 0.0) AS avg_rating_received,
       coalesce(f.films, 0) AS films
FROM codes c
LEFT JOIN given g ON g.country = c.country
LEFT JOIN received r ON r.country = c.country
LEFT JOIN films f ON f.country = c.country
"""
