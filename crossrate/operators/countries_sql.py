"""DuckDB statements that state the country-name queries independently.

They run over the stored tables registered as views under their own names
and serve as test oracles for the Spark operators in ``countries.py`` and
``aggregates.py``.  Containment uses ``contains`` so that ``%``, ``_`` and
quotes in names stay literal.
"""

# Observed names, their codes and the encoded review rows, shared by the
# statements below.
ENCODED_REVIEWS_CTE = """
WITH dim AS (
  SELECT ord, trim(name) AS name, trim(iso3) AS iso3 FROM country_names
),
observed AS (
  SELECT DISTINCT name FROM (
    SELECT movie_country AS name FROM film_reviews
    UNION ALL
    SELECT user_country AS name FROM film_reviews
  ) t
  WHERE name IS NOT NULL AND name <> ''
),
mapping AS (
  SELECT o.name, coalesce(arg_min(d.iso3, d.ord), '') AS code
  FROM observed o LEFT JOIN dim d ON contains(d.name, o.name)
  GROUP BY o.name
),
encoded AS (
  SELECT r.movie_id,
         coalesce(m.code, '') AS movie_country,
         coalesce(u.code, '') AS user_country,
         r.user_rating
  FROM film_reviews r
  LEFT JOIN mapping m ON r.movie_country = m.name
  LEFT JOIN mapping u ON r.user_country = u.name
)
"""

COUNTRY_NAMES_OBSERVED_SQL = ENCODED_REVIEWS_CTE + "SELECT name FROM observed"

RESOLVE_COUNTRY_CODES_SQL = ENCODED_REVIEWS_CTE + "SELECT name, code FROM mapping"

ENCODE_COUNTRIES_SQL = ENCODED_REVIEWS_CTE + (
    "SELECT movie_id, movie_country, user_country, user_rating FROM encoded")

COUNTRY_CODES_SQL = ENCODED_REVIEWS_CTE + "SELECT DISTINCT code AS country FROM mapping"

UNMATCHED_COUNTRY_NAMES_SQL = ENCODED_REVIEWS_CTE + """
SELECT m.name,
       (SELECT count(*) FROM film_reviews r WHERE r.movie_country = m.name) AS movie_rows,
       (SELECT count(*) FROM film_reviews r WHERE r.user_country = m.name) AS user_rows
FROM mapping m
WHERE m.code = ''
"""

AMBIGUOUS_COUNTRY_NAMES_SQL = ENCODED_REVIEWS_CTE + """
SELECT o.name,
       arg_min(d.iso3, d.ord) AS code,
       list_sort(list(DISTINCT d.iso3)) AS candidates,
       count(*) AS matches
FROM observed o JOIN dim d ON contains(d.name, o.name)
GROUP BY o.name
HAVING count(DISTINCT d.iso3) >= 2
"""

VALIDATE_COUNTRY_DIMENSION_SQL = """
WITH t AS (
  SELECT ord, trim(name) AS name, trim(iso3) AS iso3,
         (trim(name) <> name OR trim(iso2) <> iso2 OR trim(iso3) <> iso3) AS padded
  FROM country_names
),
checked AS (
  SELECT ord, name, iso3,
         count(*) OVER (PARTITION BY name) > 1 AS dup_name,
         count(*) OVER (PARTITION BY iso3) > 1 AS shared_code,
         NOT coalesce(regexp_full_match(iso3, '[A-Z]{3}'), false) AS bad_code,
         coalesce(padded, false) AS padded
  FROM t
)
SELECT * FROM checked WHERE dup_name OR shared_code OR bad_code OR padded
"""
