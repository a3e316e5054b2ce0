"""DuckDB statements that state the map-view queries independently.

Test oracles for ``views.py``: the profiles are rebuilt here as flat pair
statistics and per-country means from the encoded review rows.
"""

from crossrate.operators.countries_sql import ENCODED_REVIEWS_CTE

PROFILE_PARTS_CTE = ENCODED_REVIEWS_CTE + """,
codes AS (SELECT DISTINCT code AS country FROM mapping),
stats AS (
  SELECT user_country, movie_country, count(user_rating) AS votes, avg(user_rating) AS avg_rating
  FROM encoded GROUP BY user_country, movie_country
),
given_avg AS (SELECT user_country AS country, avg(user_rating) AS a FROM encoded GROUP BY 1),
received_avg AS (SELECT movie_country AS country, avg(user_rating) AS a FROM encoded GROUP BY 1),
given_films AS (SELECT movie_country AS country, count(DISTINCT movie_id) AS films FROM encoded GROUP BY 1),
slice AS (
  SELECT c.country, 'given' AS direction, s.movie_country AS counterpart, s.avg_rating, s.votes,
         coalesce(g.a, 0.0) AS country_avg
  FROM codes c JOIN stats s ON s.user_country = c.country LEFT JOIN given_avg g ON g.country = c.country
  UNION ALL
  SELECT c.country, 'received', s.user_country, s.avg_rating, s.votes, coalesce(r.a, 0.0)
  FROM codes c JOIN stats s ON s.movie_country = c.country LEFT JOIN received_avg r ON r.country = c.country
),
views AS (
  SELECT c.country AS view_country, 'given' AS direction, coalesce(g.a, 0.0) AS country_avg
  FROM codes c LEFT JOIN given_avg g ON g.country = c.country
  UNION ALL
  SELECT c.country, 'received', coalesce(r.a, 0.0)
  FROM codes c LEFT JOIN received_avg r ON r.country = c.country
),
layer AS (
  SELECT v.view_country, v.direction, m.geo_id, m.geo_name, s.avg_rating, s.votes,
         m.geo_id = v.view_country AS is_selected,
         m.geo_id IN (SELECT country FROM codes) AS has_profile,
         v.country_avg
  FROM views v CROSS JOIN (SELECT * FROM map_regions WHERE geo_id <> 'ATA') m
  LEFT JOIN slice s ON s.country = v.view_country AND s.direction = v.direction AND s.counterpart = m.geo_id
),
modes AS (
  SELECT l.*, u.use_avg, CASE WHEN u.use_avg THEN l.country_avg ELSE 5.5 END AS midpoint
  FROM layer l CROSS JOIN (VALUES (false), (true)) u(use_avg)
),
shares AS (
  SELECT *,
         CASE WHEN avg_rating < midpoint THEN (avg_rating - 1.0) / nullif(midpoint - 1.0, 0)
              ELSE (avg_rating - midpoint) / nullif(10.0 - midpoint, 0) END AS t
  FROM modes
),
channels AS (
  SELECT *,
    least(greatest(floor(CASE WHEN t IS NULL THEN 255.0 WHEN avg_rating < midpoint THEN 255.0 * (1 - t) + 255.0 * t
                              ELSE 255.0 * (1 - t) + 47.0 * t END + 0.5), 0), 255)::INTEGER AS r,
    least(greatest(floor(CASE WHEN t IS NULL THEN 220.0 WHEN avg_rating < midpoint THEN 65.0 * (1 - t) + 220.0 * t
                              ELSE 220.0 * (1 - t) + 204.0 * t END + 0.5), 0), 255)::INTEGER AS g,
    least(greatest(floor(CASE WHEN t IS NULL THEN 0.0 WHEN avg_rating < midpoint THEN 45.0 * (1 - t) + 0.0 * t
                              ELSE 0.0 * (1 - t) + 64.0 * t END + 0.5), 0), 255)::INTEGER AS b
  FROM shares
),
coloured AS (
  SELECT view_country, direction, use_avg, geo_id, geo_name, avg_rating, votes, is_selected, has_profile,
         midpoint,
         CASE WHEN avg_rating IS NULL THEN '#EEEEEE' ELSE '#' || upper(printf('%02x%02x%02x', r, g, b)) END AS fill
  FROM channels
)
"""

TWO_DECIMALS = "printf('%.2f', CASE WHEN ({x} * 8) % 2 = 1 THEN round({x}, 2) ELSE {x} END)"
LABEL = ("CASE WHEN avg_rating IS NULL THEN geo_name ELSE geo_name || ': ' || " + TWO_DECIMALS.format(x="avg_rating")
         + " || CASE WHEN votes IS NOT NULL THEN ' - # ratings: ' || CAST(votes AS VARCHAR) ELSE '' END END")

COUNTRY_SLICE_SQL = PROFILE_PARTS_CTE + """
SELECT country, direction, counterpart, avg_rating, votes, country_avg FROM slice
"""

MAP_LAYER_SQL = PROFILE_PARTS_CTE + """
SELECT view_country, direction, geo_id, geo_name, avg_rating, votes, is_selected, has_profile FROM layer
"""

COLOR_LAYER_SQL = PROFILE_PARTS_CTE + "SELECT * FROM coloured"

LABEL_LAYER_SQL = PROFILE_PARTS_CTE + f"""
SELECT view_country, direction, geo_id, geo_name, avg_rating, votes, is_selected, has_profile,
       {LABEL} AS label
FROM layer
"""

PUBLISH_MAP_LAYERS_SQL = PROFILE_PARTS_CTE + f"SELECT *, {LABEL} AS label FROM coloured"

COUNTRY_SUMMARY_SQL = PROFILE_PARTS_CTE + f"""
SELECT c.country, upper(m.geo_name) AS name, coalesce(f.films, 0) AS films,
       CASE WHEN coalesce(g.a, 0.0) > 0 THEN {TWO_DECIMALS.format(x='g.a')} ELSE '-' END AS given,
       CASE WHEN coalesce(r.a, 0.0) > 0 THEN {TWO_DECIMALS.format(x='r.a')} ELSE '-' END AS received
FROM codes c
JOIN map_regions m ON m.geo_id = c.country
LEFT JOIN given_films f ON f.country = c.country
LEFT JOIN given_avg g ON g.country = c.country
LEFT JOIN received_avg r ON r.country = c.country
"""

MAP_COVERAGE_SQL = PROFILE_PARTS_CTE + """
SELECT k.code,
       k.code IN (SELECT country FROM codes) AS has_profile,
       (SELECT count(*) FROM map_regions m WHERE m.geo_id = k.code) AS regions
FROM (SELECT country AS code FROM codes UNION SELECT geo_id FROM map_regions) k
"""

# One request of the map; the parameters are those of the job's defaults.
COUNTRY_MAP_VIEW_SQL = f"""
SELECT geo_id, geo_name, avg_rating, votes, is_selected, has_profile, fill, label FROM ({PUBLISH_MAP_LAYERS_SQL})
WHERE view_country = 'CAS' AND direction = 'given' AND NOT use_avg
"""
