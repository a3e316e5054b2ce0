"""DuckDB statements that state the results of the timeline operators independently."""

from crossrate.operators.insights_sql import REVIEWS_PER_YEAR_SQL

PAGE_HISTORY_SQL = """
WITH answers AS (
    SELECT * FROM crawl_pages WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY page_id DESC) = 1),
marked AS (
    SELECT *, CASE WHEN lag(page_id) OVER w IS NOT NULL AND lag(status) OVER w = status
                    AND lag(html) OVER w IS NOT DISTINCT FROM html THEN 0 ELSE 1 END AS starts
    FROM answers WINDOW w AS (PARTITION BY url ORDER BY fetched_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY url ORDER BY fetched_at) AS version FROM marked),
versions AS (
    SELECT url, version, min(fetched_at) AS valid_from, any_value(status) AS status,
           arg_min(page_id, fetched_at) AS page_id, count(*) AS answers
    FROM numbered GROUP BY url, version)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, status, page_id, answers
FROM versions
"""

REVIEW_BURSTS_SQL = """
WITH days AS (SELECT *, date '1970-01-01' + floor(timestamp_ms / 86400000.0)::int AS day FROM film_reviews),
marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY movie_id ORDER BY day) <= 7 THEN 0 ELSE 1 END AS starts FROM days),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY movie_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT movie_id, min(day) AS first_day, max(day) AS last_day, count(*) AS reviews, count(user_rating) AS votes,
       avg(user_rating) AS avg_rating
FROM numbered GROUP BY movie_id, burst
"""

REVIEWER_COUNTRY_DRIFT_SQL = f"""
WITH years AS (SELECT * FROM ({REVIEWS_PER_YEAR_SQL}) WHERE votes > 0)
SELECT country, year, lag(year) OVER w AS previous_year, votes, lag(votes) OVER w AS previous_votes,
       avg_rating, lag(avg_rating) OVER w AS previous_avg_rating, avg_rating - lag(avg_rating) OVER w AS change
FROM years WINDOW w AS (PARTITION BY country ORDER BY year)
QUALIFY previous_year IS NOT NULL
"""
