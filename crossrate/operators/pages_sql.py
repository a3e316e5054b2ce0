"""DuckDB statements that state the crawl-page queries independently.

Test oracles for ``pages.py``.  Here the usable run of a key is found with a
row number over its good page numbers (page p is kept when it is the p-th
good page), a different formulation from the Spark operators.
"""

CLASSIFIED_CTE = r"""
WITH typed AS (
  SELECT page_id, url, status, fetched_at,
         regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/es/allfilms_([A-Z]|0-9)_([1-9][0-9]*)\.html') AS is_listing,
         regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/es/reviews/([1-9][0-9]*)/([0-9]+)\.html') AS is_review
  FROM crawl_pages
),
classified AS (
  SELECT page_id, url, status, fetched_at,
         CASE WHEN is_listing THEN 'catalog' ELSE 'reviews' END AS kind,
         CASE WHEN is_listing THEN regexp_extract(url, '/es/allfilms_([A-Z]|0-9)_([1-9][0-9]*)\.html$', 1)
              ELSE regexp_extract(url, '/es/reviews/([1-9][0-9]*)/([0-9]+)\.html$', 2) END AS page_key,
         TRY_CAST(CASE WHEN is_listing THEN regexp_extract(url, '/es/allfilms_([A-Z]|0-9)_([1-9][0-9]*)\.html$', 2)
              ELSE regexp_extract(url, '/es/reviews/([1-9][0-9]*)/([0-9]+)\.html$', 1) END AS INTEGER) AS page_no
  FROM typed
  WHERE is_listing OR is_review
),
answers AS (
  SELECT url, kind, page_key, page_no, arg_min(status, page_id) AS status, min(page_id) AS page_id
  FROM classified WHERE status IS NOT NULL
  GROUP BY url, kind, page_key, page_no
),
good AS (
  SELECT kind, page_key, page_no, min(page_id) AS page_id
  FROM answers WHERE status = 200
  GROUP BY kind, page_key, page_no
),
kept AS (
  SELECT kind, page_key, page_no, page_id FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, page_key ORDER BY page_no) AS rn FROM good
  ) r WHERE rn = page_no
)
"""

CLASSIFY_PAGES_SQL = CLASSIFIED_CTE + """
SELECT page_id, url, status, fetched_at, kind, page_key, page_no FROM classified WHERE page_no IS NOT NULL
"""

SUCCESSFUL_PAGE_RUNS_SQL = CLASSIFIED_CTE + "SELECT kind, page_key, page_no, page_id FROM kept"

CRAWL_RUN_SUMMARY_SQL = CLASSIFIED_CTE + """
, counts AS (
  SELECT kind, page_key, count(DISTINCT page_no) AS urls, count(*) AS attempts,
         count(*) FILTER (WHERE status IS NULL) AS failed_attempts
  FROM classified GROUP BY kind, page_key
),
runs AS (SELECT kind, page_key, count(*) AS kept_pages FROM kept GROUP BY kind, page_key),
first_answer AS (
  SELECT kind, page_key, page_no, arg_min(status, page_id) AS stop_status
  FROM classified WHERE status IS NOT NULL GROUP BY kind, page_key, page_no
)
SELECT c.kind, c.page_key, c.urls, c.attempts, c.failed_attempts,
       coalesce(r.kept_pages, 0) AS kept_pages, f.stop_status
FROM counts c
LEFT JOIN runs r ON c.kind = r.kind AND c.page_key = r.page_key
LEFT JOIN first_answer f ON c.kind = f.kind AND c.page_key = f.page_key
     AND f.page_no = coalesce(r.kept_pages, 0) + 1
"""

UNANSWERED_URLS_SQL = CLASSIFIED_CTE + """
SELECT url, min(kind) AS kind, min(page_key) AS page_key, min(page_no) AS page_no,
       count(*) AS attempts, max(fetched_at) AS last_attempt
FROM classified
GROUP BY url
HAVING count(status) = 0
"""

CATALOG_REVIEW_PAGES_SQL = CLASSIFIED_CTE + """
SELECT k.page_id, c.movie_id, k.page_no
FROM kept k JOIN film_catalog c ON k.page_key = c.movie_id
WHERE k.kind = 'reviews'
"""

CRAWL_WORKLIST_SQL = CLASSIFIED_CTE + """
, needed AS (
  SELECT 'catalog' AS kind, chr(65 + i::int) AS page_key FROM range(26) r(i)
  UNION ALL SELECT 'catalog', '0-9'
  UNION ALL SELECT DISTINCT 'reviews', movie_id FROM film_catalog
),
next_pages AS (
  SELECT n.kind, n.page_key, (1 + count(k.page_no))::int AS next_page
  FROM needed n LEFT JOIN kept k ON n.kind = k.kind AND n.page_key = k.page_key
  GROUP BY ALL
)
SELECT n.kind, n.page_key, n.next_page, count(c.page_id) AS failed_attempts
FROM next_pages n LEFT JOIN classified c ON n.kind = c.kind AND n.page_key = c.page_key AND n.next_page = c.page_no
GROUP BY ALL
HAVING count(c.status) = 0
"""
