-- Fetches per page kind, crawl run and status.
WITH f AS (
  SELECT DISTINCT ON (page_id) 'listing' AS kind, crawl_id, status, page_id, fetched_at, html IS NULL AS null_html FROM listing_pages
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (page_id) 'detail' AS kind, crawl_id, status, page_id, fetched_at, html IS NULL AS null_html FROM detail_pages)
)
SELECT kind, crawl_id, status, count(*) AS fetches, sum(CAST(null_html AS BIGINT)) AS null_html,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM f GROUP BY ALL
