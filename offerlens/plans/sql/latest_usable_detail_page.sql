-- Per URL: fetches, failed fetches and the latest successful fetch.
WITH f AS (SELECT DISTINCT ON (page_id) page_id, url, status, fetched_at, html IS NOT NULL AS has_html FROM detail_pages),
ok AS (SELECT url, page_id, fetched_at FROM f WHERE status = 200 AND has_html
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
agg AS (SELECT url, count(*) AS fetches, sum(CASE WHEN status = 200 AND has_html THEN 0 ELSE 1 END) AS failed FROM f GROUP BY url)
SELECT agg.url, ok.page_id, ok.fetched_at, fetches, CAST(failed AS BIGINT) AS failed FROM agg LEFT JOIN ok USING (url)
