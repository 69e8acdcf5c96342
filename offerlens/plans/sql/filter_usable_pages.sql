-- Page fetches that were neither rate-limited nor failed on the server.
SELECT 'listing' AS source, page_id, url, status, fetched_at FROM listing_pages WHERE status IS NULL OR status NOT IN (429, 500, 502, 503, 504)
UNION ALL
SELECT 'detail', page_id, url, status, fetched_at FROM detail_pages WHERE status IS NULL OR status NOT IN (429, 500, 502, 503, 504)
