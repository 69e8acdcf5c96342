-- Pages whose URL is an absolute http(s) URL with a host.
SELECT 'listing' AS source, page_id, url FROM listing_pages WHERE regexp_matches(url, '(?i)^https?://[^/?#]')
UNION ALL
SELECT 'detail', page_id, url FROM detail_pages WHERE regexp_matches(url, '(?i)^https?://[^/?#]')
