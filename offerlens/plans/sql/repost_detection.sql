-- (company, title) keys seen with two or more distinct URLs.
WITH k AS (SELECT nullif(lower(regexp_replace(regexp_replace(replace(company_name, chr(160), chr(32)), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', chr(32), 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '') AS company_key, nullif(lower(regexp_replace(regexp_replace(replace(job_title, chr(160), chr(32)), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', chr(32), 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '') AS title_key, job_url, crawled_at FROM raw_offers)
SELECT company_key, title_key, count(DISTINCT job_url) AS urls, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen
FROM k WHERE company_key IS NOT NULL AND title_key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT job_url) >= 2
