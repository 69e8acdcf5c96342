-- Current offers per stated location.
WITH c AS (SELECT coalesce(regexp_replace(replace(location, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS location FROM (SELECT * FROM raw_offers QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY crawled_at DESC, offer_seq DESC) = 1))
SELECT location, count(*) AS offers FROM c WHERE location <> '' GROUP BY location ORDER BY offers DESC, location
