-- Twenty companies with the most distinct URLs, share of all URLs and rank.
WITH k AS (SELECT nullif(lower(regexp_replace(company_name, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '') AS company_key, job_url FROM raw_offers),
c AS (SELECT company_key, count(DISTINCT job_url) AS offers FROM k WHERE company_key IS NOT NULL GROUP BY company_key)
SELECT company_key, offers, offers / (SELECT count(DISTINCT job_url) FROM raw_offers) AS share,
  CAST(row_number() OVER (ORDER BY offers DESC, company_key) AS INTEGER) AS rank
FROM c ORDER BY offers DESC, company_key LIMIT 20
