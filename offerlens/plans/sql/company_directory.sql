-- One row per company name, case and white space aside: usual spelling, latest profile, offers and period.
WITH l AS (SELECT DISTINCT ON (offer_seq) *, trim(regexp_replace(company_name, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS name,
  list_filter(list_transform(string_split(coalesce(array_to_string(company_description, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '') AS t FROM raw_offers),
k AS (SELECT *, lower(name) AS company_key FROM l WHERE name <> ''),
s AS (SELECT company_key, name, count(DISTINCT job_url) AS n FROM k GROUP BY ALL),
u AS (SELECT DISTINCT ON (company_key) company_key, name AS company_name FROM s ORDER BY company_key, n DESC, name),
p AS (SELECT DISTINCT ON (company_key) company_key,
  CASE len(t) WHEN 4 THEN t[1] || ', ' || t[2] WHEN 3 THEN t[1] END AS company_location,
  CASE len(t) WHEN 4 THEN t[3] WHEN 3 THEN t[2] WHEN 2 THEN t[1] END AS company_size,
  CASE len(t) WHEN 4 THEN t[4] WHEN 3 THEN t[3] WHEN 2 THEN t[2] WHEN 1 THEN t[1] END AS company_type
  FROM k WHERE len(t) BETWEEN 1 AND 4 ORDER BY company_key, crawled_at DESC, offer_seq DESC),
a AS (SELECT company_key, count(DISTINCT job_url) AS offers, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen FROM k GROUP BY ALL)
SELECT company_key, company_name, company_location, company_size, company_type, offers, first_seen, last_seen
FROM u JOIN a USING (company_key) LEFT JOIN p USING (company_key)
