-- Versions of each offer URL: a new one when any offer field changes.
WITH l AS (SELECT * FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
m AS (SELECT job_url, offer_seq, crawled_at, (row_number() OVER w = 1 OR job_title IS DISTINCT FROM lag(job_title) OVER w OR job_category IS DISTINCT FROM lag(job_category) OVER w OR company_name IS DISTINCT FROM lag(company_name) OVER w OR contract_types IS DISTINCT FROM lag(contract_types) OVER w OR description IS DISTINCT FROM lag(description) OVER w OR company_description IS DISTINCT FROM lag(company_description) OVER w OR publication_date IS DISTINCT FROM lag(publication_date) OVER w OR skills IS DISTINCT FROM lag(skills) OVER w OR start_date IS DISTINCT FROM lag(start_date) OVER w OR duration IS DISTINCT FROM lag(duration) OVER w OR salary IS DISTINCT FROM lag(salary) OVER w OR daily_rate IS DISTINCT FROM lag(daily_rate) OVER w OR experience IS DISTINCT FROM lag(experience) OVER w OR remote_work IS DISTINCT FROM lag(remote_work) OVER w OR location IS DISTINCT FROM lag(location) OVER w) AS new_version
  FROM l WINDOW w AS (PARTITION BY job_url ORDER BY crawled_at, offer_seq)),
n AS (SELECT *, sum(CAST(new_version AS INTEGER)) OVER (PARTITION BY job_url ORDER BY crawled_at, offer_seq ROWS UNBOUNDED PRECEDING) AS version FROM m),
v AS (SELECT job_url, version, arg_min(offer_seq, (crawled_at, offer_seq)) AS first_offer_seq, min(crawled_at) AS valid_from, count(*) AS lines
  FROM n GROUP BY job_url, version)
SELECT job_url, CAST(version AS INTEGER) AS version, first_offer_seq, valid_from,
  lead(valid_from) OVER (PARTITION BY job_url ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY job_url ORDER BY version) IS NULL AS is_current, lines
FROM v
