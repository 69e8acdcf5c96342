-- URLs first seen per week and category of the first line.
WITH f AS (SELECT job_url, crawled_at, job_category FROM raw_offers
  QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY crawled_at, offer_seq) = 1)
SELECT CAST(date_trunc('week', crawled_at) AS DATE) AS week_start, job_category, count(*) AS new_offers
FROM f GROUP BY ALL
