-- First and last sighting, lines, categories and whole days listed per URL.
SELECT job_url, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen,
  count(DISTINCT offer_seq) AS lines, count(DISTINCT job_category) AS categories,
  CAST(floor(date_diff('microsecond', min(crawled_at), max(crawled_at)) / 86400000000) AS INTEGER) AS days_listed
FROM raw_offers GROUP BY job_url
