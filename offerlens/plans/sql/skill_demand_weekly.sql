-- Distinct URLs mentioning each skill per week.
WITH m AS (SELECT CAST(date_trunc('week', crawled_at) AS DATE) AS week_start, job_url, unnest(coalesce(list_filter(list_transform(skills, lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t IS NOT NULL AND t <> ''), [])) AS skill FROM raw_offers)
SELECT week_start, skill, count(DISTINCT job_url) AS urls FROM m GROUP BY ALL
