-- Current offers holding each pair of distinct skills.
WITH s AS (SELECT job_url, unnest(list_distinct(coalesce(list_filter(list_transform(skills, lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t IS NOT NULL AND t <> ''), []))) AS skill FROM (SELECT * FROM raw_offers QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY crawled_at DESC, offer_seq DESC) = 1))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS offers
FROM s a JOIN s b ON a.job_url = b.job_url AND a.skill < b.skill GROUP BY ALL
