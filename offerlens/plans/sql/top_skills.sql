-- Ten most mentioned skills over distinct offers with a category.
WITH m AS (SELECT unnest(list_filter(list_transform(string_split(coalesce(array_to_string(skills, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS skill FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers) WHERE job_category IS NOT NULL),
c AS (SELECT skill, count(*) AS frequency FROM m GROUP BY skill)
SELECT skill, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, skill) AS INTEGER) AS rank
FROM c ORDER BY frequency DESC, skill LIMIT 10
