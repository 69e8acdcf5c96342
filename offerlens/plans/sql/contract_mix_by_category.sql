-- Offers per contract type within each category and their share.
WITH o AS (SELECT job_category, list_distinct(list_filter(list_transform(string_split(coalesce(array_to_string(contract_types, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS t FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers) WHERE job_category IS NOT NULL),
tot AS (SELECT job_category, count(*) AS n FROM o GROUP BY job_category),
c AS (SELECT job_category, unnest(t) AS contract_type FROM o)
SELECT c.job_category, contract_type, count(*) AS offers, count(*) / any_value(n) AS share
FROM c JOIN tot USING (job_category) GROUP BY c.job_category, contract_type
