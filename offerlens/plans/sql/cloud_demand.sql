-- Mentions per cloud provider over distinct offers with a category.
WITH m AS (SELECT unnest(list_filter(list_transform(string_split(coalesce(array_to_string(skills, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS tok FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers) WHERE job_category IS NOT NULL),
p AS (SELECT CASE WHEN contains(lower(tok), 'aws') THEN 'AWS' WHEN contains(lower(tok), 'azure') THEN 'Azure' WHEN contains(lower(tok), 'gcp') OR contains(lower(tok), 'google cloud') THEN 'GCP' END AS cloud_provider FROM m)
SELECT cloud_provider, count(*) AS frequency FROM p WHERE cloud_provider IS NOT NULL
GROUP BY cloud_provider ORDER BY frequency DESC, cloud_provider
