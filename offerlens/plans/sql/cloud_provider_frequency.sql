-- Cloud provider mentions per category over all of the category's distinct offers.
WITH o AS (SELECT job_category, list_filter(list_transform(string_split(coalesce(array_to_string(skills, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '') AS t FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers) WHERE job_category IS NOT NULL),
tot AS (SELECT job_category, count(*) AS offers FROM o GROUP BY job_category),
m AS (SELECT job_category, unnest(t) AS tok FROM o),
p AS (SELECT job_category, CASE WHEN contains(lower(tok), 'aws') THEN 'AWS' WHEN contains(lower(tok), 'azure') THEN 'Azure' WHEN contains(lower(tok), 'gcp') OR contains(lower(tok), 'google cloud') THEN 'GCP' END AS cloud_provider FROM m),
c AS (SELECT job_category, cloud_provider, count(*) AS frequency FROM p WHERE cloud_provider IS NOT NULL GROUP BY ALL)
SELECT c.job_category, cloud_provider, frequency, round_even((frequency / offers) * 10000, 0) / 10000 AS proportion
FROM c JOIN tot USING (job_category)
