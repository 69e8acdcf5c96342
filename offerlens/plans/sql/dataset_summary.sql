-- Distinct offers, cleaned-table width, distinct categories and contract types.
WITH o AS (SELECT * FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers)),
ct AS (SELECT count(DISTINCT t) AS n FROM (SELECT unnest(list_filter(list_transform(string_split(coalesce(array_to_string(contract_types, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS t FROM o))
SELECT (SELECT count(*) FROM o) AS offers,
       CAST(26 + (SELECT n FROM ct) AS INTEGER) AS columns,
       (SELECT count(DISTINCT job_category) FROM o) AS categories,
       CAST((SELECT n FROM ct) AS INTEGER) AS contract_types
