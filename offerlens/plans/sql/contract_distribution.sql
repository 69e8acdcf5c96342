-- Distinct offers per contract type, offers without a category included.
WITH m AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(coalesce(array_to_string(contract_types, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> ''))) AS contract_type FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers))
SELECT contract_type, count(*) AS offers FROM m GROUP BY contract_type ORDER BY offers DESC, contract_type
