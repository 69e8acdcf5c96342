-- Distinct offers per company size band read from the profile parts.
WITH o AS (SELECT list_filter(list_transform(string_split(coalesce(array_to_string(company_description, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '') AS t FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers))
SELECT CASE len(t) WHEN 4 THEN t[3] WHEN 3 THEN t[2] WHEN 2 THEN t[1] END AS company_size, count(*) AS offers
FROM o GROUP BY 1
