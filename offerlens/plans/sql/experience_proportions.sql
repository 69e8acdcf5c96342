-- Share of each experience value among the category's offers with a value.
WITH c AS (
  SELECT job_category, experience, count(*) AS n FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers)
  WHERE job_category IS NOT NULL AND NOT (experience IS NULL OR regexp_full_match(experience, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) GROUP BY job_category, experience
)
SELECT job_category, experience, round_even((n / sum(n) OVER (PARTITION BY job_category)) * 10000, 0) / 10000 AS proportion FROM c
