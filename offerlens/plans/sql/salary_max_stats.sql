-- Mean, median, min, max and count of the max bound of salary per category, over distinct offers.
WITH v AS (
  SELECT job_category, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS v FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers)
)
SELECT job_category,
       round_even((avg(v)) * 100, 0) / 100 AS mean, round_even((median(v)) * 100, 0) / 100 AS median,
       round_even((min(v)) * 100, 0) / 100 AS min, round_even((max(v)) * 100, 0) / 100 AS max, count(v) AS count
FROM v WHERE job_category IS NOT NULL AND v IS NOT NULL
GROUP BY job_category
