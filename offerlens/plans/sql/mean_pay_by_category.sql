-- Mean lower salary and lower daily rate per category, long form, over distinct offers.
WITH o AS (SELECT job_category, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS s, CASE WHEN (daily_rate IS NULL OR regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS d FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers)),
l AS (SELECT job_category, 'salary_min' AS metric, s AS v FROM o UNION ALL SELECT job_category, 'daily_rate_min', d FROM o)
SELECT job_category, metric, round_even((avg(v)) * 100, 0) / 100 AS mean FROM l
WHERE job_category IS NOT NULL AND v IS NOT NULL GROUP BY job_category, metric
