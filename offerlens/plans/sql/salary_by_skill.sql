-- Per skill: distinct offers mentioning it, offers with a lower salary, and its median.
WITH o AS (SELECT list_distinct(list_filter(list_transform(string_split(coalesce(array_to_string(skills, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS t, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS v FROM (SELECT DISTINCT job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers)),
m AS (SELECT unnest(t) AS skill, v FROM o)
SELECT skill, count(*) AS offers, count(v) AS salaried_offers, round_even((median(v)) * 100, 0) / 100 AS median_salary_min
FROM m GROUP BY skill
