-- Monthly median lower salary per category, each URL once per month.
WITH m AS (SELECT CAST(date_trunc('month', crawled_at) AS DATE) AS month, * FROM raw_offers
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', crawled_at), job_url ORDER BY crawled_at DESC, offer_seq DESC) = 1),
v AS (SELECT month, job_category, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS v FROM m)
SELECT month, job_category, count(*) AS offers, round_even((median(v)) * 100, 0) / 100 AS median FROM v
WHERE job_category IS NOT NULL AND v IS NOT NULL GROUP BY ALL
