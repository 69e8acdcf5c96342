-- Numeric pay bounds per distinct feed line.
SELECT offer_seq, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS salary_min, CASE WHEN (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(salary, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(salary, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS salary_max,
       CASE WHEN (daily_rate IS NULL OR regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[1] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS daily_rate_min, CASE WHEN (daily_rate IS NULL OR regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN NULL WHEN len(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '-')) = 2 THEN CASE WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2], '[0-9]+\.[0-9]+') THEN CAST(string_split(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), chr(45))[2] AS DOUBLE) END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CASE WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) * CASE WHEN regexp_matches(daily_rate, '[kK]') THEN 1000 ELSE 1 END WHEN regexp_full_match(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[0-9]+\.[0-9]+') THEN CAST(regexp_replace(regexp_replace(daily_rate, '([0-9]+)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]+)(-[0-9]+k)', '\1\3', 'gi'), '[€⁄anjk]|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS DOUBLE) END END AS daily_rate_max
FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)
