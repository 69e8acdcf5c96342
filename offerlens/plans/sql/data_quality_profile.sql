-- Rows, NULLs, blanks and distinct values of every feed column.
SELECT 'offer_seq' AS column_name, count(*) AS rows, count(*) - count(offer_seq) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT offer_seq) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'crawled_at' AS column_name, count(*) AS rows, count(*) - count(crawled_at) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT crawled_at) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'job_title' AS column_name, count(*) AS rows, count(*) - count(job_title) AS nulls, CAST(count(*) FILTER (WHERE job_title IS NOT NULL AND regexp_full_match(job_title, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT job_title) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'job_url' AS column_name, count(*) AS rows, count(*) - count(job_url) AS nulls, CAST(count(*) FILTER (WHERE job_url IS NOT NULL AND regexp_full_match(job_url, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT job_url) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'job_category' AS column_name, count(*) AS rows, count(*) - count(job_category) AS nulls, CAST(count(*) FILTER (WHERE job_category IS NOT NULL AND regexp_full_match(job_category, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT job_category) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'company_name' AS column_name, count(*) AS rows, count(*) - count(company_name) AS nulls, CAST(count(*) FILTER (WHERE company_name IS NOT NULL AND regexp_full_match(company_name, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT company_name) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'contract_types' AS column_name, count(*) AS rows, count(*) - count(contract_types) AS nulls, CAST(count(*) FILTER (WHERE len(contract_types) = 0) AS BIGINT) AS blanks, count(DISTINCT contract_types) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls, CAST(count(*) FILTER (WHERE len(description) = 0) AS BIGINT) AS blanks, count(DISTINCT description) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'company_description' AS column_name, count(*) AS rows, count(*) - count(company_description) AS nulls, CAST(count(*) FILTER (WHERE len(company_description) = 0) AS BIGINT) AS blanks, count(DISTINCT company_description) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'publication_date' AS column_name, count(*) AS rows, count(*) - count(publication_date) AS nulls, CAST(count(*) FILTER (WHERE publication_date IS NOT NULL AND regexp_full_match(publication_date, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT publication_date) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'skills' AS column_name, count(*) AS rows, count(*) - count(skills) AS nulls, CAST(count(*) FILTER (WHERE len(skills) = 0) AS BIGINT) AS blanks, count(DISTINCT skills) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'start_date' AS column_name, count(*) AS rows, count(*) - count(start_date) AS nulls, CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND regexp_full_match(start_date, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT start_date) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'duration' AS column_name, count(*) AS rows, count(*) - count(duration) AS nulls, CAST(count(*) FILTER (WHERE duration IS NOT NULL AND regexp_full_match(duration, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT duration) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'salary' AS column_name, count(*) AS rows, count(*) - count(salary) AS nulls, CAST(count(*) FILTER (WHERE salary IS NOT NULL AND regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT salary) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'daily_rate' AS column_name, count(*) AS rows, count(*) - count(daily_rate) AS nulls, CAST(count(*) FILTER (WHERE daily_rate IS NOT NULL AND regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT daily_rate) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'experience' AS column_name, count(*) AS rows, count(*) - count(experience) AS nulls, CAST(count(*) FILTER (WHERE experience IS NOT NULL AND regexp_full_match(experience, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT experience) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'remote_work' AS column_name, count(*) AS rows, count(*) - count(remote_work) AS nulls, CAST(count(*) FILTER (WHERE remote_work IS NOT NULL AND regexp_full_match(remote_work, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT remote_work) AS distinct_values FROM raw_offers
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, CAST(count(*) FILTER (WHERE location IS NOT NULL AND regexp_full_match(location, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blanks, count(DISTINCT location) AS distinct_values FROM raw_offers
