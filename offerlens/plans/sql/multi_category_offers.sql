-- URLs found under two or more categories.
WITH c AS (SELECT job_url, list_sort(list_distinct(list(job_category) FILTER (WHERE job_category IS NOT NULL))) AS categories
  FROM raw_offers GROUP BY job_url)
SELECT job_url, categories, CAST(len(categories) AS INTEGER) AS n_categories FROM c WHERE len(categories) >= 2
