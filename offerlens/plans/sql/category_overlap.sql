-- URLs shared by each pair of categories.
WITH c AS (SELECT DISTINCT job_url, job_category FROM raw_offers WHERE job_category IS NOT NULL)
SELECT a.job_category AS category_a, b.job_category AS category_b, count(*) AS shared_urls
FROM c a JOIN c b ON a.job_url = b.job_url AND a.job_category < b.job_category
GROUP BY ALL
