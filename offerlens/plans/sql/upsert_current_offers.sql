-- Latest line of every offer URL, all columns.
SELECT job_url, offer_seq, crawled_at, job_title, job_category, company_name, contract_types, description,
  company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location
FROM (SELECT * FROM raw_offers QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY crawled_at DESC, offer_seq DESC) = 1)
