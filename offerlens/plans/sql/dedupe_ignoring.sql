-- First line (smallest offer_seq) of each group equal outside job_category.
SELECT offer_seq, job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers
QUALIFY row_number() OVER (PARTITION BY job_title, job_url, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location ORDER BY offer_seq) = 1
