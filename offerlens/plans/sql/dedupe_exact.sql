-- One row per group of lines equal on all sixteen offer fields, with its smallest offer_seq.
SELECT min(offer_seq) AS offer_seq, job_title, job_url, job_category, company_name, contract_types, description, company_description, publication_date, skills, start_date, duration, salary, daily_rate, experience, remote_work, location FROM raw_offers GROUP BY ALL
