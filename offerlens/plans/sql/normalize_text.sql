-- Scalar offer texts with U+00A0 as space, stripped, NULL as ''.
SELECT offer_seq, coalesce(regexp_replace(replace(job_title, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS job_title, coalesce(regexp_replace(replace(company_name, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS company_name,
  coalesce(regexp_replace(replace(experience, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS experience, coalesce(regexp_replace(replace(remote_work, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS remote_work, coalesce(regexp_replace(replace(location, chr(160), chr(32)), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS location
FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)
