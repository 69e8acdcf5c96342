-- Company location, size and type by the number of profile tokens, per distinct feed line.
WITH l AS (SELECT offer_seq, list_filter(list_transform(string_split(coalesce(array_to_string(company_description, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '') AS t FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers))
SELECT offer_seq,
  CASE len(t) WHEN 4 THEN t[1] || ', ' || t[2] WHEN 3 THEN t[1] END AS company_location,
  CASE len(t) WHEN 4 THEN t[3] WHEN 3 THEN t[2] WHEN 2 THEN t[1] END AS company_size,
  CASE len(t) WHEN 4 THEN t[4] WHEN 3 THEN t[3] WHEN 2 THEN t[2] WHEN 1 THEN t[1] END AS company_type
FROM l
