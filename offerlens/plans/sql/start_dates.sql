-- Typed start date and as-soon-as-possible flag per distinct feed line.
WITH l AS (SELECT offer_seq, (start_date IS NULL OR regexp_full_match(start_date, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS b, regexp_replace(start_date, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS s, lower(regexp_replace(start_date, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS low FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
f AS (SELECT offer_seq, b, (contains(low, 'dès que possible') OR contains(low, 'asap') OR contains(low, 'immédiatement') OR contains(low, 'immediately') OR contains(low, 'tout de suite') OR contains(low, 'maintenant') OR contains(low, 'disponible')) AS asap, CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END AS d FROM l)
SELECT offer_seq,
  CASE WHEN b OR asap THEN NULL ELSE d END AS start_date,
  CASE WHEN b THEN NULL WHEN asap THEN true WHEN d IS NOT NULL THEN false END AS start_date_asap
FROM f
