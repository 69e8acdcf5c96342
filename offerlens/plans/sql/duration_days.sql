-- Duration text converted to days per distinct feed line.
WITH l AS (SELECT offer_seq, lower(regexp_replace(duration, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS s FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
p AS (SELECT offer_seq, regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*([\p{L}\p{N}_]+)', 1) AS n, regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*([\p{L}\p{N}_]+)', 2) AS u FROM l)
SELECT offer_seq, CASE WHEN n <> '' THEN CAST(n AS DOUBLE) * (CASE u WHEN 'jour' THEN 1 WHEN 'jours' THEN 1 WHEN 'day' THEN 1 WHEN 'days' THEN 1 WHEN 'j' THEN 1 WHEN 'semaine' THEN 7 WHEN 'semaines' THEN 7 WHEN 'week' THEN 7 WHEN 'weeks' THEN 7 WHEN 's' THEN 7 WHEN 'mois' THEN 30 WHEN 'month' THEN 30 WHEN 'months' THEN 30 WHEN 'm' THEN 30 WHEN 'an' THEN 365 WHEN 'ans' THEN 365 WHEN 'année' THEN 365 WHEN 'années' THEN 365 WHEN 'year' THEN 365 WHEN 'years' THEN 365 WHEN 'y' THEN 365 END) END AS duration_days FROM p
