-- Publication and update dates per distinct feed line.
WITH l AS (SELECT offer_seq, (publication_date IS NULL OR regexp_full_match(publication_date, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS b, string_split(regexp_replace(publication_date, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ' - Mise à jour le ') AS p FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
f AS (SELECT offer_seq, b, regexp_extract(p[1], 'Publiée le ([0-9]{2}/[0-9]{2}/[0-9]{4})', 1) AS pub, CASE WHEN len(p) >= 2 THEN p[2] END AS upd FROM l)
SELECT offer_seq,
  CASE WHEN NOT b AND pub <> '' THEN CAST(try_strptime(pub, '%d/%m/%Y') AS DATE) END AS publication_date,
  CASE WHEN NOT b THEN CASE WHEN regexp_full_match(upd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(upd, '%d/%m/%Y') AS DATE) END END AS update_date
FROM f
