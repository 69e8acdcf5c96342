-- Combined pay text routed back into yearly and daily parts.
WITH l AS (
  SELECT offer_seq, CASE WHEN NOT (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AND NOT (daily_rate IS NULL OR regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN salary || ', ' || daily_rate
    WHEN NOT (salary IS NULL OR regexp_full_match(salary, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN salary WHEN NOT (daily_rate IS NULL OR regexp_full_match(daily_rate, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) THEN daily_rate END AS pay
  FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)
), p AS (SELECT offer_seq, pay, contains(pay, '€⁄an') AS y, contains(pay, '€⁄j') AS d, string_split(pay, ', ') AS parts FROM l WHERE pay IS NOT NULL)
SELECT offer_seq, pay,
  CASE WHEN y AND d AND len(parts) = 2 THEN parts[1] WHEN d AND NOT y THEN '' ELSE pay END AS salary,
  CASE WHEN y AND d AND len(parts) = 2 THEN parts[2] WHEN d AND NOT y THEN pay ELSE '' END AS daily_rate
FROM p
