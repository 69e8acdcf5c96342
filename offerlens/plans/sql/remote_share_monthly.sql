-- Share of each remote-work mode among a month's lines.
WITH l AS (SELECT CAST(date_trunc('month', crawled_at) AS DATE) AS month, nullif(lower(regexp_replace(remote_work, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '') AS mode FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
c AS (SELECT month, mode, count(*) AS lines FROM l WHERE mode IS NOT NULL GROUP BY ALL)
SELECT month, mode, lines, lines / sum(lines) OVER (PARTITION BY month) AS share FROM c
