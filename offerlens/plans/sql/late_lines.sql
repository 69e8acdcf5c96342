-- Lines written earlier than some line before them in export order.
WITH l AS (SELECT offer_seq, crawled_at FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
h AS (SELECT offer_seq, crawled_at, max(crawled_at) OVER (ORDER BY offer_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM l)
SELECT offer_seq, crawled_at, date_diff('microsecond', crawled_at, high) / 1e6 AS lateness_seconds
FROM h WHERE high > crawled_at
