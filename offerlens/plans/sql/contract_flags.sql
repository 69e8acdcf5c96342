-- Long-form contract flags: every distinct line against every contract type seen.
WITH l AS (SELECT offer_seq, list_filter(list_transform(string_split(coalesce(array_to_string(contract_types, ','), ''), ','), lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '') AS t FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)),
v AS (SELECT DISTINCT unnest(t) AS contract_type FROM l)
SELECT offer_seq, contract_type, list_contains(t, contract_type) AS flag FROM l, v
