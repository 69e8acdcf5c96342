-- Contract and skill lists with elements stripped and blanks dropped.
SELECT offer_seq, coalesce(list_filter(list_transform(contract_types, lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t IS NOT NULL AND t <> ''), []) AS contract_types, coalesce(list_filter(list_transform(skills, lambda t: regexp_replace(t, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda t: t IS NOT NULL AND t <> ''), []) AS skills FROM (SELECT DISTINCT ON (offer_seq) * FROM raw_offers)
