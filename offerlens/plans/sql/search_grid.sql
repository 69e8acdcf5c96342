-- Every base URL x job x location x contract combination with a valid URL.
WITH b AS (SELECT value AS base FROM search_config WHERE kind = 'base_url'),
j AS (SELECT value AS job FROM search_config WHERE kind = 'job'),
l AS (SELECT value AS loc FROM search_config WHERE kind = 'location'),
c AS (SELECT value AS con FROM search_config WHERE kind = 'contract'),
g AS (SELECT base || job || '&locations=' || loc || '&contracts=' || con AS url, job, loc, con FROM b, j, l, c)
SELECT url, job AS job_category, loc AS location_filter, con AS contract_filter FROM g
WHERE regexp_matches(url, '(?i)^https?://[^/?#]')
