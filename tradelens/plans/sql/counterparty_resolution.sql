-- Groups of counterparty records, from all pairs within a country and by number.
WITH RECURSIVE keyed AS (
    SELECT record_id, counterparty_id,
           nullif(regexp_replace(lower(registration_no), '[^\p{L}\p{Nd}]', '', 'g'), '') AS number,
           nullif(regexp_replace(lower(country), '[^\p{L}\p{Nd}]', '', 'g'), '') AS country,
           nullif(regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name
    FROM counterparty_records
),
links AS (
    SELECT a.record_id AS a, b.record_id AS b FROM keyed a JOIN keyed b ON a.number = b.number
    UNION SELECT a.record_id, b.record_id FROM keyed a JOIN keyed b
        ON a.country = b.country AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
),
reached AS (
    SELECT record_id, record_id AS other FROM keyed
    UNION SELECT r.record_id, l.b FROM reached r JOIN links l ON r.other = l.a
),
grouped AS (SELECT record_id, min(other) AS group_id FROM reached GROUP BY record_id)
SELECT record_id, group_id, count(*) OVER g AS group_records, count(DISTINCT counterparty_id) OVER g AS group_counterparties
FROM grouped JOIN keyed USING (record_id) WINDOW g AS (PARTITION BY group_id)
