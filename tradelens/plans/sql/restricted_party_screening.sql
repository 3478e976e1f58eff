-- Counterparties that resemble a restricted party, from all pairs of names.
WITH spelled AS (
    SELECT counterparty_id, NULL AS entry_id, country, name FROM counterparty_records WHERE counterparty_id IS NOT NULL
    UNION ALL SELECT NULL, entry_id, country, unnest(names) FROM restricted_parties
),
keyed AS (
    SELECT DISTINCT counterparty_id, entry_id, country,
           array_to_string(list_sort([w for w in string_split_regex(lower(name), '[^\p{L}\p{Nd}]+') if w <> '']), ' ') AS name
    FROM spelled WHERE name IS NOT NULL
),
runs AS (SELECT *, list_distinct([substr(name, i, 3) for i in range(1, length(name) - 1)]) AS runs FROM keyed),
compared AS (
    SELECT r.counterparty_id, p.entry_id, len(list_intersect(r.runs, p.runs)) AS common, len(r.runs) + len(p.runs) AS both_sizes
    FROM runs r JOIN runs p ON r.counterparty_id IS NOT NULL AND p.entry_id IS NOT NULL AND coalesce(r.country = p.country, true)
),
matches AS (
    SELECT counterparty_id, entry_id, max(common / (both_sizes - common)) AS similarity
    FROM compared WHERE common > 0 AND common / (both_sizes - common) >= 0.7 GROUP BY ALL
),
shipped AS (
    SELECT counterparty_id, shipment_id, CASE WHEN regexp_full_match(trim(bl_date), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(bl_date) AS DATE) END AS bl_date
    FROM trading
),
listed AS (
    SELECT entry_id, CASE WHEN regexp_full_match(trim(listed_on), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(listed_on) AS DATE) END AS listed_on,
           CASE WHEN regexp_full_match(trim(delisted_on), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(delisted_on) AS DATE) END AS delisted_on
    FROM restricted_parties
)
SELECT m.counterparty_id, m.entry_id, any_value(similarity) AS similarity, count(DISTINCT shipment_id) AS shipments_while_listed
FROM matches m JOIN listed l USING (entry_id)
LEFT JOIN shipped s ON s.counterparty_id = m.counterparty_id AND s.bl_date >= l.listed_on AND (l.delisted_on IS NULL OR s.bl_date < l.delisted_on)
GROUP BY m.counterparty_id, m.entry_id
