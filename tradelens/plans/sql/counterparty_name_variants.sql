SELECT counterparty_id,
       count(DISTINCT (coalesce(counterparty_name, chr(0)) || chr(1) || coalesce(broker, chr(0)))) AS variant_count,
       count(*) AS row_count
FROM trading
WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id
HAVING count(DISTINCT (coalesce(counterparty_name, chr(0)) || chr(1) || coalesce(broker, chr(0)))) > 1
ORDER BY counterparty_id
