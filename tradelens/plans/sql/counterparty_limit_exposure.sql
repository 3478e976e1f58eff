WITH t AS (
    SELECT counterparty_id, (round_even((coalesce(sum(invoice_amount_usd), 0)) * 100, 0) / 100 + 0.0) AS contract_value_usd,
           count(*) AS shipment_rows
    FROM trading WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id
),
p AS (
    SELECT counterparty_id, count(*) AS positions,
           count(*) FILTER (WHERE limit_utilisation_pct >= 80) AS near_limit_positions,
           max(limit_utilisation_pct) AS max_utilisation_pct
    FROM risk_positions WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id
)
SELECT coalesce(t.counterparty_id, p.counterparty_id) AS counterparty_id,
       coalesce(t.contract_value_usd, 0.0) AS contract_value_usd,
       coalesce(t.shipment_rows, 0) AS shipment_rows,
       coalesce(p.positions, 0) AS positions,
       coalesce(p.near_limit_positions, 0) AS near_limit_positions,
       p.max_utilisation_pct
FROM t FULL OUTER JOIN p ON t.counterparty_id = p.counterparty_id
ORDER BY near_limit_positions DESC, contract_value_usd DESC, counterparty_id
