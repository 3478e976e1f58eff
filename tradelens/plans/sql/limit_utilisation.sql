WITH u AS (
    SELECT contract_ref, open_position_usd, limit_usd, limit_utilisation_pct,
           open_position_usd / nullif(limit_usd, 0) * 100 AS raw_pct
    FROM risk_positions
    WHERE contract_ref IN (SELECT contract_ref FROM trading WHERE status = 'Open')
)
SELECT contract_ref, open_position_usd, limit_usd, limit_utilisation_pct,
       (round_even((CASE WHEN raw_pct > 140 THEN 140.0 ELSE raw_pct END) * 10, 0) / 10 + 0.0) AS utilisation_pct
FROM u
