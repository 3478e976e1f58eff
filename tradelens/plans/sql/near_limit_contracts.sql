SELECT count(*) FILTER (WHERE limit_utilisation_pct >= 80) AS near_limit_contracts FROM risk_positions
