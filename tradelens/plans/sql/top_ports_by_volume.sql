SELECT discharge_port, (round_even((coalesce(sum(quantity_mt), 0)) * 10, 0) / 10 + 0.0) AS quantity_mt
FROM trading WHERE discharge_port IS NOT NULL
GROUP BY discharge_port
ORDER BY quantity_mt DESC, discharge_port
LIMIT 10
