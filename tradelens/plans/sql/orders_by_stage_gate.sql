SELECT coalesce(stage_gate, '') AS stage_gate, count(*) AS count
FROM logistics GROUP BY 1 ORDER BY 1
