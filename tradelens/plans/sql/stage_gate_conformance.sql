-- Events at which a shipment did not enter the next stage gate.
WITH numbered AS (
    SELECT DISTINCT shipment_id, stage_gate, entered_at, CAST(substr(stage_gate, 3) AS INTEGER) AS n
    FROM stage_gate_events WHERE regexp_full_match(stage_gate, 'SG([1-9]|10)')
),
steps AS (
    SELECT *, lag(stage_gate) OVER w AS from_gate, n - coalesce(lag(n) OVER w, 0) AS ahead
    FROM numbered WINDOW w AS (PARTITION BY shipment_id ORDER BY entered_at, n)
)
SELECT shipment_id, entered_at, from_gate, stage_gate AS to_gate,
       CASE WHEN ahead > 1 THEN 'Skipped' WHEN ahead = 0 THEN 'Repeated' ELSE 'Backward' END AS deviation,
       CASE WHEN ahead > 1 THEN ahead - 1 ELSE 0 END AS skipped_gates
FROM steps WHERE ahead <> 1
