-- Fulfilled shipments without an SG10 event within seven days.
WITH d AS (SELECT shipment_id, min(extracted_at) AS delivered_at FROM trading WHERE status = 'Fulfilled' GROUP BY ALL),
due AS (SELECT *, delivered_at + INTERVAL 7 DAY AS due_at FROM d)
SELECT shipment_id, delivered_at, due_at,
       (SELECT arg_max(stage_gate, (entered_at, stage_gate)) FROM stage_gate_events e WHERE e.shipment_id = due.shipment_id) AS last_gate
FROM due
WHERE due_at < TIMESTAMPTZ '2026-08-06 00:00:00+00:00'
  AND NOT EXISTS (SELECT 1 FROM stage_gate_events e WHERE e.shipment_id = due.shipment_id AND e.stage_gate = 'SG10' AND e.entered_at <= due.due_at)
