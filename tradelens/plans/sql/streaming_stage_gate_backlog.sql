SELECT stage_gate, count(*) AS shipments, max(entered_at) AS latest_entry
FROM (
  SELECT stage_gate, entered_at
  FROM stage_gate_events
  WHERE shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY entered_at DESC NULLS LAST, stage_gate DESC NULLS LAST) = 1
)
GROUP BY stage_gate
