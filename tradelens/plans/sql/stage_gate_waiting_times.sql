WITH events AS (SELECT DISTINCT shipment_id, stage_gate, entered_at FROM stage_gate_events),
times AS (SELECT DISTINCT shipment_id, entered_at FROM events),
ends AS (SELECT *, lead(entered_at) OVER (PARTITION BY shipment_id ORDER BY entered_at) AS ended_at FROM times),
waits AS (SELECT stage_gate, epoch_us(ended_at) - epoch_us(entered_at) AS wait FROM events JOIN ends USING (shipment_id, entered_at))
SELECT stage_gate, count(*) AS entries, count(wait) AS finished_entries, count(*) - count(wait) AS open_entries,
       CAST(sum(wait) AS DOUBLE) / nullif(count(wait), 0) / 3.6e9 AS mean_wait_hours,
       median(wait / 3.6e9) AS median_wait_hours, max(wait) / 3.6e9 AS longest_wait_hours
FROM waits GROUP BY stage_gate
