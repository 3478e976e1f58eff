WITH observed AS (SELECT shipment_id, extracted_at, max(status) AS status FROM trading GROUP BY ALL),
marked AS (
    SELECT *, CASE WHEN status IS NOT DISTINCT FROM lag(status) OVER w AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
    FROM observed WINDOW w AS (PARTITION BY shipment_id ORDER BY extracted_at)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS period FROM marked),
periods AS (
    SELECT shipment_id, period, min(status) AS status, min(extracted_at) AS valid_from, count(*) AS observations
    FROM numbered GROUP BY shipment_id, period
)
SELECT shipment_id, status, valid_from, lead(valid_from) OVER (PARTITION BY shipment_id ORDER BY period) AS valid_to, observations
FROM periods
