WITH v AS (
    SELECT shipment_id, quantity_mt, bl_quantity_mt, (round_even((bl_quantity_mt - quantity_mt) * 100, 0) / 100 + 0.0) AS qty_variance_mt
    FROM trading
)
SELECT shipment_id, quantity_mt, bl_quantity_mt, qty_variance_mt,
       (round_even((qty_variance_mt / nullif(quantity_mt, 0) * 100) * 100, 0) / 100 + 0.0) AS qty_variance_pct
FROM v
