SELECT 'trading_without_logistics' AS relationship, count(*) AS unmatched_rows
FROM trading t WHERE NOT EXISTS (SELECT 1 FROM logistics l WHERE l.shipment_id = t.shipment_id)
UNION ALL
SELECT 'logistics_without_trading', count(*)
FROM logistics l WHERE NOT EXISTS (SELECT 1 FROM trading t WHERE t.shipment_id = l.shipment_id)
UNION ALL
SELECT 'trading_without_cost', count(*)
FROM trading t WHERE NOT EXISTS (SELECT 1 FROM shipment_costs c WHERE c.shipment_id = t.shipment_id)
UNION ALL
SELECT 'trading_without_product', count(*)
FROM trading t WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.material_code = t.material_code)
UNION ALL
SELECT 'positions_without_trading', count(*)
FROM risk_positions r WHERE NOT EXISTS (SELECT 1 FROM trading t WHERE t.contract_ref = r.contract_ref)
