SELECT 'trading' AS table_name, 'shipment_id' AS key_column,
       (SELECT count(*) FROM trading) AS row_count,
       (SELECT count(DISTINCT shipment_id) FROM trading) AS distinct_keys,
       (SELECT count(*) FROM (SELECT shipment_id FROM trading WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM trading) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trading)) AS exact_repeat_rows
UNION ALL
SELECT 'logistics' AS table_name, 'shipment_id' AS key_column,
       (SELECT count(*) FROM logistics) AS row_count,
       (SELECT count(DISTINCT shipment_id) FROM logistics) AS distinct_keys,
       (SELECT count(*) FROM (SELECT shipment_id FROM logistics WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM logistics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM logistics)) AS exact_repeat_rows
UNION ALL
SELECT 'shipment_costs' AS table_name, 'shipment_id' AS key_column,
       (SELECT count(*) FROM shipment_costs) AS row_count,
       (SELECT count(DISTINCT shipment_id) FROM shipment_costs) AS distinct_keys,
       (SELECT count(*) FROM (SELECT shipment_id FROM shipment_costs WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM shipment_costs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_costs)) AS exact_repeat_rows
UNION ALL
SELECT 'risk_positions' AS table_name, 'contract_ref' AS key_column,
       (SELECT count(*) FROM risk_positions) AS row_count,
       (SELECT count(DISTINCT contract_ref) FROM risk_positions) AS distinct_keys,
       (SELECT count(*) FROM (SELECT contract_ref FROM risk_positions WHERE contract_ref IS NOT NULL GROUP BY contract_ref HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM risk_positions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_positions)) AS exact_repeat_rows
UNION ALL
SELECT 'product_master' AS table_name, 'material_code' AS key_column,
       (SELECT count(*) FROM product_master) AS row_count,
       (SELECT count(DISTINCT material_code) FROM product_master) AS distinct_keys,
       (SELECT count(*) FROM (SELECT material_code FROM product_master WHERE material_code IS NOT NULL GROUP BY material_code HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM product_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS exact_repeat_rows
