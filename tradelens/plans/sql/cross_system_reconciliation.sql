WITH t AS (SELECT * FROM trading QUALIFY rank() OVER (PARTITION BY shipment_id ORDER BY extracted_at DESC NULLS LAST) = 1),
l AS (SELECT * FROM logistics QUALIFY rank() OVER (PARTITION BY shipment_id ORDER BY extracted_at DESC NULLS LAST) = 1)
SELECT t.shipment_id, 'contract_ref' AS attribute, 'logistics' AS other_system, t.contract_ref AS trading_value, o.contract_ref AS other_value
FROM t JOIN l o ON t.shipment_id = o.shipment_id WHERE t.contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.contract_ref <> o.contract_ref
UNION
SELECT t.shipment_id, 'sales_order' AS attribute, 'logistics' AS other_system, t.sales_order AS trading_value, o.sales_order AS other_value
FROM t JOIN l o ON t.shipment_id = o.shipment_id WHERE t.sales_order NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.sales_order NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.sales_order <> o.sales_order
UNION
SELECT t.shipment_id, 'mode_of_transport' AS attribute, 'logistics' AS other_system, t.mode_of_transport AS trading_value, o.delivery_mode AS other_value
FROM t JOIN l o ON t.shipment_id = o.shipment_id WHERE t.mode_of_transport NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.delivery_mode NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.mode_of_transport <> o.delivery_mode
UNION
SELECT t.shipment_id, 'status' AS attribute, 'logistics' AS other_system, t.status AS trading_value, o.sap_status AS other_value
FROM t JOIN l o ON t.shipment_id = o.shipment_id WHERE t.status NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.sap_status NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND CASE WHEN t.status = 'Fulfilled' THEN 'Delivered' ELSE t.status END <> o.sap_status
UNION
SELECT t.shipment_id, 'contract_ref' AS attribute, 'shipment_costs' AS other_system, t.contract_ref AS trading_value, o.contract_ref AS other_value
FROM t JOIN shipment_costs o ON t.shipment_id = o.shipment_id WHERE t.contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.contract_ref <> o.contract_ref
UNION
SELECT t.shipment_id, 'discharge_port_country' AS attribute, 'shipment_costs' AS other_system, t.discharge_port_country AS trading_value, o.discharge_country AS other_value
FROM t JOIN shipment_costs o ON t.shipment_id = o.shipment_id WHERE t.discharge_port_country NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.discharge_country NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.discharge_port_country <> o.discharge_country
UNION
SELECT t.shipment_id, 'product' AS attribute, 'risk_positions' AS other_system, t.product AS trading_value, o.product AS other_value
FROM t JOIN risk_positions o ON t.contract_ref = o.contract_ref WHERE t.product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.product <> o.product
UNION
SELECT t.shipment_id, 'counterparty_id' AS attribute, 'risk_positions' AS other_system, t.counterparty_id AS trading_value, o.counterparty_id AS other_value
FROM t JOIN risk_positions o ON t.contract_ref = o.contract_ref WHERE t.counterparty_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND o.counterparty_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') AND t.counterparty_id <> o.counterparty_id
