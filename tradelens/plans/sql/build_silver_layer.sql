SELECT 'silver_contract' AS table_name, count(*) AS row_count FROM trading
UNION ALL SELECT 'silver_shipment', count(*) FROM trading
UNION ALL SELECT 'silver_invoice', count(*) FROM trading
UNION ALL SELECT 'silver_lct_document', count(*) FROM logistics
UNION ALL SELECT 'silver_product_hs', count(*) FROM product_master
UNION ALL SELECT 'silver_counterparty', count(*) FROM (SELECT DISTINCT counterparty_id, counterparty_name, broker FROM trading)
UNION ALL SELECT 'silver_rave_position', count(*) FROM risk_positions
UNION ALL SELECT 'silver_cost', count(*) FROM shipment_costs
UNION ALL SELECT 'silver_mfn_duty_master', count(*) FROM mfn_rates
UNION ALL SELECT 'silver_fta_preferential_master', count(*) FROM fta_rates
