-- Detail records per report: logistics rows, trading rows, master rows,
-- trading rows after the certificate lookup, and trading rows after the
-- document and position lookups; the overview and duty reports hold none.
SELECT 'trade_overview' AS report, CAST(0 AS BIGINT) AS detail_rows
UNION ALL SELECT 'customs_document_compliance', count(*) FROM logistics
UNION ALL SELECT 'shipment_bl_monitoring', count(*) FROM trading
UNION ALL SELECT 'hs_code_governance', count(*) FROM product_master
UNION ALL SELECT 'duty_exposure', CAST(0 AS BIGINT)
UNION ALL SELECT 'fta_opportunity', count(*)
    FROM trading t LEFT JOIN logistics g ON t.shipment_id = g.shipment_id
UNION ALL SELECT 'trade_risk_score', count(*)
    FROM trading t
    LEFT JOIN logistics g ON CASE WHEN t.shipment_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN t.shipment_id END = g.shipment_id
    LEFT JOIN risk_positions r ON CASE WHEN t.contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN t.contract_ref END = r.contract_ref
