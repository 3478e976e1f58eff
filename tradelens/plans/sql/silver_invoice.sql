SELECT shipment_id, contract_ref, invoice_amount_usd, price_usd_per_mt,
       CASE WHEN lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN lc_number END AS lc_number, coalesce(lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS lc_available
FROM trading
