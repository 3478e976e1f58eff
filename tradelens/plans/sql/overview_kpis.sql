SELECT
    (round_even((coalesce(sum(invoice_amount_usd), 0)) * 100, 0) / 100 + 0.0) AS total_contract_value_usd,
    (round_even((coalesce(sum(quantity_mt), 0)) * 10, 0) / 10 + 0.0) AS total_quantity_mt,
    count(DISTINCT contract_ref) AS total_contracts,
    count(*) FILTER (WHERE status = 'Open') AS open_contracts,
    count(*) FILTER (WHERE coalesce(lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS lc_transaction_count
FROM trading
