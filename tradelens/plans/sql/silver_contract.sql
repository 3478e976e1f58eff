SELECT
    CASE WHEN contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN contract_ref END AS contract_ref, CASE WHEN contract_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN contract_date END AS contract_date,
    CASE WHEN profit_center NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN profit_center END AS profit_center, CASE WHEN counterparty_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN counterparty_id END AS counterparty_id,
    CASE WHEN counterparty_name NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN counterparty_name END AS counterparty_name, CASE WHEN broker NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN broker END AS broker,
    CASE WHEN incoterms NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN incoterms END AS incoterm, CASE WHEN payment_terms_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN payment_terms_id END AS payment_term, CASE WHEN status NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN status END AS status
FROM trading
