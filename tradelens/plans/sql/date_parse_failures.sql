SELECT 'trading' AS table_name, 'contract_date' AS column_name, count(*) FILTER (WHERE coalesce(contract_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(contract_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(contract_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(contract_date), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM trading
UNION ALL
SELECT 'trading' AS table_name, 'bl_date' AS column_name, count(*) FILTER (WHERE coalesce(bl_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(bl_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM trading
UNION ALL
SELECT 'trading' AS table_name, 'lc_issue_date' AS column_name, count(*) FILTER (WHERE coalesce(lc_issue_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(lc_issue_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(lc_issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lc_issue_date), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM trading
UNION ALL
SELECT 'product_master' AS table_name, 'hs_valid_from' AS column_name, count(*) FILTER (WHERE coalesce(hs_valid_from NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(hs_valid_from NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(hs_valid_from), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_from), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'hs_valid_to' AS column_name, count(*) FILTER (WHERE coalesce(hs_valid_to NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(hs_valid_to NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(hs_valid_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_to), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'reclassification_date' AS column_name, count(*) FILTER (WHERE coalesce(reclassification_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)) AS present_rows, count(*) FILTER (WHERE coalesce(reclassification_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AND CASE WHEN regexp_full_match(trim(reclassification_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(reclassification_date), '%Y-%m-%d') AS DATE) END IS NULL) AS unparsable_rows FROM product_master
