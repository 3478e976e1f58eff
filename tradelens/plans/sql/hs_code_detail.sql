WITH product_hs AS (
    SELECT
        CASE WHEN material_code NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN material_code END AS material_code, CASE WHEN product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product END AS product, CASE WHEN product_group NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product_group END AS product_group, CASE WHEN commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN commodity_code_hs END AS commodity_code_hs, CASE WHEN hs_valid_from NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN hs_valid_from END AS hs_valid_from, CASE WHEN hs_valid_to NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN hs_valid_to END AS hs_valid_to, CASE WHEN reclassification_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN reclassification_date END AS reclassification_date, CASE WHEN created_by NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN created_by END AS created_by, CASE WHEN changed_by NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN changed_by END AS changed_by, CASE WHEN last_changed_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN last_changed_date END AS last_changed_date,
        coalesce(commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS has_hs_code,
        coalesce(CASE WHEN regexp_full_match(trim(hs_valid_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_to), '%Y-%m-%d') AS DATE) END < DATE '2026-08-06', false) AS hs_expired
    FROM product_master
)
SELECT coalesce(material_code, '') AS material_code, coalesce(product, '') AS product,
       coalesce(product_group, '') AS product_group, coalesce(commodity_code_hs, '') AS commodity_code_hs,
       coalesce(hs_valid_from, '') AS hs_valid_from,
       coalesce(strftime(CASE WHEN regexp_full_match(trim(hs_valid_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_to), '%Y-%m-%d') AS DATE) END, '%Y-%m-%d'), '') AS hs_valid_to,
       coalesce(reclassification_date, '') AS reclassification_date, coalesce(created_by, '') AS created_by,
       coalesce(changed_by, '') AS changed_by, coalesce(last_changed_date, '') AS last_changed_date,
       CASE WHEN has_hs_code THEN 'True' ELSE 'False' END AS has_hs_code,
       CASE WHEN hs_expired THEN 'True' ELSE 'False' END AS hs_expired
FROM product_hs
