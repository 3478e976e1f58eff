WITH codes AS (
    SELECT material_code, CASE WHEN commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN commodity_code_hs END AS hs_code, CASE WHEN regexp_full_match(trim(hs_valid_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_to), '%Y-%m-%d') AS DATE) END AS hs_valid_to
    FROM product_master
),
shipped AS (
    SELECT shipment_id, material_code, product, CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS bl_date FROM trading
)
SELECT s.shipment_id, s.material_code, s.product, c.hs_code, c.hs_valid_to, s.bl_date,
       CAST(date_diff('day', c.hs_valid_to, s.bl_date) AS INTEGER) AS days_after_expiry
FROM shipped s JOIN codes c ON s.material_code = c.material_code
WHERE c.hs_code IS NOT NULL AND c.hs_valid_to IS NOT NULL AND s.bl_date IS NOT NULL
  AND c.hs_valid_to < s.bl_date
