WITH register AS (
    SELECT lc_number, CASE WHEN regexp_full_match(trim(expiry_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(expiry_date), '%Y-%m-%d') AS DATE) END AS expiry
    FROM letters_of_credit QUALIFY row_number() OVER (PARTITION BY lc_number ORDER BY amendment_no DESC) = 1
),
rows AS (
    SELECT t.*, CASE WHEN regexp_full_match(trim(t.bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(t.bl_date), '%Y-%m-%d') AS DATE) END AS shipped, r.expiry, r.lc_number IS NOT NULL AS registered,
           t.lc_number IS NULL OR t.lc_number IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') OR regexp_full_match(t.lc_number, '\s*') AS missing
    FROM trading t LEFT JOIN register r ON t.lc_number = r.lc_number WHERE t.payment_terms_id LIKE '%LC%'
),
judged AS (
    SELECT *, CASE WHEN missing THEN 'Missing' WHEN NOT registered THEN 'Unregistered' WHEN expiry IS NULL THEN 'No expiry'
                   WHEN expiry < coalesce(shipped, DATE '2026-08-06') THEN 'Expired' ELSE 'Valid' END AS lc_status
    FROM rows
)
SELECT shipment_id, contract_ref, counterparty_name, lc_number, shipped AS bl_date, CASE WHEN NOT missing THEN expiry END AS expiry_date,
       lc_status, CASE WHEN lc_status IN ('Missing', 'Expired') THEN 1 ELSE 0 END AS risk_point
FROM judged
