WITH product_hs AS (
    SELECT
        CASE WHEN material_code NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN material_code END AS material_code, CASE WHEN product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product END AS product, CASE WHEN product_group NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product_group END AS product_group, CASE WHEN commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN commodity_code_hs END AS commodity_code_hs, CASE WHEN hs_valid_from NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN hs_valid_from END AS hs_valid_from, CASE WHEN hs_valid_to NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN hs_valid_to END AS hs_valid_to, CASE WHEN reclassification_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN reclassification_date END AS reclassification_date, CASE WHEN created_by NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN created_by END AS created_by, CASE WHEN changed_by NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN changed_by END AS changed_by, CASE WHEN last_changed_date NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN last_changed_date END AS last_changed_date,
        coalesce(commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS has_hs_code,
        coalesce(CASE WHEN regexp_full_match(trim(hs_valid_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(hs_valid_to), '%Y-%m-%d') AS DATE) END < DATE '2026-08-06', false) AS hs_expired
    FROM product_master
),
hs_by_name AS (
    SELECT product, arg_min(has_hs_code, material_code) AS has_hs_code
    FROM product_hs WHERE product IS NOT NULL GROUP BY product
),
base AS (
    SELECT
        CASE WHEN shipment_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN shipment_id END AS shipment_id, CASE WHEN contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN contract_ref END AS contract_ref,
        CASE WHEN counterparty_name NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN counterparty_name END AS counterparty_name, CASE WHEN product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product END AS product,
        CASE WHEN discharge_port NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN discharge_port END AS discharge_port, CASE WHEN lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN lc_number END AS lc_number,
        CASE WHEN payment_terms_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN payment_terms_id END AS payment_terms_id
    FROM trading
),
factors AS (
    SELECT
        b.shipment_id, b.contract_ref, b.counterparty_name, b.product, b.discharge_port,
        b.lc_number, b.payment_terms_id,
        CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.k2_flag, '') END AS k2_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.k2_chit_flag, '') END AS k2_chit_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.customs_release_flag, '') END AS customs_release_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.customs_official_receipt_flag, '') END AS customs_official_receipt_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.certificate_of_origin_flag, '') END AS certificate_of_origin_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.bill_of_lading_flag, '') END AS bill_of_lading_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.shipment_tender_flag, '') END AS shipment_tender_flag, CASE WHEN g.shipment_id IS NULL THEN NULL ELSE coalesce(g.loi_flag, '') END AS loi_flag,
        h.has_hs_code,
        r.limit_utilisation_pct
    FROM base b
    LEFT JOIN logistics g ON b.shipment_id = g.shipment_id
    LEFT JOIN hs_by_name h ON b.product = h.product
    LEFT JOIN risk_positions r ON b.contract_ref = r.contract_ref
),
scored AS (
    SELECT *,
        CAST(
            (CASE WHEN k2_flag = 'N' THEN 1 ELSE 0 END)
          + (CASE WHEN k2_chit_flag = 'N' THEN 1 ELSE 0 END)
          + (CASE WHEN certificate_of_origin_flag = 'N' THEN 1 ELSE 0 END)
          + (CASE WHEN bill_of_lading_flag = 'N' THEN 1 ELSE 0 END)
          + (CASE WHEN has_hs_code = false THEN 1 ELSE 0 END)
          + (CASE WHEN contains(payment_terms_id, 'LC')
                   AND (lc_number IS NULL OR regexp_full_match(lc_number, '\s*')) THEN 1 ELSE 0 END)
          + (CASE WHEN limit_utilisation_pct >= 80 THEN 1 ELSE 0 END)
        AS INTEGER) AS risk_score
    FROM factors
),
rated AS (
    SELECT *,
        CASE WHEN risk_score <= 1 THEN 'Green' WHEN risk_score <= 3 THEN 'Amber' ELSE 'Red' END AS rag
    FROM scored
)
SELECT counterparty_name, count(*) AS count
FROM rated WHERE rag = 'Red' AND counterparty_name IS NOT NULL
GROUP BY counterparty_name ORDER BY count DESC, counterparty_name
LIMIT 8
