WITH shipment AS (
    SELECT
        CASE WHEN shipment_id NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN shipment_id END AS shipment_id,
        CASE WHEN contract_ref NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN contract_ref END AS contract_ref,
        CASE WHEN sales_order NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN sales_order END AS sales_order,
        CASE WHEN material_code NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN material_code END AS material_code,
        CASE WHEN product NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN product END AS product,
        quantity_mt,
        CASE WHEN load_port NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN load_port END AS load_port,
        CASE WHEN discharge_port NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN discharge_port END AS discharge_port,
        CASE WHEN discharge_port_country NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN discharge_port_country END AS discharge_port_country,
        CASE WHEN mode_of_transport NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN mode_of_transport END AS mode_of_transport,
        CASE WHEN vessel NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN vessel END AS vessel,
        CASE WHEN shipment_month NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN shipment_month END AS shipment_month,
        CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS bl_date,
        bl_quantity_mt,
        CASE WHEN lc_number NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN lc_number END AS lc_number,
        CASE WHEN regexp_full_match(trim(lc_issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(lc_issue_date), '%Y-%m-%d') AS DATE) END AS lc_issue_date,
        (round_even((bl_quantity_mt - quantity_mt) * 100, 0) / 100 + 0.0) AS qty_variance_mt
    FROM trading
),
shipment_flags AS (
    SELECT *,
        bl_date IS NOT NULL AS bl_available,
        lc_number IS NOT NULL AS lc_available,
        (round_even((qty_variance_mt / nullif(quantity_mt, 0) * 100) * 100, 0) / 100 + 0.0) AS qty_variance_pct,
        CAST(date_diff('day', bl_date, lc_issue_date) AS INTEGER) AS lc_bl_lag_days
    FROM shipment
),
silver_shipment AS (
    SELECT *,
        coalesce(bl_available AND lc_available AND lc_bl_lag_days >= 0, false) AS lc_backdated_vs_bl
    FROM shipment_flags
)
SELECT count(*) FILTER (WHERE lc_available AND bl_available) AS lc_bl_applicable_count,
       count(*) FILTER (WHERE lc_backdated_vs_bl) AS lc_backdated_count,
       coalesce((round_even(((count(*) FILTER (WHERE lc_backdated_vs_bl))::DOUBLE / nullif(count(*) FILTER (WHERE lc_available AND bl_available), 0) * 100) * 10, 0) / 10 + 0.0), 0.0) AS lc_backdated_pct
FROM silver_shipment
