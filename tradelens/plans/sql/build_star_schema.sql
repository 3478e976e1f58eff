-- The shipment fact of the star schema: the current row of each shipment with
-- the greatest of its cost rows, columns compared in table order.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id
            ORDER BY extracted_at DESC NULLS LAST, contract_ref DESC NULLS LAST, sales_order DESC NULLS LAST,
                contract_date DESC NULLS LAST, profit_center DESC NULLS LAST, counterparty_id DESC NULLS LAST,
                counterparty_name DESC NULLS LAST, broker DESC NULLS LAST, material_code DESC NULLS LAST,
                product DESC NULLS LAST, quantity_mt DESC NULLS LAST, price_usd_per_mt DESC NULLS LAST,
                invoice_amount_usd DESC NULLS LAST, payment_terms_id DESC NULLS LAST, incoterms DESC NULLS LAST,
                load_port DESC NULLS LAST, country_of_origin DESC NULLS LAST, discharge_port DESC NULLS LAST,
                discharge_port_country DESC NULLS LAST, mode_of_transport DESC NULLS LAST, vessel DESC NULLS LAST,
                shipment_month DESC NULLS LAST, bl_date DESC NULLS LAST
        ) AS rn
        FROM trading WHERE shipment_id IS NOT NULL
    ) WHERE rn = 1
),
cost_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id
            ORDER BY contract_ref DESC NULLS LAST, freight_cost_usd_per_mt DESC NULLS LAST,
                port_cost_usd_per_mt DESC NULLS LAST, documentation_cost_usd DESC NULLS LAST,
                forwarding_agent DESC NULLS LAST, discharge_country DESC NULLS LAST, fta_scheme DESC NULLS LAST,
                standard_duty_rate_pct DESC NULLS LAST
        ) AS rn
        FROM shipment_costs
    ) WHERE rn = 1
)
SELECT t.shipment_id, t.contract_ref, t.sales_order, material_code, counterparty_id,
       CASE WHEN regexp_full_match(trim(contract_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(contract_date), '%Y-%m-%d') AS DATE) END AS contract_date,
       CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS bl_date,
       quantity_mt, invoice_amount_usd,
       round_even(freight_cost_usd_per_mt * quantity_mt * 100.0::DOUBLE, 0) / 100 AS freight_cost_usd,
       round_even(invoice_amount_usd * standard_duty_rate_pct / 100 * 100.0::DOUBLE, 0) / 100 AS duty_cost_usd,
       incoterms AS incoterm, payment_terms_id AS payment_term
FROM current_rows t LEFT JOIN cost_rows c USING (shipment_id)
