WITH landed AS (
    SELECT
        c.shipment_id, t.product, t.quantity_mt, t.invoice_amount_usd,
        c.discharge_country, c.fta_scheme, c.standard_duty_rate_pct, c.preferential_duty_rate_pct,
        c.freight_cost_usd_per_mt, c.port_cost_usd_per_mt, c.documentation_cost_usd,
        (round_even((c.freight_cost_usd_per_mt * t.quantity_mt) * 100, 0) / 100 + 0.0) AS freight_total_usd,
        (round_even((c.port_cost_usd_per_mt * t.quantity_mt) * 100, 0) / 100 + 0.0) AS port_total_usd,
        (round_even((t.invoice_amount_usd * c.standard_duty_rate_pct / 100) * 100, 0) / 100 + 0.0) AS est_export_duty_usd
    FROM shipment_costs c
    JOIN trading t ON c.shipment_id = t.shipment_id
),
landed_cost AS (
    SELECT *,
        (round_even((invoice_amount_usd + freight_total_usd + port_total_usd + est_export_duty_usd + documentation_cost_usd) * 100, 0) / 100 + 0.0) AS landed_cost_usd,
        (round_even(((freight_total_usd + est_export_duty_usd) / nullif(invoice_amount_usd, 0) * 100) * 100, 0) / 100 + 0.0) AS freight_duty_pct_of_invoice
    FROM landed
),
eligibility AS (
    SELECT
        l.shipment_id, l.discharge_country, l.fta_scheme, g.certificate_of_origin_flag,
        coalesce(l.fta_scheme NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false) AS fta_eligible,
        coalesce(g.certificate_of_origin_flag = 'N', false) AS coo_missing,
        CASE WHEN coalesce(l.fta_scheme NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None'), false)
             THEN (round_even(((l.standard_duty_rate_pct - l.preferential_duty_rate_pct) / 100 * l.invoice_amount_usd) * 100, 0) / 100 + 0.0)
             ELSE 0.0 END AS potential_saving_usd
    FROM landed_cost l
    LEFT JOIN logistics g ON l.shipment_id = g.shipment_id
),
base AS (
    SELECT
        t.shipment_id, t.contract_ref, t.counterparty_name, t.product, t.material_code,
        t.country_of_origin, t.discharge_port_country AS destination_country, t.invoice_amount_usd,
        coalesce(CASE WHEN p.commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN p.commodity_code_hs END, '') AS hs_code
    FROM trading t
    LEFT JOIN product_master p ON t.material_code = p.material_code
),
lookup AS (
    SELECT
        b.shipment_id, b.contract_ref, b.counterparty_name, b.product, b.material_code,
        b.country_of_origin, b.destination_country, b.invoice_amount_usd, b.hs_code,
        g.certificate_of_origin_flag,
        m.standard_duty_rate_pct,
        f.fta_scheme,
        f.preferential_duty_rate_pct,
        b.hs_code <> '' AS hs_code_known,
        coalesce(g.certificate_of_origin_flag = 'Y', false) AS coo_present,
        f.preferential_duty_rate_pct IS NOT NULL AS fta_rate_found
    FROM base b
    LEFT JOIN logistics g ON b.shipment_id = g.shipment_id
    LEFT JOIN mfn_rates m ON b.destination_country = m.destination_country AND b.hs_code = m.hs_code
    LEFT JOIN fta_rates f ON b.country_of_origin = f.country_of_origin
        AND b.destination_country = f.destination_country AND b.hs_code = f.hs_code
),
priced AS (
    SELECT *,
        CASE WHEN NOT hs_code_known THEN 'Unknown (No HS Code)'
             WHEN fta_rate_found THEN 'Yes' ELSE 'No' END AS is_fta_available
    FROM lookup
),
optimised AS (
    SELECT *,
        (round_even((CASE WHEN is_fta_available = 'Yes' AND coo_present
                   THEN invoice_amount_usd * preferential_duty_rate_pct / 100
                   WHEN hs_code_known THEN invoice_amount_usd * standard_duty_rate_pct / 100 END) * 100, 0) / 100 + 0.0) AS duty_paid_usd,
        CASE WHEN is_fta_available = 'Yes' AND NOT coo_present
             THEN (round_even(((standard_duty_rate_pct - preferential_duty_rate_pct) / 100 * invoice_amount_usd) * 100, 0) / 100 + 0.0)
             ELSE 0.0 END AS saving_opportunity_usd
    FROM priced
),
e AS (
    SELECT (round_even((coalesce(sum(potential_saving_usd) FILTER (WHERE fta_eligible), 0)) * 100, 0) / 100 + 0.0) AS total_potential_saving_usd,
           count(*) FILTER (WHERE fta_eligible) AS fta_eligible_shipments
    FROM eligibility
),
o AS (
    SELECT (round_even((coalesce(sum(saving_opportunity_usd), 0)) * 100, 0) / 100 + 0.0) AS total_saving_opportunity_usd,
           count(*) FILTER (WHERE is_fta_available = 'Yes') AS shipments_fta_available
    FROM optimised
)
SELECT total_potential_saving_usd, total_saving_opportunity_usd, fta_eligible_shipments, shipments_fta_available
FROM e, o
