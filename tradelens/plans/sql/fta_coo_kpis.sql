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
)
SELECT (round_even(((1 - (count(*) FILTER (WHERE coo_missing))::DOUBLE / nullif(count(*), 0)) * 100) * 10, 0) / 10 + 0.0) AS coo_completion_pct,
       count(*) FILTER (WHERE coo_missing) AS shipments_missing_coo,
       count(*) FILTER (WHERE fta_eligible) AS fta_eligible_shipments,
       count(*) FILTER (WHERE fta_eligible AND coo_missing) AS fta_eligible_missing_coo,
       (round_even((coalesce(sum(potential_saving_usd) FILTER (WHERE fta_eligible), 0)) * 100, 0) / 100 + 0.0) AS total_potential_saving_usd
FROM eligibility
