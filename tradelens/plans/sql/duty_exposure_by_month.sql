WITH landed AS (
    SELECT
        c.shipment_id, t.product, t.quantity_mt, t.invoice_amount_usd,
        c.discharge_country, c.fta_scheme, c.standard_duty_rate_pct, c.preferential_duty_rate_pct,
        c.freight_cost_usd_per_mt, c.port_cost_usd_per_mt, c.documentation_cost_usd, t.shipment_month,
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
)
SELECT shipment_month, count(*) AS shipments,
       (round_even((coalesce(sum(landed_cost_usd), 0)) * 100, 0) / 100 + 0.0) AS total_landed_cost_usd,
       (round_even((avg(freight_duty_pct_of_invoice)) * 100, 0) / 100 + 0.0) AS avg_freight_duty_pct_of_invoice
FROM landed_cost WHERE shipment_month IS NOT NULL
GROUP BY shipment_month ORDER BY shipment_month
