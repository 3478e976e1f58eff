WITH base AS (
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
)
SELECT country_of_origin, destination_country, count(*) AS shipments,
       (round_even((coalesce(sum(saving_opportunity_usd), 0)) * 100, 0) / 100 + 0.0) AS unclaimed_saving_usd
FROM optimised
WHERE is_fta_available = 'Yes' AND NOT coo_present
  AND country_of_origin IS NOT NULL AND destination_country IS NOT NULL
GROUP BY country_of_origin, destination_country
ORDER BY unclaimed_saving_usd DESC, country_of_origin, destination_country
