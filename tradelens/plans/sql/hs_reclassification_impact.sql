WITH p AS (
    SELECT m.material_code, m.product, CASE WHEN regexp_full_match(trim(m.reclassification_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(m.reclassification_date), '%Y-%m-%d') AS DATE) END AS reclassification_date,
           CASE WHEN h.previous_hs_code NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN h.previous_hs_code END AS old_hs_code, CASE WHEN m.commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN m.commodity_code_hs END AS new_hs_code
    FROM product_master m LEFT JOIN hs_reclassifications h
      ON m.material_code = h.material_code AND m.reclassification_date = h.reclassification_date
),
shipped AS (
    SELECT p.material_code, t.invoice_amount_usd * (n.standard_duty_rate_pct - o.standard_duty_rate_pct) / 100 AS difference,
           EXISTS (SELECT 1 FROM fta_rates f WHERE f.country_of_origin = t.country_of_origin AND f.destination_country = t.discharge_port_country AND f.hs_code = p.old_hs_code) AS had,
           EXISTS (SELECT 1 FROM fta_rates f WHERE f.country_of_origin = t.country_of_origin AND f.destination_country = t.discharge_port_country AND f.hs_code = p.new_hs_code) AS has
    FROM p JOIN trading t ON t.material_code = p.material_code
     AND CASE WHEN regexp_full_match(trim(t.bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(t.bl_date), '%Y-%m-%d') AS DATE) END >= p.reclassification_date
    LEFT JOIN mfn_rates o ON o.destination_country = t.discharge_port_country AND o.hs_code = p.old_hs_code
    LEFT JOIN mfn_rates n ON n.destination_country = t.discharge_port_country AND n.hs_code = p.new_hs_code
),
impact AS (
    SELECT material_code, count(*) AS shipment_rows, count(difference) AS priced_rows,
           CAST(round_even(sum(CAST(difference AS DECIMAL(28,10))), 2) AS DOUBLE) AS duty_difference_usd,
           count(*) FILTER (had AND NOT has) AS preferences_lost, count(*) FILTER (has AND NOT had) AS preferences_gained
    FROM shipped GROUP BY material_code
)
SELECT p.*, coalesce(shipment_rows, 0) AS shipment_rows, coalesce(priced_rows, 0) AS priced_rows,
       coalesce(duty_difference_usd, 0) AS duty_difference_usd, coalesce(preferences_lost, 0) AS preferences_lost,
       coalesce(preferences_gained, 0) AS preferences_gained
FROM p LEFT JOIN impact USING (material_code) WHERE p.reclassification_date IS NOT NULL
