-- Duty at the HS code and standard rate in force on the bill-of-lading date.
WITH t AS (
    SELECT *, CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END AS shipped_on FROM trading
),
known AS (
    SELECT material_code, reclassification_date AS changed, CAST(NULL AS VARCHAR) AS code FROM product_master
    UNION ALL SELECT material_code, reclassification_date, previous_hs_code FROM hs_reclassifications
),
code_changes AS (
    SELECT material_code, CAST(try_strptime(changed, '%Y-%m-%d') AS DATE) AS until,
           max(CASE WHEN code NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN code END) AS code
    FROM known WHERE regexp_full_match(changed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL HAVING until IS NOT NULL
),
coded AS (
    SELECT t.*, CASE WHEN p.commodity_code_hs NOT IN ('', 'N/A', 'NA', 'NULL', 'NaN', 'None') THEN p.commodity_code_hs END AS code_today,
           (SELECT min(until) FROM code_changes c WHERE c.material_code = t.material_code AND c.until > t.shipped_on) AS code_until
    FROM t LEFT JOIN product_master p USING (material_code)
),
coded_then AS (
    SELECT coded.*, CASE WHEN shipped_on IS NULL THEN NULL WHEN code_until IS NULL THEN code_today ELSE c.code END AS hs_code
    FROM coded LEFT JOIN code_changes c ON c.material_code = coded.material_code AND c.until = coded.code_until
),
rate_changes AS (
    SELECT destination_country, hs_code, CAST(try_strptime(changed_on, '%Y-%m-%d') AS DATE) AS until, previous_duty_rate_pct FROM mfn_rate_changes
),
rated AS (
    SELECT c.*, n.standard_duty_rate_pct AS rate_today_then, d.standard_duty_rate_pct AS rate_today,
           (SELECT min(until) FROM rate_changes r WHERE r.destination_country = c.discharge_port_country AND r.hs_code = c.hs_code AND r.until > c.shipped_on) AS rate_until
    FROM coded_then c
    LEFT JOIN mfn_rates n ON n.destination_country = c.discharge_port_country AND n.hs_code = c.hs_code
    LEFT JOIN mfn_rates d ON d.destination_country = c.discharge_port_country AND d.hs_code = c.code_today
),
final AS (
    SELECT r.*, CASE WHEN shipped_on IS NULL THEN NULL WHEN rate_until IS NULL THEN rate_today_then ELSE x.previous_duty_rate_pct END AS duty_rate_pct
    FROM rated r LEFT JOIN rate_changes x ON x.destination_country = r.discharge_port_country AND x.hs_code = r.hs_code AND x.until = r.rate_until
)
SELECT shipment_id, material_code, shipped_on AS bl_date, hs_code, duty_rate_pct,
       round_even(invoice_amount_usd * duty_rate_pct / 100 * 100.0::DOUBLE, 0) / 100 AS duty_usd,
       round_even(invoice_amount_usd * rate_today / 100 * 100.0::DOUBLE, 0) / 100 AS duty_today_usd
FROM final
