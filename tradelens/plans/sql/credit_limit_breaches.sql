-- Day by day: what each counterparty owes, its limit, and the runs of days above it.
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
                shipment_month DESC NULLS LAST, bl_date DESC NULLS LAST, bl_quantity_mt DESC NULLS LAST,
                lc_number DESC NULLS LAST, lc_issue_date DESC NULLS LAST, status DESC NULLS LAST
        ) AS rn
        FROM trading WHERE shipment_id IS NOT NULL
    ) WHERE rn = 1
),
owed AS (
    SELECT counterparty_id, CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) AS start_day,
           CAST(nullif(regexp_extract(payment_terms_id, '[0-9]+'), '') AS INTEGER) AS days,
           CAST(round_even(invoice_amount_usd * 100, 0) AS BIGINT) AS cents
    FROM current_rows
    WHERE status IS DISTINCT FROM 'Cancelled' AND invoice_amount_usd IS NOT NULL AND NOT isnan(invoice_amount_usd)
      AND regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
daily AS (
    SELECT counterparty_id, CAST(start_day + CAST(u.i AS INTEGER) AS DATE) AS day, sum(cents) AS cents
    FROM owed, LATERAL (SELECT unnest(range(days)) AS i) u WHERE start_day IS NOT NULL AND days > 0 GROUP BY ALL
),
limits AS (
    SELECT counterparty_id, CAST(try_strptime(valid_from, '%Y-%m-%d') AS DATE) AS valid_from, limit_usd FROM counterparty_limits
),
above AS (
    SELECT d.counterparty_id, d.day, d.cents / 100 AS exposure
    FROM daily d ASOF JOIN (SELECT * FROM limits WHERE valid_from IS NOT NULL) l ON d.counterparty_id = l.counterparty_id AND d.day >= l.valid_from
    WHERE d.cents / 100 > l.limit_usd
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY counterparty_id ORDER BY day) AS INTEGER) AS run FROM above)
SELECT counterparty_id, min(day) AS breach_from, max(day) AS breach_to, max(exposure) AS peak_exposure_usd
FROM runs GROUP BY counterparty_id, run
