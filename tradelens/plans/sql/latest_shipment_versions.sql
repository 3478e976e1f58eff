-- The newest extract of each shipment. Rows of one shipment that share the
-- newest extracted_at but differ elsewhere resolve by the remaining columns,
-- compared in column order, largest first.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY extracted_at DESC NULLS LAST,
        contract_ref DESC NULLS LAST,
        sales_order DESC NULLS LAST,
        contract_date DESC NULLS LAST,
        profit_center DESC NULLS LAST,
        counterparty_id DESC NULLS LAST,
        counterparty_name DESC NULLS LAST,
        broker DESC NULLS LAST,
        material_code DESC NULLS LAST,
        product DESC NULLS LAST,
        quantity_mt DESC NULLS LAST,
        price_usd_per_mt DESC NULLS LAST,
        invoice_amount_usd DESC NULLS LAST,
        payment_terms_id DESC NULLS LAST,
        incoterms DESC NULLS LAST,
        load_port DESC NULLS LAST,
        country_of_origin DESC NULLS LAST,
        discharge_port DESC NULLS LAST,
        discharge_port_country DESC NULLS LAST,
        mode_of_transport DESC NULLS LAST,
        vessel DESC NULLS LAST,
        shipment_month DESC NULLS LAST,
        bl_date DESC NULLS LAST,
        bl_quantity_mt DESC NULLS LAST,
        lc_number DESC NULLS LAST,
        lc_issue_date DESC NULLS LAST,
        status DESC NULLS LAST
    ) AS rn
    FROM trading WHERE shipment_id IS NOT NULL
) WHERE rn = 1
