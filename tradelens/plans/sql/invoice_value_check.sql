SELECT shipment_id, quantity_mt, price_usd_per_mt, invoice_amount_usd,
       (round_even((quantity_mt * price_usd_per_mt) * 100, 0) / 100 + 0.0) AS invoice_value_usd
FROM trading
