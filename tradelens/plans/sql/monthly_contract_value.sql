SELECT shipment_month, (round_even((coalesce(sum(invoice_amount_usd), 0)) * 100, 0) / 100 + 0.0) AS invoice_amount_usd
FROM trading WHERE shipment_month IS NOT NULL
GROUP BY shipment_month ORDER BY shipment_month
