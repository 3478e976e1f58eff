SELECT product, (round_even((coalesce(sum(invoice_amount_usd), 0)) * 100, 0) / 100 + 0.0) AS invoice_amount_usd
FROM trading WHERE product IS NOT NULL
GROUP BY product
ORDER BY invoice_amount_usd DESC, product
