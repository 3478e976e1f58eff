SELECT counterparty_name, (round_even((coalesce(sum(invoice_amount_usd), 0)) * 100, 0) / 100 + 0.0) AS invoice_amount_usd
FROM trading WHERE counterparty_name IS NOT NULL
GROUP BY counterparty_name
ORDER BY invoice_amount_usd DESC, counterparty_name
LIMIT 10
