SELECT payment_terms_id AS payment_term, count(contract_ref) AS contract_count
FROM trading WHERE payment_terms_id IS NOT NULL
GROUP BY payment_terms_id ORDER BY payment_term
