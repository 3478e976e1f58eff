SELECT incoterms, count(contract_ref) AS contract_count
FROM trading WHERE incoterms IS NOT NULL
GROUP BY incoterms ORDER BY incoterms
