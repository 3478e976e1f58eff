WITH g AS (
    SELECT coalesce(stage_gate, '') AS stage_gate, (CASE WHEN k2_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN k2_chit_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN bill_of_lading_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_release_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_official_receipt_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN certificate_of_origin_flag = 'N' THEN 1 ELSE 0 END) AS missing FROM logistics
)
SELECT stage_gate, count(*) AS rows,
       count(*) FILTER (WHERE missing > 0) AS rows_missing_core_documents,
       CAST(sum(missing) AS BIGINT) AS missing_core_documents
FROM g GROUP BY stage_gate ORDER BY stage_gate
