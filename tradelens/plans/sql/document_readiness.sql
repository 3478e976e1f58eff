WITH c AS (
    SELECT coalesce(shipment_id, '') AS shipment_id, coalesce(stage_gate, '') AS stage_gate,
           coalesce(lct_status, '') AS lct_status, CAST((CASE WHEN k2_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN k2_chit_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN bill_of_lading_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_release_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_official_receipt_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN certificate_of_origin_flag = 'N' THEN 1 ELSE 0 END) AS INTEGER) AS core_missing_count
    FROM logistics
)
SELECT shipment_id, stage_gate, lct_status, core_missing_count,
       CASE WHEN core_missing_count >= 3 THEN 'SG3' WHEN core_missing_count >= 1 THEN 'SG6' ELSE 'SG10' END AS expected_gate_from,
       CASE WHEN core_missing_count >= 3 THEN 'SG6' WHEN core_missing_count >= 1 THEN 'SG9' ELSE 'SG10' END AS expected_gate_to,
       CASE WHEN core_missing_count = 0 THEN 'Complete' ELSE 'In Progress' END AS expected_lct_status
FROM c
