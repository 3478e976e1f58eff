SELECT count(*) AS total_shipments,
       CAST(coalesce(sum((CASE WHEN k2_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN k2_chit_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_release_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN customs_official_receipt_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN certificate_of_origin_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN bill_of_lading_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN shipment_tender_flag = 'N' THEN 1 ELSE 0 END) + (CASE WHEN loi_flag = 'N' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS missing_document_count,
       count(*) FILTER (WHERE sap_status = 'Delivered' AND lct_status IS DISTINCT FROM 'Complete')
           AS sap_complete_lct_open_count
FROM logistics
