SELECT coalesce(shipment_id, '') AS shipment_id, coalesce(contract_ref, '') AS contract_ref,
       coalesce(delivery_mode, '') AS delivery_mode, coalesce(stage_gate, '') AS stage_gate,
       coalesce(lct_status, '') AS lct_status, coalesce(sap_status, '') AS sap_status,
       coalesce(k2_flag, '') AS k2_flag, coalesce(k2_chit_flag, '') AS k2_chit_flag, coalesce(customs_release_flag, '') AS customs_release_flag, coalesce(customs_official_receipt_flag, '') AS customs_official_receipt_flag, coalesce(certificate_of_origin_flag, '') AS certificate_of_origin_flag, coalesce(bill_of_lading_flag, '') AS bill_of_lading_flag, coalesce(shipment_tender_flag, '') AS shipment_tender_flag, coalesce(loi_flag, '') AS loi_flag,
       ocr_confidence_pct
FROM logistics
