SELECT
    coalesce(shipment_id, '') AS shipment_id, coalesce(contract_ref, '') AS contract_ref,
    coalesce(sales_order, '') AS sales_order, coalesce(delivery_mode, '') AS delivery_mode,
    coalesce(stage_gate, '') AS stage_gate, coalesce(lct_status, '') AS lct_status, coalesce(sap_status, '') AS sap_status,
    coalesce(k2_flag, '') AS k2_flag, coalesce(k2_chit_flag, '') AS k2_chit_flag, coalesce(customs_release_flag, '') AS customs_release_flag, coalesce(customs_official_receipt_flag, '') AS customs_official_receipt_flag, coalesce(certificate_of_origin_flag, '') AS certificate_of_origin_flag, coalesce(bill_of_lading_flag, '') AS bill_of_lading_flag, coalesce(shipment_tender_flag, '') AS shipment_tender_flag, coalesce(loi_flag, '') AS loi_flag,
    coalesce(commercial_invoice_flag, '') AS commercial_invoice_flag,
    ocr_confidence_pct, extracted_at,
    coalesce(k2_flag = 'Y', false) AS k2_flag_bool, coalesce(k2_chit_flag = 'Y', false) AS k2_chit_flag_bool, coalesce(customs_release_flag = 'Y', false) AS customs_release_flag_bool, coalesce(customs_official_receipt_flag = 'Y', false) AS customs_official_receipt_flag_bool, coalesce(certificate_of_origin_flag = 'Y', false) AS certificate_of_origin_flag_bool, coalesce(bill_of_lading_flag = 'Y', false) AS bill_of_lading_flag_bool, coalesce(shipment_tender_flag = 'Y', false) AS shipment_tender_flag_bool, coalesce(loi_flag = 'Y', false) AS loi_flag_bool
FROM logistics
