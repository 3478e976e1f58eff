SELECT coalesce(shipment_id, '') AS shipment_id, coalesce(contract_ref, '') AS contract_ref,
       coalesce(sap_status, '') AS sap_status, coalesce(lct_status, '') AS lct_status
FROM logistics
WHERE sap_status = 'Delivered' AND lct_status IS DISTINCT FROM 'Complete'
