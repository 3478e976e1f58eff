SELECT shipment_id, status,
       CASE WHEN status = 'Fulfilled' THEN 'Delivered' ELSE status END AS sap_status,
       CASE WHEN CASE WHEN regexp_full_match(trim(bl_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bl_date), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'Y' ELSE 'N' END AS bill_of_lading_flag,
       mode_of_transport AS delivery_mode,
       coalesce(mode_of_transport = 'Sea', false) AS coo_applicable
FROM trading
