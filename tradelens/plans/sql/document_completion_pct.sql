SELECT 'k2' AS document, (round_even(((count(*) FILTER (WHERE coalesce(k2_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(k2_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'k2_chit' AS document, (round_even(((count(*) FILTER (WHERE coalesce(k2_chit_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(k2_chit_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'customs_release' AS document, (round_even(((count(*) FILTER (WHERE coalesce(customs_release_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(customs_release_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'customs_official_receipt' AS document, (round_even(((count(*) FILTER (WHERE coalesce(customs_official_receipt_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(customs_official_receipt_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'certificate_of_origin' AS document, (round_even(((count(*) FILTER (WHERE coalesce(certificate_of_origin_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(certificate_of_origin_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'bill_of_lading' AS document, (round_even(((count(*) FILTER (WHERE coalesce(bill_of_lading_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(bill_of_lading_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'shipment_tender' AS document, (round_even(((count(*) FILTER (WHERE coalesce(shipment_tender_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(shipment_tender_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
UNION ALL
SELECT 'loi' AS document, (round_even(((count(*) FILTER (WHERE coalesce(loi_flag, '') = 'Y'))::DOUBLE / nullif(count(*) FILTER (WHERE coalesce(loi_flag, '') <> 'N/A'), 0) * 100) * 10, 0) / 10 + 0.0) AS completion_pct FROM logistics
