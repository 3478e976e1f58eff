"""Named lists of logistics document flags."""

# The eight document flags the compliance reports track, in report order.
# commercial_invoice_flag is carried in the extract but not tracked.
TRACKED_FLAGS = [
    "k2_flag",
    "k2_chit_flag",
    "customs_release_flag",
    "customs_official_receipt_flag",
    "certificate_of_origin_flag",
    "bill_of_lading_flag",
    "shipment_tender_flag",
    "loi_flag",
]

# The four flags that add a point to the trade risk score when exactly 'N'.
RISK_DOCUMENT_FLAGS = [
    "k2_flag",
    "k2_chit_flag",
    "certificate_of_origin_flag",
    "bill_of_lading_flag",
]

# The six core customs documents whose absence sets a shipment's expected
# stage-gate range.
CORE_DOCUMENT_FLAGS = [
    "k2_flag",
    "k2_chit_flag",
    "bill_of_lading_flag",
    "customs_release_flag",
    "customs_official_receipt_flag",
    "certificate_of_origin_flag",
]
