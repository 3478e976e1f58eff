"""Declared schemas of the raw extracts.

Columns are bound by name, never by position, and every text column stays a
string: HS codes such as ``3902.20`` keep their trailing zero, document flags
keep ``N/A`` and dates stay text until an operator parses them.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

_S = StringType()
_D = DoubleType()
_T = TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADING = _schema(
    ("contract_ref", _S),
    ("sales_order", _S),
    ("shipment_id", _S),
    ("contract_date", _S),
    ("profit_center", _S),
    ("counterparty_id", _S),
    ("counterparty_name", _S),
    ("broker", _S),
    ("material_code", _S),
    ("product", _S),
    ("quantity_mt", _D),
    ("price_usd_per_mt", _D),
    ("invoice_amount_usd", _D),
    ("payment_terms_id", _S),
    ("incoterms", _S),
    ("load_port", _S),
    ("country_of_origin", _S),
    ("discharge_port", _S),
    ("discharge_port_country", _S),
    ("mode_of_transport", _S),
    ("vessel", _S),
    ("shipment_month", _S),
    ("bl_date", _S),
    ("bl_quantity_mt", _D),
    ("lc_number", _S),
    ("lc_issue_date", _S),
    ("status", _S),
    ("extracted_at", _T),
)

LOGISTICS = _schema(
    ("shipment_id", _S),
    ("contract_ref", _S),
    ("sales_order", _S),
    ("delivery_mode", _S),
    ("stage_gate", _S),
    ("lct_status", _S),
    ("sap_status", _S),
    ("k2_flag", _S),
    ("k2_chit_flag", _S),
    ("customs_release_flag", _S),
    ("customs_official_receipt_flag", _S),
    ("certificate_of_origin_flag", _S),
    ("bill_of_lading_flag", _S),
    ("shipment_tender_flag", _S),
    ("loi_flag", _S),
    ("commercial_invoice_flag", _S),
    ("ocr_confidence_pct", _D),
    ("extracted_at", _T),
)

PRODUCT_MASTER = _schema(
    ("material_code", _S),
    ("product", _S),
    ("product_group", _S),
    ("commodity_code_hs", _S),
    ("hs_valid_from", _S),
    ("hs_valid_to", _S),
    ("reclassification_date", _S),
    ("created_by", _S),
    ("changed_by", _S),
    ("last_changed_date", _S),
)

RISK_POSITIONS = _schema(
    ("contract_ref", _S),
    ("product", _S),
    ("counterparty_id", _S),
    ("open_position_usd", _D),
    ("mark_to_market_usd", _D),
    ("var_usd", _D),
    ("limit_usd", _D),
    ("limit_utilisation_pct", _D),
    ("as_of_date", _S),
)

SHIPMENT_COSTS = _schema(
    ("shipment_id", _S),
    ("contract_ref", _S),
    ("freight_cost_usd_per_mt", _D),
    ("port_cost_usd_per_mt", _D),
    ("documentation_cost_usd", _D),
    ("forwarding_agent", _S),
    ("discharge_country", _S),
    ("fta_scheme", _S),
    ("standard_duty_rate_pct", _D),
    ("preferential_duty_rate_pct", _D),
)

MFN_RATES = _schema(
    ("destination_country", _S),
    ("hs_code", _S),
    ("standard_duty_rate_pct", _D),
)

FTA_RATES = _schema(
    ("country_of_origin", _S),
    ("destination_country", _S),
    ("hs_code", _S),
    ("fta_scheme", _S),
    ("preferential_duty_rate_pct", _D),
)

HS_RECLASSIFICATIONS = _schema(
    ("material_code", _S),
    ("reclassification_date", _S),
    ("previous_hs_code", _S),
)

LETTERS_OF_CREDIT = _schema(
    ("lc_number", _S),
    ("amendment_no", LongType()),
    ("expiry_date", _S),
)

STAGE_GATE_EVENTS = _schema(
    ("shipment_id", _S),
    ("stage_gate", _S),
    ("entered_at", _T),
)

MFN_RATE_CHANGES = _schema(
    ("destination_country", _S),
    ("hs_code", _S),
    ("changed_on", _S),
    ("previous_duty_rate_pct", _D),
)

COUNTERPARTY_RECORDS = _schema(
    ("record_id", _S),
    ("source_system", _S),
    ("counterparty_id", _S),
    ("name", _S),
    ("country", _S),
    ("registration_no", _S),
)

COUNTERPARTY_LIMITS = _schema(
    ("counterparty_id", _S),
    ("valid_from", _S),
    ("limit_usd", _D),
)

RESTRICTED_PARTIES = _schema(
    ("entry_id", _S),
    ("names", ArrayType(_S)),
    ("country", _S),
    ("listed_on", _S),
    ("delisted_on", _S),
)

TARIFF_RULINGS = _schema(
    ("ruling_id", _S),
    ("goods_description", _S),
    ("hs_code", _S),
    ("ruled_on", _S),
)

PRODUCT_SPECS = _schema(
    ("material_code", _S),
    ("description", _S),
    ("processing_cost_usd_per_mt", _D),
    ("components", ArrayType(_schema(("material_code", _S), ("cost_usd_per_mt", _D), ("country_of_origin", _S)))),
)

# Extract name -> declared schema. The name is also the file stem on disk.
EXTRACTS: dict[str, StructType] = {
    "trading": TRADING,
    "logistics": LOGISTICS,
    "product_master": PRODUCT_MASTER,
    "risk_positions": RISK_POSITIONS,
    "shipment_costs": SHIPMENT_COSTS,
    "mfn_rates": MFN_RATES,
    "fta_rates": FTA_RATES,
    "hs_reclassifications": HS_RECLASSIFICATIONS,
    "letters_of_credit": LETTERS_OF_CREDIT,
    "stage_gate_events": STAGE_GATE_EVENTS,
    "mfn_rate_changes": MFN_RATE_CHANGES,
    "counterparty_records": COUNTERPARTY_RECORDS,
    "counterparty_limits": COUNTERPARTY_LIMITS,
    "restricted_parties": RESTRICTED_PARTIES,
    "tariff_rulings": TARIFF_RULINGS,
    "product_specs": PRODUCT_SPECS,
}
