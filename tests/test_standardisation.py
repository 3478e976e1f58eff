"""Standardised tables: null tokens, date parsing, variance and timing rules."""

import datetime as dt

from tests.builders import frame
from tradelens.operators import silver

D = dt.date


def test_quantity_variance_rounds_half_even_and_never_divides_by_zero(spark):
    rows = [
        {"shipment_id": "S1", "quantity_mt": 1000.0, "bl_quantity_mt": 1015.0},
        {"shipment_id": "S2", "quantity_mt": 1000.0, "bl_quantity_mt": 1015.1},
        {"shipment_id": "S3", "quantity_mt": 1000.0, "bl_quantity_mt": 984.9},
        {"shipment_id": "S4", "quantity_mt": 0.0, "bl_quantity_mt": 5.0},
        {"shipment_id": "S5", "quantity_mt": 10.0, "bl_quantity_mt": None},
        {"shipment_id": "S6", "quantity_mt": 1000.0, "bl_quantity_mt": 999.996},
    ]
    out = {r.shipment_id: r for r in silver.quantity_variance(frame(spark, "trading", rows)).collect()}
    assert [out[s].qty_variance_pct for s in ("S1", "S2", "S3")] == [1.5, 1.51, -1.51]
    assert out["S4"].qty_variance_mt == 5.0 and out["S4"].qty_variance_pct is None
    assert out["S5"].qty_variance_mt is None and out["S5"].qty_variance_pct is None
    # -0.004 rounds to a zero that is written without a sign.
    assert str(out["S6"].qty_variance_mt) == "0.0"


def test_lc_issued_on_the_bl_date_is_backdated(spark):
    rows = [
        {"shipment_id": s, "bl_date": "2025-03-10", "lc_number": "LC-1", "lc_issue_date": lc}
        for s, lc in [("A", "2025-03-09"), ("B", "2025-03-10"), ("C", "2025-03-11")]
    ]
    rows += [
        {"shipment_id": "blank-lc", "bl_date": "2025-03-10", "lc_number": " ", "lc_issue_date": "2025-03-12"},
        {"shipment_id": "empty-lc", "bl_date": "2025-03-10", "lc_number": "", "lc_issue_date": "2025-03-12"},
        {"shipment_id": "tbc", "bl_date": "TBC", "lc_number": "LC-2", "lc_issue_date": "2025-03-12"},
        {"shipment_id": "padded", "bl_date": " 2025-03-10", "lc_number": "LC-3", "lc_issue_date": "2025-03-10 "},
        {"shipment_id": "bad-lc-date", "bl_date": "2025-03-10", "lc_number": "LC-4", "lc_issue_date": "2025-02-30"},
    ]
    out = {r.shipment_id: r for r in silver.lc_bl_timing(frame(spark, "trading", rows)).collect()}
    assert [out[s].lc_bl_lag_days for s in "ABC"] == [-1, 0, 1]
    assert [out[s].lc_backdated_vs_bl for s in "ABC"] == [False, True, True]
    assert out["blank-lc"].lc_backdated_vs_bl is True
    assert out["empty-lc"].lc_backdated_vs_bl is False
    assert out["tbc"].bl_date is None and out["tbc"].lc_backdated_vs_bl is False
    assert out["padded"].bl_date == D(2025, 3, 10) and out["padded"].lc_backdated_vs_bl is True
    assert out["bad-lc-date"].lc_issue_date is None and out["bad-lc-date"].lc_backdated_vs_bl is False


def test_unparsable_dates_become_null(spark):
    texts = ["2025-01-31", "TBC", "31/01/2026", "2025-02-30", "20250715", "2026-13-01", "2025-1-5", "", None]
    rows = [{"shipment_id": str(i), "bl_date": t} for i, t in enumerate(texts)]
    out = {r.shipment_id: r.bl_date for r in silver.silver_shipment(frame(spark, "trading", rows)).collect()}
    assert out["0"] == D(2025, 1, 31)
    assert all(out[str(i)] is None for i in range(1, len(texts)))


def test_silver_shipment_clears_null_tokens_only(spark):
    rows = [
        {"shipment_id": "S1", "vessel": "N/A", "load_port": "NULL", "lc_number": "None", "product": "NaN"},
        {"shipment_id": "S2", "vessel": "MV One", "load_port": "Port, \"Quoted\"", "lc_number": "\t", "product": "na"},
    ]
    out = {r.shipment_id: r for r in silver.silver_shipment(frame(spark, "trading", rows)).collect()}
    assert out["S1"].vessel is None and out["S1"].load_port is None and out["S1"].product is None
    assert out["S1"].lc_available is False
    assert out["S2"].load_port == 'Port, "Quoted"' and out["S2"].product == "na"
    assert out["S2"].lc_number == "\t" and out["S2"].lc_available is True


def test_product_hs_expiry_is_strict_and_codes_keep_zeros(spark):
    rows = [
        {"material_code": "M1", "product": "P1", "commodity_code_hs": "3902.20", "hs_valid_to": "2026-08-05"},
        {"material_code": "M2", "product": "P2", "commodity_code_hs": "3902.10", "hs_valid_to": "2026-08-06"},
        {"material_code": "M3", "product": "P3", "commodity_code_hs": "", "hs_valid_to": None},
        {"material_code": "M4", "product": "P4", "commodity_code_hs": None, "hs_valid_to": "31/12/2020"},
    ]
    out = {r.material_code: r for r in silver.silver_product_hs(frame(spark, "product_master", rows)).collect()}
    assert [out[m].hs_expired for m in ("M1", "M2", "M3", "M4")] == [True, False, False, False]
    assert [out[m].has_hs_code for m in ("M1", "M2", "M3", "M4")] == [True, True, False, False]
    assert out["M1"].commodity_code_hs == "3902.20"
    assert out["M3"].commodity_code_hs is None


def test_silver_documents_keeps_blanks_and_flags_exact_y(spark):
    rows = [
        {"shipment_id": "S1", "k2_flag": "Y", "loi_flag": "y", "stage_gate": None},
        {"shipment_id": "S1", "k2_flag": "", "loi_flag": "N/A", "stage_gate": ""},
    ]
    out = silver.silver_documents(frame(spark, "logistics", rows)).collect()
    assert len(out) == 2
    assert sorted(r.k2_flag_bool for r in out) == [False, True]
    assert all(r.loi_flag_bool is False for r in out)
    assert all(r.stage_gate == "" for r in out)
    assert all(r.customs_release_flag == "" and r.customs_release_flag_bool is False for r in out)


def test_silver_counterparty_keeps_spelling_variants(spark):
    rows = [
        {"shipment_id": "1", "counterparty_id": "C1", "counterparty_name": "Acme", "broker": "B1"},
        {"shipment_id": "2", "counterparty_id": "C1", "counterparty_name": "Acme", "broker": "B1"},
        {"shipment_id": "3", "counterparty_id": "C1", "counterparty_name": "ACME ", "broker": "B1"},
        {"shipment_id": "4", "counterparty_id": "C1", "counterparty_name": "Acme", "broker": None},
        {"shipment_id": "5", "counterparty_id": "C1", "counterparty_name": "Acme", "broker": None},
    ]
    out = silver.silver_counterparty(frame(spark, "trading", rows)).collect()
    assert sorted((r.counterparty_name, r.broker or "") for r in out) == [("ACME ", "B1"), ("Acme", ""), ("Acme", "B1")]
