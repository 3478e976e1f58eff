"""Report figures on hand-built rows, including the worked examples."""

from tests.builders import frame
from tradelens.operators import (
    classification,
    costs,
    documents,
    fta,
    overview,
    risk,
    rules,
    shipments,
    silver,
    tariffs,
    validation,
)


def test_document_completion_counts_y_over_applicable(spark):
    flags = ["Y", "Y", "N", "N/A", None, "y"]
    rows = [{"shipment_id": str(i), "certificate_of_origin_flag": f, "loi_flag": "N/A"} for i, f in enumerate(flags)]
    out = {r.document: r.completion_pct for r in documents.document_completion_pct(frame(spark, "logistics", rows)).collect()}
    assert len(out) == 8
    # Y, Y of Y, Y, N, '', y applicable rows.
    assert out["certificate_of_origin"] == 40.0
    assert out["loi"] is None
    four = [{"shipment_id": str(i), "k2_flag": f} for i, f in enumerate(["Y", "Y", "N", "N/A"])]
    out4 = {r.document: r.completion_pct for r in documents.document_completion_pct(frame(spark, "logistics", four)).collect()}
    assert out4["k2"] == 66.7


def test_missing_documents_count_cells_and_mismatches_one_direction(spark):
    rows = [
        {"shipment_id": "1", "k2_flag": "N", "k2_chit_flag": "N", "loi_flag": "N", "sap_status": "Delivered", "lct_status": "In Progress"},
        {"shipment_id": "2", "k2_flag": "n", "bill_of_lading_flag": "N/A", "sap_status": "Delivered", "lct_status": None},
        {"shipment_id": "3", "k2_flag": "N", "sap_status": "Open", "lct_status": "Complete"},
        {"shipment_id": "4", "sap_status": "Delivered", "lct_status": "Complete"},
    ]
    kpis = documents.document_compliance_kpis(frame(spark, "logistics", rows)).collect()[0]
    assert kpis.total_shipments == 4
    assert kpis.missing_document_count == 4
    assert kpis.sap_complete_lct_open_count == 2
    mism = documents.status_mismatches(frame(spark, "logistics", rows)).collect()
    assert sorted(r.lct_status for r in mism) == ["", "In Progress"]


def test_stage_gates_sort_as_text_and_blank_is_a_group(spark):
    rows = [{"shipment_id": str(i), "stage_gate": g} for i, g in enumerate(["SG2", "SG10", None, "", "SG10"])]
    out = [tuple(r) for r in documents.orders_by_stage_gate(frame(spark, "logistics", rows)).collect()]
    assert out == [("", 2), ("SG10", 2), ("SG2", 1)]
    pending = shipments.pending_sailings(frame(spark, "logistics", rows)).collect()[0]
    assert pending.pending_vessel_sailed == 3


def test_overview_counts_rows_and_rounds_totals(spark):
    rows = [
        {"shipment_id": "1", "contract_ref": "C1", "invoice_amount_usd": 0.125, "quantity_mt": 1.25, "status": "Open", "lc_number": " "},
        {"shipment_id": "1", "contract_ref": "C1", "invoice_amount_usd": 0.125, "quantity_mt": 1.25, "status": "open", "lc_number": ""},
        {"shipment_id": "2", "contract_ref": "C2", "invoice_amount_usd": None, "quantity_mt": None, "status": "Cancelled", "lc_number": "LC-9"},
    ]
    k = overview.overview_kpis(frame(spark, "trading", rows)).collect()[0]
    assert (k.total_contract_value_usd, k.total_quantity_mt) == (0.25, 2.5)
    assert (k.total_contracts, k.open_contracts, k.lc_transaction_count) == (2, 1, 2)
    empty = overview.overview_kpis(frame(spark, "trading", [])).collect()[0]
    assert empty.total_contract_value_usd == 0.0 and empty.total_contracts == 0


def test_top_k_breaks_ties_by_name(spark):
    rows = [
        {"shipment_id": str(i), "counterparty_name": n, "invoice_amount_usd": v}
        for i, (n, v) in enumerate([("b", 10.0), ("a", 10.0), ("c", 5.0), ("d", 1.0), (None, 100.0)])
    ]
    out = [tuple(r) for r in overview.top_counterparties_by_value(frame(spark, "trading", rows), k=3).collect()]
    assert out == [("a", 10.0), ("b", 10.0), ("c", 5.0)]


def test_shipment_monitoring_thresholds(spark):
    rows = [
        {"shipment_id": "1", "quantity_mt": 1000.0, "bl_quantity_mt": 1015.0, "bl_date": "2025-01-10"},
        {"shipment_id": "2", "quantity_mt": 1000.0, "bl_quantity_mt": 1015.1, "bl_date": "TBC"},
        {"shipment_id": "3", "quantity_mt": 0.0, "bl_quantity_mt": 10.0, "bl_date": None,
         "lc_number": "LC", "lc_issue_date": "2025-01-01"},
    ]
    trading = frame(spark, "trading", rows)
    logistics = frame(spark, "logistics", [{"shipment_id": "1", "stage_gate": "SG10"}, {"shipment_id": "2"}])
    k = shipments.shipment_monitoring_kpis(silver.silver_shipment(trading), logistics).collect()[0]
    assert k.total_shipments == 3 and k.missing_bl_date_count == 2 and k.missing_bl_pct == 66.7
    assert k.qty_variance_exception_count == 1 and k.avg_qty_variance_pct == 1.5
    assert k.pending_vessel_sailed == 1
    assert (k.lc_bl_applicable_count, k.lc_backdated_count, k.lc_backdated_pct) == (0, 0, 0.0)


def test_landed_cost_worked_example(spark):
    trading = frame(spark, "trading", [{"shipment_id": "S", "product": "P", "quantity_mt": 100.0, "invoice_amount_usd": 100000.0}])
    cost_rows = [{"shipment_id": "S", "contract_ref": "C", "freight_cost_usd_per_mt": 50.0, "port_cost_usd_per_mt": 5.0,
                  "documentation_cost_usd": 200.0, "standard_duty_rate_pct": 10.0, "preferential_duty_rate_pct": 4.0,
                  "fta_scheme": "Domestic", "discharge_country": "X"}]
    landed = costs.landed_cost(frame(spark, "shipment_costs", cost_rows), trading)
    r = landed.collect()[0]
    assert (r.freight_total_usd, r.port_total_usd, r.est_export_duty_usd, r.landed_cost_usd,
            r.freight_duty_pct_of_invoice) == (5000.0, 500.0, 10000.0, 115700.0, 15.0)
    k = costs.duty_exposure_kpis(landed).collect()[0]
    assert (k.avg_export_duty_per_mt, k.total_estimated_landed_cost_usd) == (100.0, 115700.0)


def test_landed_cost_multiplies_repeats_and_nulls_propagate(spark):
    trading = frame(spark, "trading", [
        {"shipment_id": "S", "product": "P", "quantity_mt": 0.0, "invoice_amount_usd": 0.0},
        {"shipment_id": "S", "product": "P", "quantity_mt": 0.0, "invoice_amount_usd": 0.0},
    ])
    cost_rows = [{"shipment_id": "S", "contract_ref": "C", "freight_cost_usd_per_mt": 1.0, "port_cost_usd_per_mt": 1.0,
                  "documentation_cost_usd": None, "standard_duty_rate_pct": 1.0}] * 2
    rows = costs.landed_cost(frame(spark, "shipment_costs", cost_rows), trading).collect()
    assert len(rows) == 4
    assert all(r.landed_cost_usd is None and r.freight_duty_pct_of_invoice is None for r in rows)


def test_fta_eligibility_and_coo_completion(spark):
    trading = frame(spark, "trading", [
        {"shipment_id": s, "product": "P", "quantity_mt": 1.0, "invoice_amount_usd": 100000.0} for s in "ABCDE"
    ])
    schemes = {"A": "Domestic", "B": "None", "C": "X-FTA", "D": None, "E": "X-FTA"}
    cost_rows = [{"shipment_id": s, "contract_ref": "C", "fta_scheme": schemes[s], "discharge_country": "Z",
                  "standard_duty_rate_pct": 10.0, "preferential_duty_rate_pct": 4.0} for s in "ABCDE"]
    logistics = frame(spark, "logistics", [
        {"shipment_id": "A", "certificate_of_origin_flag": "Y"},
        {"shipment_id": "B", "certificate_of_origin_flag": "Y"},
        {"shipment_id": "C", "certificate_of_origin_flag": "N"},
        {"shipment_id": "D", "certificate_of_origin_flag": "N/A"},
    ])
    landed = costs.landed_cost(frame(spark, "shipment_costs", cost_rows), trading)
    elig = fta.fta_eligibility(landed, logistics)
    out = {r.shipment_id: r for r in elig.collect()}
    assert [out[s].fta_eligible for s in "ABCDE"] == [True, False, True, False, True]
    assert [out[s].potential_saving_usd for s in "ABCDE"] == [6000.0, 0.0, 6000.0, 0.0, 6000.0]
    assert out["E"].certificate_of_origin_flag is None and out["E"].coo_missing is False
    k = fta.fta_coo_kpis(elig).collect()[0]
    assert (k.coo_completion_pct, k.shipments_missing_coo, k.fta_eligible_shipments, k.fta_eligible_missing_coo,
            k.total_potential_saving_usd) == (80.0, 1, 3, 1, 18000.0)
    every = fta.fta_coo_kpis(fta.fta_eligibility(landed, logistics, all_eligible=True)).collect()[0]
    assert every.fta_eligible_shipments == 5


def test_duty_paid_and_unclaimed_saving_examples(spark):
    trading = frame(spark, "trading", [
        {"shipment_id": s, "material_code": "M1", "country_of_origin": "Home", "discharge_port_country": "Dest",
         "invoice_amount_usd": 100000.0} for s in ["Y", "N", "NA", "none", "lower"]
    ] + [{"shipment_id": "nohs", "material_code": "M2", "country_of_origin": "Home", "discharge_port_country": "Dest",
          "invoice_amount_usd": 100000.0},
         {"shipment_id": "other", "material_code": "M1", "country_of_origin": "Elsewhere",
          "discharge_port_country": "Dest", "invoice_amount_usd": 100000.0}])
    product = frame(spark, "product_master", [
        {"material_code": "M1", "product": "P1", "commodity_code_hs": "3902.20"},
        {"material_code": "M2", "product": "P2", "commodity_code_hs": "N/A"},
    ])
    logistics = frame(spark, "logistics", [
        {"shipment_id": "Y", "certificate_of_origin_flag": "Y"},
        {"shipment_id": "N", "certificate_of_origin_flag": "N"},
        {"shipment_id": "NA", "certificate_of_origin_flag": "N/A"},
        {"shipment_id": "lower", "certificate_of_origin_flag": "y"},
    ])
    mfn = frame(spark, "mfn_rates", [{"destination_country": "Dest", "hs_code": "3902.20", "standard_duty_rate_pct": 10.0}])
    fta_rates = frame(spark, "fta_rates", [{"country_of_origin": "Home", "destination_country": "Dest",
                                            "hs_code": "3902.20", "fta_scheme": "S", "preferential_duty_rate_pct": 4.0}])
    lookup = tariffs.tariff_lookup(trading, product, logistics, mfn, fta_rates)
    detail = {r.shipment_id: r for r in tariffs.tariff_optimisation_detail(lookup).collect()}
    assert detail["Y"].duty_paid_usd == 4000.0 and detail["Y"].saving_opportunity_usd == 0.0
    for s in ["N", "NA", "none", "lower"]:
        assert detail[s].duty_paid_usd == 10000.0 and detail[s].saving_opportunity_usd == 6000.0
    assert detail["nohs"].hs_code == "" and detail["nohs"].is_fta_available == "Unknown (No HS Code)"
    assert detail["nohs"].duty_paid_usd is None
    assert detail["other"].is_fta_available == "No" and detail["other"].duty_paid_usd == 10000.0
    k = tariffs.tariff_optimisation_kpis(lookup).collect()[0]
    assert (k.total_saving_opportunity_usd, k.shipments_with_missed_saving, k.shipments_fta_available,
            k.shipments_unknown_hs) == (24000.0, 4, 5, 1)


def test_preference_without_standard_rate_gives_null_saving(spark):
    trading = frame(spark, "trading", [{"shipment_id": "S", "material_code": "M", "country_of_origin": "H",
                                        "discharge_port_country": "D", "invoice_amount_usd": 50.0}])
    product = frame(spark, "product_master", [{"material_code": "M", "product": "P", "commodity_code_hs": "1111.10"}])
    fta_rates = frame(spark, "fta_rates", [{"country_of_origin": "H", "destination_country": "D", "hs_code": "1111.10",
                                            "fta_scheme": "S", "preferential_duty_rate_pct": 2.0}])
    lookup = tariffs.tariff_lookup(trading, product, frame(spark, "logistics", []), frame(spark, "mfn_rates", []), fta_rates)
    r = tariffs.tariff_optimisation_detail(lookup).collect()[0]
    assert r.is_fta_available == "Yes" and r.saving_opportunity_usd is None and r.duty_paid_usd is None


def _scored(spark, trading_rows, logistics_rows, product_rows, position_rows):
    factors = risk.risk_factors(
        frame(spark, "trading", trading_rows),
        frame(spark, "logistics", logistics_rows),
        silver.silver_product_hs(frame(spark, "product_master", product_rows)),
        frame(spark, "risk_positions", position_rows),
    )
    return risk.scored_risk(factors)


def test_risk_score_points_and_bands(spark):
    trading = [
        {"shipment_id": "util79", "contract_ref": "C79", "product": "P"},
        {"shipment_id": "util80", "contract_ref": "C80", "product": "P"},
        {"shipment_id": "utilnull", "contract_ref": "CN", "product": "P"},
        {"shipment_id": "lc-tab", "contract_ref": "X", "product": "P", "payment_terms_id": "LC at sight", "lc_number": "\t"},
        {"shipment_id": "lc-lower", "contract_ref": "X", "product": "P", "payment_terms_id": "lc 60 days", "lc_number": None},
        {"shipment_id": "docs", "contract_ref": "X", "product": "Unclassified"},
        {"shipment_id": "nomaster", "contract_ref": "X", "product": "Unknown product"},
    ]
    logistics = [
        {"shipment_id": "docs", "k2_flag": "N", "k2_chit_flag": "N", "certificate_of_origin_flag": "N",
         "bill_of_lading_flag": "N", "loi_flag": "N"},
    ]
    products = [
        {"material_code": "M1", "product": "P", "commodity_code_hs": "1000.10"},
        {"material_code": "M2", "product": "Unclassified", "commodity_code_hs": ""},
        {"material_code": "M3", "product": "Unclassified", "commodity_code_hs": "2000.20"},
    ]
    positions = [
        {"contract_ref": "C79", "counterparty_id": "X", "as_of_date": "2026-07-31", "limit_utilisation_pct": 79.9},
        {"contract_ref": "C80", "counterparty_id": "X", "as_of_date": "2026-07-31", "limit_utilisation_pct": 80.0},
        {"contract_ref": "CN", "counterparty_id": "X", "as_of_date": "2026-07-31", "limit_utilisation_pct": None},
    ]
    scored = _scored(spark, trading, logistics, products, positions)
    out = {r.shipment_id: (r.risk_score, r.rag) for r in scored.collect()}
    assert out["util79"] == (0, "Green") and out["util80"] == (1, "Green") and out["utilnull"] == (0, "Green")
    assert out["lc-tab"] == (1, "Green") and out["lc-lower"] == (0, "Green")
    # Four documents missing plus the lowest material code has no HS code.
    assert out["docs"] == (5, "Red")
    assert out["nomaster"] == (0, "Green")
    dist = [tuple(r) for r in risk.rag_distribution(scored).collect()]
    assert dist == [("Green", 6), ("Amber", 0), ("Red", 1)]


def test_risk_lookups_multiply_on_repeated_documents_and_positions(spark):
    trading = [{"shipment_id": "S", "contract_ref": "C", "product": "P"}]
    logistics = [{"shipment_id": "S", "k2_flag": "N"}, {"shipment_id": "S", "k2_flag": "Y"}]
    positions = [{"contract_ref": "C", "counterparty_id": "X", "as_of_date": "d", "limit_utilisation_pct": 90.0}] * 2
    products = [{"material_code": "M", "product": "P", "commodity_code_hs": "1"}]
    scored = _scored(spark, trading, logistics, products, positions)
    assert sorted(r.risk_score for r in scored.collect()) == [1, 1, 2, 2]
    k = risk.risk_kpis(scored, frame(spark, "risk_positions", positions)).collect()[0]
    assert (k.scored_shipments, k.high_risk_shipment_count, k.near_limit_contracts) == (4, 0, 2)


def test_volume_missing_hs_uses_lowest_material_code(spark):
    products = frame(spark, "product_master", [
        {"material_code": "M2", "product": "Shared", "commodity_code_hs": "1000.10"},
        {"material_code": "M1", "product": "Shared", "commodity_code_hs": None},
        {"material_code": "M3", "product": "Coded", "commodity_code_hs": "2000.20"},
    ])
    trading = frame(spark, "trading", [
        {"shipment_id": "1", "product": "Shared", "quantity_mt": 1.25},
        {"shipment_id": "2", "product": "Shared", "quantity_mt": 1.25},
        {"shipment_id": "3", "product": "shared", "quantity_mt": 9.0},
        {"shipment_id": "4", "product": "Coded", "quantity_mt": 9.0},
    ])
    out = [tuple(r) for r in classification.volume_missing_hs(trading, silver.silver_product_hs(products)).collect()]
    assert out == [("Shared", 2.5)]


def test_limit_utilisation_caps_and_keeps_nulls(spark):
    positions = frame(spark, "risk_positions", [
        {"contract_ref": "C1", "counterparty_id": "X", "as_of_date": "d", "open_position_usd": 150.0, "limit_usd": 100.0},
        {"contract_ref": "C2", "counterparty_id": "X", "as_of_date": "d", "open_position_usd": 50.0, "limit_usd": 0.0},
        {"contract_ref": "C3", "counterparty_id": "X", "as_of_date": "d", "open_position_usd": None, "limit_usd": 10.0},
        {"contract_ref": "C4", "counterparty_id": "X", "as_of_date": "d", "open_position_usd": 1.0, "limit_usd": 3.0},
        {"contract_ref": "C5", "counterparty_id": "X", "as_of_date": "d", "open_position_usd": 1.0, "limit_usd": 3.0},
    ])
    trading = frame(spark, "trading", [
        {"shipment_id": "1", "contract_ref": "C1", "status": "Open"},
        {"shipment_id": "2", "contract_ref": "C1", "status": "Open"},
        {"shipment_id": "3", "contract_ref": "C2", "status": "Open"},
        {"shipment_id": "4", "contract_ref": "C3", "status": "Open"},
        {"shipment_id": "5", "contract_ref": "C4", "status": "Open"},
        {"shipment_id": "6", "contract_ref": "C5", "status": "Fulfilled"},
    ])
    out = {r.contract_ref: r.utilisation_pct for r in rules.limit_utilisation(positions, trading).collect()}
    assert out == {"C1": 140.0, "C2": None, "C3": None, "C4": 33.3}


def test_scheme_assignment_takes_smallest_scheme_and_never_multiplies(spark):
    fta_rates = frame(spark, "fta_rates", [
        {"country_of_origin": "H", "destination_country": "D", "hs_code": "1", "fta_scheme": "Zeta"},
        {"country_of_origin": "H", "destination_country": "D", "hs_code": "2", "fta_scheme": "Alpha"},
    ])
    trading = frame(spark, "trading", [
        {"shipment_id": "1", "country_of_origin": "H", "discharge_port_country": "D"},
        {"shipment_id": "2", "country_of_origin": "H", "discharge_port_country": "Other"},
        {"shipment_id": "3", "country_of_origin": None, "discharge_port_country": "D"},
    ])
    out = {r.shipment_id: r.fta_scheme for r in rules.fta_scheme_assignment(trading, fta_rates).collect()}
    assert out == {"1": "Alpha", "2": "None", "3": "None"}


def test_document_readiness_ranges(spark):
    rows = [
        {"shipment_id": "3", "k2_flag": "N", "k2_chit_flag": "N", "bill_of_lading_flag": "N"},
        {"shipment_id": "1", "certificate_of_origin_flag": "N", "loi_flag": "N"},
        {"shipment_id": "0", "k2_flag": "N/A", "k2_chit_flag": "y", "loi_flag": "N"},
    ]
    out = {r.shipment_id: r for r in rules.document_readiness(frame(spark, "logistics", rows)).collect()}
    assert (out["3"].core_missing_count, out["3"].expected_gate_from, out["3"].expected_gate_to) == (3, "SG3", "SG6")
    assert (out["1"].core_missing_count, out["1"].expected_gate_from, out["1"].expected_gate_to) == (1, "SG6", "SG9")
    assert (out["0"].expected_gate_from, out["0"].expected_lct_status) == ("SG10", "Complete")
    assert out["1"].expected_lct_status == "In Progress"


def test_latest_versions_prefer_newest_extract(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [
        {"shipment_id": "S", "status": "Open", "extracted_at": t0},
        {"shipment_id": "S", "status": "Fulfilled", "extracted_at": t0 + dt.timedelta(days=60)},
        {"shipment_id": "S", "status": "Open", "extracted_at": t0},
        {"shipment_id": "T", "status": "Open", "extracted_at": t0},
        {"shipment_id": "T", "status": "Open", "extracted_at": t0},
    ]
    out = {r.shipment_id: r.status for r in validation.latest_shipment_versions(frame(spark, "trading", rows)).collect()}
    assert out == {"S": "Fulfilled", "T": "Open"}


def test_date_parse_failures_always_six_rows(spark):
    trading = frame(spark, "trading", [
        {"shipment_id": "1", "contract_date": "2025-01-01", "bl_date": "TBC", "lc_issue_date": "N/A"},
        {"shipment_id": "2", "contract_date": "2025-02-30", "bl_date": " 2025-01-01", "lc_issue_date": ""},
    ])
    out = {(r.table_name, r.column_name): (r.present_rows, r.unparsable_rows)
           for r in validation.date_parse_failures(trading, frame(spark, "product_master", [])).collect()}
    assert len(out) == 6
    assert out[("trading", "contract_date")] == (2, 1)
    assert out[("trading", "bl_date")] == (2, 1)
    assert out[("trading", "lc_issue_date")] == (0, 0)
    assert out[("product_master", "hs_valid_to")] == (0, 0)
