"""One function per report query, taking ``(spark, source_dir)``.

``source_dir`` holds the extracts as ``<table>.parquet``. Each function
reads only the extracts it needs and returns a lazy DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import (
    approximate,
    classification,
    costs,
    credits,
    documents,
    forecasts,
    fta,
    limits,
    origin,
    overview,
    reclassification,
    reconciliation,
    resolution,
    risk,
    rules,
    scorecard,
    screening,
    shipments,
    silver,
    suggestions,
    tariffs,
    timelines,
    validation,
    validity,
)
from tradelens.sources import Extracts


def _x(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


# Standardised tables.


def silver_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract columns of trading with null tokens cleared."""
    return silver.silver_contract(_x(spark, source_dir).trading)


def silver_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows with parsed dates, availability, variance and timing."""
    return silver.silver_shipment(_x(spark, source_dir).trading)


def quantity_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """BL quantity minus contract quantity per trading row, in tons and percent."""
    return silver.quantity_variance(_x(spark, source_dir).trading)


def lc_bl_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from BL date to LC issue per trading row, and the backdating flag."""
    return silver.lc_bl_timing(_x(spark, source_dir).trading)


def silver_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows: amount, unit price, LC number and whether an LC is on file."""
    return silver.silver_invoice(_x(spark, source_dir).trading)


def silver_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistics rows with blanks kept as values and a boolean per tracked document flag."""
    return silver.silver_documents(_x(spark, source_dir).logistics)


def silver_product_hs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master rows with ``has_hs_code`` and ``hs_expired``."""
    return silver.silver_product_hs(_x(spark, source_dir).product_master)


def silver_counterparty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (id, name, broker) combinations exactly as they occur."""
    return silver.silver_counterparty(_x(spark, source_dir).trading)


# Trade overview.


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total value and quantity, distinct contracts, open rows and LC-backed rows in one row."""
    return overview.overview_kpis(_x(spark, source_dir).trading)


def value_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract value per product name, largest first."""
    return overview.value_by_product(_x(spark, source_dir).trading)


def top_counterparties_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten counterparty names (not ids) with the largest contract value."""
    return overview.top_counterparties_by_value(_x(spark, source_dir).trading)


def contracts_by_incoterm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading rows with a contract reference per incoterm (rows, not distinct contracts)."""
    return overview.contracts_by_incoterm(_x(spark, source_dir).trading)


def top_ports_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten discharge ports receiving the largest contracted quantity."""
    return overview.top_ports_by_volume(_x(spark, source_dir).trading)


def payment_term_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading rows with a contract reference per payment term, spelled exactly."""
    return overview.payment_term_mix(_x(spark, source_dir).trading)


def monthly_contract_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract value per planned shipment month, in month order."""
    return overview.monthly_contract_value(_x(spark, source_dir).trading)


# Customs document compliance.


def document_completion_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of applicable rows holding each tracked document, in percent."""
    return documents.document_completion_pct(_x(spark, source_dir).logistics)


def missing_document_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells exactly ``'N'`` across the eight tracked flags (cells, not shipments)."""
    return documents.missing_document_count(_x(spark, source_dir).logistics)


def orders_by_stage_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stage gate, the blank gate being its own group; text order."""
    return documents.orders_by_stage_gate(_x(spark, source_dir).logistics)


def status_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the ERP marks delivered while logistics tracking is not complete."""
    return documents.status_mismatches(_x(spark, source_dir).logistics)


def document_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level document status for every logistics row."""
    return documents.document_detail(_x(spark, source_dir).logistics)


def document_compliance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, missing document cells and status mismatches in one pass."""
    return documents.document_compliance_kpis(_x(spark, source_dir).logistics)


# Shipment and bill-of-lading monitoring.


def _shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_shipment(_x(spark, source_dir).trading)


def missing_bl_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows without a usable BL date, as a count and a percentage of all rows."""
    return shipments.missing_bl_summary(_shipment(spark, source_dir))


def quantity_variance_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose BL quantity deviates by more than 1.5% (strictly), and the mean absolute
    deviation."""
    return shipments.quantity_variance_exceptions(_shipment(spark, source_dir))


def pending_sailings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistics rows not yet at the final stage gate SG10; null and blank gates are pending."""
    return shipments.pending_sailings(_x(spark, source_dir).logistics)


def shipments_by_load_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a shipment id per loading port, compared as exact text; null ports left out."""
    return shipments.shipments_by_load_port(_x(spark, source_dir).trading)


def lc_backdating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """LC-and-BL rows, those with the LC dated on or after the BL, and their share in percent."""
    return shipments.lc_backdating_summary(_shipment(spark, source_dir))


def lc_bl_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each LC-minus-BL lag in days among LC-and-BL rows whose LC date parsed."""
    return shipments.lc_bl_lag_distribution(_shipment(spark, source_dir))


def shipment_bl_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level BL and LC record with ISO date text and a backdating label."""
    return shipments.shipment_bl_detail(_shipment(spark, source_dir))


def shipment_monitoring_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """All scalar figures of the monitoring report in one row."""
    x = _x(spark, source_dir)
    return shipments.shipment_monitoring_kpis(silver.silver_shipment(x.trading), x.logistics)


# HS-code governance.


def _product_hs(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_product_hs(_x(spark, source_dir).product_master)


def hs_coverage_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of master rows with an HS code, rows missing one and rows whose code has expired."""
    return classification.hs_coverage_kpis(_product_hs(spark, source_dir))


def volume_missing_hs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traded quantity of each product name whose master record has no HS code."""
    x = _x(spark, source_dir)
    return classification.volume_missing_hs(x.trading, silver.silver_product_hs(x.product_master))


def hs_code_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product master with its HS flags, every value as text for the governance report."""
    return classification.hs_code_detail(_product_hs(spark, source_dir))


# Landed cost and duty exposure.


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    return costs.landed_cost(x.shipment_costs, x.trading)


def landed_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per costed shipment: invoice plus freight, port, estimated duty and documentation, and the
    freight-plus-duty share of invoice."""
    return _landed(spark, source_dir)


def duty_exposure_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted means of per-row cost figures and the total landed cost."""
    return costs.duty_exposure_kpis(_landed(spark, source_dir))


def top_products_by_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight products with the highest mean freight-plus-duty burden."""
    return costs.top_products_by_burden(_landed(spark, source_dir))


def top_lanes_by_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight destination countries (lanes) with the highest mean burden."""
    return costs.top_lanes_by_burden(_landed(spark, source_dir))


# Free-trade opportunity (per-shipment schemes).


def _eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    return fta.fta_eligibility(costs.landed_cost(x.shipment_costs, x.trading), x.logistics)


def fta_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per costed shipment: whether a free-trade scheme applies, whether its certificate of origin is
    missing, and the potential duty saving."""
    return _eligibility(spark, source_dir)


def fta_coo_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate-of-origin completion, eligible and missing counts and total potential saving."""
    return fta.fta_coo_kpis(_eligibility(spark, source_dir))


def fta_opportunity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible rows per destination country: shipments, missing certificates and saving."""
    return fta.fta_opportunity_by_country(_eligibility(spark, source_dir))


# HS-code and free-trade optimisation (tariff masters).


def _lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    return tariffs.tariff_lookup(x.trading, x.product_master, x.logistics, x.mfn_rates, x.fta_rates)


def tariff_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment row: HS code, certificate flag, standard rate and preferential rate for its
    origin, destination and code."""
    return _lookup(spark, source_dir)


def fta_availability_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a preferential tariff exists for each row's origin, destination and code."""
    return tariffs.fta_availability_status(_lookup(spark, source_dir))


def duty_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duty assumed paid per shipment row under the tariff masters."""
    return tariffs.duty_paid(_lookup(spark, source_dir))


def unclaimed_fta_saving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preferential saving not claimed for lack of a certificate, per row."""
    return tariffs.unclaimed_fta_saving(_lookup(spark, source_dir))


def tariff_optimisation_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total unclaimed saving and counts of missed-saving, preference and unknown-code rows."""
    return tariffs.tariff_optimisation_kpis(_lookup(spark, source_dir))


def tariff_optimisation_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level tariff view: origin, destination, code, duty, availability, saving."""
    return tariffs.tariff_optimisation_detail(_lookup(spark, source_dir))


def fta_savings_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both saving totals side by side: scheme-based potential saving and
    tariff-master unclaimed saving (they answer different questions)."""
    x = _x(spark, source_dir)
    eligibility = fta.fta_eligibility(costs.landed_cost(x.shipment_costs, x.trading), x.logistics)
    lookup = tariffs.tariff_lookup(x.trading, x.product_master, x.logistics, x.mfn_rates, x.fta_rates)
    return fta.savings_summary(eligibility, lookup)


# Trade risk score.


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    factors = risk.risk_factors(
        x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions
    )
    return risk.scored_risk(factors)


def risk_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading rows with the score inputs looked up; unmatched rows are kept."""
    x = _x(spark, source_dir)
    return risk.risk_factors(x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions)


def risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 0 to 7 point trade risk score of each shipment row."""
    return risk.risk_score(_scored(spark, source_dir))


def rag_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red/Amber/Green band of each scored shipment row."""
    return risk.rag_band(_scored(spark, source_dir))


def rag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per band, always all three bands in Green, Amber, Red order."""
    return risk.rag_distribution(_scored(spark, source_dir))


def high_risk_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Red rows of the risk detail."""
    return risk.high_risk_shipments(_scored(spark, source_dir))


def high_risk_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight counterparty names with the most Red-band shipment rows."""
    return risk.high_risk_counterparties(_scored(spark, source_dir))


def high_risk_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red rows per product for every product with one; no limit."""
    return risk.high_risk_products(_scored(spark, source_dir))


def high_risk_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight discharge ports with the most Red-band shipment rows."""
    return risk.high_risk_ports(_scored(spark, source_dir))


def near_limit_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk positions at or above 80% limit utilisation, counted on the positions themselves."""
    return risk.near_limit_contracts(_x(spark, source_dir).risk_positions)


def risk_score_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level risk record: keys, counterparty, product, port, score and band."""
    return risk.risk_score_detail(_scored(spark, source_dir))


def risk_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored rows, Red rows and near-limit positions in one row."""
    x = _x(spark, source_dir)
    factors = risk.risk_factors(
        x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions
    )
    return risk.risk_kpis(risk.scored_risk(factors), x.risk_positions)


# Business rules.


def invoice_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice value recomputed as quantity times unit price, beside the amount on file."""
    return rules.invoice_value_check(_x(spark, source_dir).trading)


def document_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing core documents per logistics row and the stage-gate range and status they imply."""
    return rules.document_readiness(_x(spark, source_dir).logistics)


def logistics_status_derivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP status, BL flag and certificate applicability implied by a trading row."""
    return rules.logistics_status_derivation(_x(spark, source_dir).trading)


def limit_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilisation recomputed for positions of contracts with an open trading row, capped at 140%."""
    x = _x(spark, source_dir)
    return rules.limit_utilisation(x.risk_positions, x.trading)


def fta_scheme_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The preferential scheme for each trading row's origin and destination, or 'None'."""
    x = _x(spark, source_dir)
    return rules.fta_scheme_assignment(x.trading, x.fta_rates)


# Validation and current state.


def latest_shipment_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently extracted row of each shipment, all columns unchanged."""
    return validation.latest_shipment_versions(_x(spark, source_dir).trading)


def counterparty_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparty ids seen with more than one exact (name, broker) spelling."""
    return validation.counterparty_name_variants(_x(spark, source_dir).trading)


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present date texts that are not valid ``yyyy-MM-dd`` dates, per column."""
    x = _x(spark, source_dir)
    return validation.date_parse_failures(x.trading, x.product_master)


def repeated_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact repeat rows of each keyed extract."""
    x = _x(spark, source_dir)
    return validation.repeated_key_counts(
        [
            ("trading", "shipment_id", x.trading),
            ("logistics", "shipment_id", x.logistics),
            ("shipment_costs", "shipment_id", x.shipment_costs),
            ("risk_positions", "contract_ref", x.risk_positions),
            ("product_master", "material_code", x.product_master),
        ]
    )


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows per relationship between the extracts, as anti joins."""
    x = _x(spark, source_dir)
    return validation.unmatched_keys(x.trading, x.logistics, x.shipment_costs, x.risk_positions, x.product_master)


# Approximate answers for very large extracts.


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct contracts, counterparties and products traded."""
    return approximate.approx_distinct_counts(_x(spark, source_dir).trading)


def approx_lc_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the LC-minus-BL lag in days."""
    return approximate.approx_lc_lag_quantiles(_shipment(spark, source_dir))


# Scorecard.


def kpi_scorecard(
    spark: SparkSession, source_dir: str, cutoffs: list[scorecard.Cutoff] | None = None
) -> DataFrame:
    """One headline KPI per report rated On Target, Watch or At Risk against
    ``cutoffs``, by default the example ones. Each KPI is computed from only the
    inputs it needs."""
    x = _x(spark, source_dir)
    landed = costs.landed_cost(x.shipment_costs, x.trading)
    product_hs = silver.silver_product_hs(x.product_master)
    scored = risk.scored_risk(risk.risk_factors(x.trading, x.logistics, product_hs, x.risk_positions))
    risk_counts = scored.agg(
        F.count(F.lit(1)).alias("scored_shipments"),
        F.count_if(F.col("rag") == "Red").alias("high_risk_shipment_count"),
    )
    headlines = scorecard.headline_kpis(
        documents.document_completion_pct(x.logistics),
        shipments.missing_bl_summary(silver.silver_shipment(x.trading)),
        classification.hs_coverage_kpis(product_hs),
        costs.duty_exposure_kpis(landed),
        fta.fta_coo_kpis(fta.fta_eligibility(landed, x.logistics)),
        risk_counts,
    )
    return scorecard.kpi_scorecard(headlines, cutoffs)


# Further monitoring views.


def monthly_rag_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red/Amber/Green counts and Red share per shipment month."""
    x = _x(spark, source_dir)
    factors = risk.risk_factors(
        x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions, carry=["shipment_month"]
    )
    return risk.monthly_rag_trend(risk.scored_risk(factors))


def expired_hs_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows shipped after their product's HS code expired."""
    x = _x(spark, source_dir)
    return classification.expired_hs_in_use(x.trading, x.product_master)


def counterparty_limit_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract value and risk-limit use per counterparty id."""
    x = _x(spark, source_dir)
    return risk.counterparty_limit_exposure(x.trading, x.risk_positions)


def document_backlog_by_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing core customs documents per stage gate."""
    return documents.document_backlog_by_gate(_x(spark, source_dir).logistics)


def duty_exposure_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed cost and freight-plus-duty burden per shipment month."""
    x = _x(spark, source_dir)
    return costs.duty_exposure_by_month(costs.landed_cost(x.shipment_costs, x.trading, carry=["shipment_month"]))


def lc_backdating_by_counterparty(spark: SparkSession, source_dir: str) -> DataFrame:
    """LC backdating counts and share per counterparty name."""
    return shipments.lc_backdating_by_counterparty(_x(spark, source_dir).trading)


def coo_gap_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unclaimed preferential saving for lack of a certificate, per lane."""
    return tariffs.coo_gap_by_lane(_lookup(spark, source_dir))


def risk_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and Red rows per score point."""
    return risk.risk_score_drivers(_scored(spark, source_dir))


def stage_gate_waiting_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waits at each stage gate and the entries still open there."""
    return timelines.stage_gate_waiting_times(_x(spark, source_dir).table("stage_gate_events"))


def shipment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each shipment was open, fulfilled or cancelled."""
    return timelines.shipment_status_history(_x(spark, source_dir).trading)


def lc_validity_check(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 8, 6)) -> DataFrame:
    """Missing and expired letters of credit per shipment row on LC terms."""
    x = _x(spark, source_dir)
    return credits.lc_validity_check(x.trading, x.table("letters_of_credit"), as_of)


def cross_system_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disagreements between trading and the logistics, cost and risk systems."""
    x = _x(spark, source_dir)
    return reconciliation.cross_system_reconciliation(x.trading, x.logistics, x.shipment_costs, x.risk_positions)


def hs_reclassification_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the latest HS code change of each product did to its duty."""
    x = _x(spark, source_dir)
    return reclassification.hs_reclassification_impact(
        x.trading, x.product_master, x.table("hs_reclassifications"), x.mfn_rates, x.fta_rates
    )


def duty_at_shipping_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duty per shipment row at the HS code and rate of its shipping date, and at today's."""
    x = _x(spark, source_dir)
    return validity.duty_at_shipping_date(
        x.trading, x.product_master, x.table("hs_reclassifications"), x.mfn_rates, x.table("mfn_rate_changes")
    )


def stage_gate_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage gates that shipments skipped, repeated or went back to."""
    return timelines.stage_gate_conformance(_x(spark, source_dir).table("stage_gate_events"))


def credit_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a counterparty's unpaid invoices exceeded its credit limit."""
    x = _x(spark, source_dir)
    return limits.credit_limit_breaches(validation.latest_shipment_versions(x.trading), x.table("counterparty_limits"))


def counterparty_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparty records that describe the same firm. Groups are found in rounds,
    which run when this is called."""
    return resolution.counterparty_resolution(_x(spark, source_dir).table("counterparty_records"))


def restricted_party_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparties that resemble a restricted party, and what was shipped to them
    while it was listed. Similar names are searched when this is called."""
    x = _x(spark, source_dir)
    return screening.restricted_party_screening(x.table("counterparty_records"), x.table("restricted_parties"), x.trading)


def origin_qualification(spark: SparkSession, source_dir: str, home: str = "Varnesia", threshold: float = 40.0) -> DataFrame:
    """Which products qualify as made in ``home`` through all levels of their recipes,
    and the trading rows that claim it. Recipes are followed when this is called."""
    x = _x(spark, source_dir)
    return origin.origin_qualification(x.table("product_specs"), x.trading, home, threshold)


def hs_code_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """An HS code for every product, learned from published rulings, next to the code on file."""
    x = _x(spark, source_dir)
    return suggestions.hs_code_suggestion(x.table("tariff_rulings"), x.table("product_specs"), x.product_master)


def sailing_forecast(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """When each shipment under way at ``cutoff`` will pass the last stage gate, and when it did."""
    return forecasts.sailing_forecast(_x(spark, source_dir).table("stage_gate_events"), cutoff)
