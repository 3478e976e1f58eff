"""Hand-worked histories of codes, gates, groups and limits. All rows are made up."""

import contextlib
import datetime as dt
import io
import random
import statistics

import pytest

from tests.builders import frame
from tradelens.operators import groups, limits, medians, resolution, timelines, validity
from tradelens.streaming import overdue, upsert

DAY = dt.date


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_duty_uses_the_code_and_rate_of_the_shipping_date(spark):
    shipped = [("S1", "2026-01-31"), ("S2", "2026-02-01"), ("S3", " 2026-03-01 "), ("S4", "TBC"), ("S5", "2026-05-01")]
    trading = [{"shipment_id": s, "bl_date": d, "material_code": "M1", "discharge_port_country": "X", "invoice_amount_usd": 1000.0} for s, d in shipped]
    trading.append({"shipment_id": "S6", "bl_date": "2026-01-01", "material_code": "M2", "discharge_port_country": "X", "invoice_amount_usd": 1000.0})
    found = validity.duty_at_shipping_date(
        frame(spark, "trading", trading),
        frame(spark, "product_master", [
            {"material_code": "M1", "commodity_code_hs": "3.00", "reclassification_date": "2026-03-01"},
            {"material_code": "M2", "commodity_code_hs": "3.00", "reclassification_date": "2026-03-01"},
        ]),
        # M1 changed twice: from 1.00 to 2.00 to 3.00. The log lacks M2.
        frame(spark, "hs_reclassifications", [
            {"material_code": "M1", "reclassification_date": "2026-02-01", "previous_hs_code": "1.00"},
            {"material_code": "M1", "reclassification_date": "2026-03-01", "previous_hs_code": "2.00"},
        ]),
        frame(spark, "mfn_rates", [{"destination_country": "X", "hs_code": c, "standard_duty_rate_pct": r} for c, r in (("1.00", 1.0), ("2.00", 2.0), ("3.00", 3.0))]),
        frame(spark, "mfn_rate_changes", [{"destination_country": "X", "hs_code": "3.00", "changed_on": "2026-04-01", "previous_duty_rate_pct": 9.0}]),
    )
    rows = {r["shipment_id"]: (r["hs_code"], r["duty_rate_pct"], r["duty_usd"], r["duty_today_usd"]) for r in found.collect()}
    assert rows == {
        "S1": ("1.00", 1.0, 10.0, 30.0), "S2": ("2.00", 2.0, 20.0, 30.0), "S3": ("3.00", 9.0, 90.0, 30.0),
        "S4": (None, None, None, 30.0), "S5": ("3.00", 3.0, 30.0, 30.0), "S6": (None, None, None, 30.0),
    }


def test_medians_match_a_sort(spark):
    draw = random.Random(3)
    values = {"hot": [draw.choice([5, 10**13, draw.randrange(10**9)]) for _ in range(999)], "": [-3, -70000, 4, 2**40], "one": [7], None: [1, 2]}
    rows = [(g, v) for g, own in values.items() for v in [*own, None]] + [("none", None)]
    found = medians.group_medians(spark.createDataFrame(rows, "g string, v long").repartition(5), "g", "v").collect()
    assert {r["g"]: (r["below"], r["above"]) for r in found} == {g: (statistics.median_low(v), statistics.median_high(v)) for g, v in values.items()}


def test_no_task_sorts_the_values_of_a_group(spark):
    table = spark.createDataFrame([("a", 1)], "g string, v long")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        medians.group_medians(table, "g", "v").explain()
    text = buffer.getvalue()
    assert "percentile" not in text and "collect" not in text
    # Windows run over counts per digit, at most 2^16 a group, never over values.
    assert text.count("Window") and all("digits" in line for line in text.splitlines() if "Window [" in line)


def test_gates_out_of_order(spark):
    entered = [("SG2", 1), ("SG3", 2), ("SG3", 3), ("SG3", 3), ("", 3), ("SG1", 4), ("SG2", 5)]
    events = frame(spark, "stage_gate_events", [{"shipment_id": "S", "stage_gate": g, "entered_at": at(d)} for g, d in entered])
    found = timelines.stage_gate_conformance(events).orderBy("entered_at").collect()
    assert [tuple(r)[2:] for r in found] == [(None, "SG2", "Skipped", 1), ("SG3", "SG3", "Repeated", 0), ("SG3", "SG1", "Backward", 0)]


def test_breaches_follow_exposure_and_limit_by_the_day(spark):
    def invoice(day, terms, amount, status="Open"):
        return {"counterparty_id": "C", "bl_date": day, "payment_terms_id": terms, "invoice_amount_usd": amount, "status": status}

    shipments = [
        invoice("2026-01-01", "TT 10 days", 80.0), invoice("2026-01-05", "LC 3 days", 30.0), invoice("2026-01-20", "TT 2 days", 60.0),
        invoice("2026-01-05", "TT 9 days", 500.0, "Cancelled"), invoice("2026-01-05", "TT", 500.0), invoice("TBC", "TT 9 days", 500.0), invoice("2026-01-05", "TT 9 days", None),
    ]
    credit = [("2026-01-02", 100.0), ("2026-01-07", 75.0), ("2026-01-09", 90.0), ("2026-01-21", 50.0), ("soon", 0.0)]
    found = limits.credit_limit_breaches(
        frame(spark, "trading", shipments), frame(spark, "counterparty_limits", [{"counterparty_id": "C", "valid_from": d, "limit_usd": v} for d, v in credit])
    )
    # 80 and 30 are owed from the 5th to the 7th; on the 8th 80 still exceeds 75.
    assert sorted(map(tuple, found.collect())) == [("C", DAY(2026, 1, 5), DAY(2026, 1, 8), 110.0), ("C", DAY(2026, 1, 21), DAY(2026, 1, 21), 60.0)]


@pytest.mark.parametrize("seed", range(3))
def test_groups_match_a_search(spark, seed):
    draw = random.Random(seed)
    links = [(f"{draw.randrange(150):03}", f"{draw.randrange(150):03}") for _ in range(60 + 30 * seed)]
    links += [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(60)] + [("hub", f"spoke{i}") for i in range(80)] + [(None, "x"), ("y", "y")]
    group = {}
    for a, b in links:
        if a and a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
    found = groups.connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r["node"]: r["group"] for r in found} == {n: min(g) for n, g in group.items()}
    assert len(found) == len(group)


def test_records_of_one_firm(spark):
    names = [("1", "Abel Ltd.", "X", None), ("2", "ABLE LTD", "x.", ""), ("3", "Abe Ltd", "X", "--"), ("4", "Abel Ltd", None, "no 7"), ("5", "Other", "Y", "NO-7"),
             ("6", "Ábel Ltd", "Z", None), ("7", "...", "X", None), ("8", "?", "X", None)]
    records = frame(spark, "counterparty_records", [{"record_id": i, "name": n, "country": c, "registration_no": r} for i, n, c, r in names])
    found = {r["record_id"]: (r["group_id"], r["group_records"]) for r in resolution.counterparty_resolution(records).collect()}
    assert found == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2), "6": ("6", 1), "7": ("7", 1), "8": ("8", 1)}


def test_alerts_are_raised_and_withdrawn_across_restarts(spark, scratch):
    """Files arrive one by one; every step resumes both streams from their state."""

    def deliver(table, rows, number):
        frame(spark, table, rows).write.mode("append").parquet(f"{scratch}/{table}/{number}")

    def alerts():
        found = []
        for table, reduced, newest, schema in (
            ("trading", overdue.reported_deliveries, overdue.first_deliveries, overdue.DELIVERIES),
            ("stage_gate_events", overdue.gate_passages, overdue.standing_and_passage, overdue.PASSAGES),
        ):
            stream = spark.readStream.schema(frame(spark, table, []).schema).option("recursiveFileLookup", True).parquet(f"{scratch}/{table}")
            upsert.run_upsert(reduced(stream), f"{scratch}/state/{table}", f"{scratch}/progress/{table}", newest=newest)
            found.append(upsert.current_shipments(spark, f"{scratch}/state/{table}", newest, schema))
        result = overdue.overdue_completions(*found, dt.timedelta(days=7), at(30))
        return {r["shipment_id"]: r["last_gate"] for r in result.collect()}

    done = {"shipment_id": "S1", "status": "Fulfilled", "extracted_at": at(10)}
    deliver("trading", [done, done | {"shipment_id": "S2"}, done | {"shipment_id": "S3", "status": "Open"}], 1)
    deliver("stage_gate_events", [{"shipment_id": "S1", "stage_gate": "SG9", "entered_at": at(9)}], 1)
    assert alerts() == {"S1": "SG9", "S2": None}
    deliver("stage_gate_events", [{"shipment_id": "S1", "stage_gate": "SG10", "entered_at": at(17)}], 2)  # on the last moment
    deliver("trading", [done | {"shipment_id": "S2", "extracted_at": at(25)}], 2)
    assert alerts() == {"S2": None}
    deliver("trading", [done | {"extracted_at": at(9)}], 3)  # delivered earlier than known: the passage is late now
    assert alerts() == {"S1": "SG10", "S2": None}
