"""Restricted parties, rules of origin, suggested codes and forecasts. All rows are made up."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tests.builders import frame
from tests.conftest import data_dir
from tradelens.operators import forecasts, origin, screening, suggestions
from tradelens.plans import queries

HOME = "Varnesia"


def runs(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similar_texts_match_all_pairs(spark, threshold):
    draw = random.Random(5)
    words = ["".join(draw.choice("abc") for _ in range(draw.randrange(1, 9))) for _ in range(160)]
    sides = words[:90] + ["ab", ""], words[60:] + ["ab", ""]
    found = screening.similar_texts(*[spark.createDataFrame([(w,) for w in [*s, None]], "t string") for s in sides], threshold).collect()
    want = {}
    for a in sides[0]:
        for b in sides[1]:
            both = runs(a) | runs(b)
            if both and len(runs(a) & runs(b)) / len(both) >= threshold:
                want[a, b] = len(runs(a) & runs(b)) / len(both)
    assert {(r["left"], r["right"]): r["similarity"] for r in found} == want
    assert len(found) == len(want)


def test_full_comparison_comes_after_the_cheap_filters(spark):
    texts = spark.createDataFrame([("abel trading",), ("able trading",)], "t string")
    plan = screening.similar_texts(texts, texts, 0.7)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    joins = [line for line in plan if "Join Inner" in line]
    assert joins and not any("array_intersect" in line for line in joins)


def test_shipments_count_only_while_a_party_is_listed(spark):
    records = frame(spark, "counterparty_records", [
        {"record_id": "1", "counterparty_id": "C1", "name": "Abel Trading Ltd.", "country": "X"},
        {"record_id": "2", "counterparty_id": "C1", "name": "ABLE TRADING LTD", "country": None},
        {"record_id": "3", "counterparty_id": "C2", "name": "Abel Trading Ltd", "country": "Y"},
        {"record_id": "4", "counterparty_id": None, "name": "Abel Trading Ltd", "country": "X"},
    ])
    parties = frame(spark, "restricted_parties", [
        {"entry_id": "E1", "names": ["nobody", None, "ltd, trading abel"], "country": "X", "listed_on": "2026-01-10", "delisted_on": " 2026-01-20 "},
        {"entry_id": "E2", "names": ["Abel Trading Ltd"], "country": None, "listed_on": "soon"},
        {"entry_id": "E3", "names": None, "country": None, "listed_on": "2026-01-10"},
    ])
    days = [("A", "2026-01-09"), ("B", "2026-01-10"), ("B", "2026-01-11"), ("C", "2026-01-19"), ("D", "2026-01-20"), ("E", "TBC")]
    trading = frame(spark, "trading", [{"counterparty_id": "C1", "shipment_id": s, "bl_date": d} for s, d in days])
    found = screening.restricted_party_screening(records, parties, trading).collect()
    assert sorted(map(tuple, found)) == [("C1", "E1", 1.0, 2), ("C1", "E2", 1.0, 0), ("C2", "E2", 1.0, 0)]


def percentages(specs):
    """Originating percentage of every product by following its recipe."""
    recipes, found = {s["material_code"]: s for s in specs}, {}

    def amount(v):
        return v if v is not None and v == v else 0.0

    def share(code, above):
        if code in above:
            return None
        if code not in found:
            recipe = recipes[code]
            own = total = amount(recipe["processing_cost_usd_per_mt"])
            for part in recipe["components"] or []:
                if part is None:
                    continue
                cost = amount(part["cost_usd_per_mt"])
                inner = share(part["material_code"], above | {code}) if part["material_code"] in recipes else float(part["country_of_origin"] == HOME)
                total += cost
                own = None if own is None or inner is None else own + cost * inner
            result = own / total if own is not None and total else None
            if above and result is None:
                return None  # may hold only below a circle; asked again from the top
            found[code] = result
        return found[code]

    return {code: share(code, frozenset()) for code in recipes}


def check_origin(specs, result):
    want = percentages([r.asDict(recursive=True) for r in specs.collect()])
    got = {r["material_code"]: r["originating_pct"] for r in result.collect()}
    assert got.keys() == want.keys()
    for code, value in want.items():
        assert got[code] == (None if value is None else pytest.approx(100 * value, abs=6e-5)), code


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_origin_matches_a_walk_through_the_recipes(spark, folder):
    source = os.path.join(data_dir(), folder)
    check_origin(spark.read.parquet(f"{source}/product_specs.parquet"), queries.origin_qualification(spark, source))


def test_origin_of_circles_empty_recipes_and_deep_chains(spark):
    def part(code=None, cost=10.0, country=None):
        return (code, cost, country)

    recipes = {
        "free": (0.0, None), "plain": (5.0, []), "home": (0.0, [part(country=HOME), part(country=HOME.upper())]), "null cost": (float("nan"), [part(cost=None), part("plain")]),
        "self": (1.0, [part("self")]), "a": (1.0, [part("b")]), "b": (1.0, [part("a"), part("plain")]), "holds a": (1.0, [part("a"), part(country=HOME)]),
        "holds free": (1.0, [part("free", 0.0)]), "unlisted": (0.0, [part("elsewhere", 30.0, HOME), part("home"), None]),
    } | {f"level {i}": (1.0, [part(f"level {i - 1}"), part("home")] if i else [part(country="Y")]) for i in range(12)}
    specs = frame(spark, "product_specs", [{"material_code": c, "processing_cost_usd_per_mt": p, "components": parts} for c, (p, parts) in recipes.items()])
    trading = frame(spark, "trading", [{"material_code": "home", "country_of_origin": c} for c in (HOME, HOME, "Y", None)])
    result = origin.origin_qualification(specs, trading, HOME, 50.0)
    check_origin(specs, result)
    rows = {r["material_code"]: tuple(r)[1:] for r in result.collect()}
    assert rows["home"] == (50.0, True, 2)
    assert [rows[c] for c in ("self", "a", "b", "holds a", "free", "holds free")] == [(None, False, 0)] * 6
    assert rows["unlisted"] == (87.5, True, 0)


def test_codes_follow_the_words_of_rulings(spark):
    described = [("red wool scarf grade a", "61.10"), ("wool hat grade a", "61.10"), ("steel bolt grade a", "73.20"), ("steel nut bulk", "73.20"), ("steel pipe", "73.20"), (None, "99.00")]
    rulings = frame(spark, "tariff_rulings", [{"ruling_id": str(i), "goods_description": d, "hs_code": c} for i, (d, c) in enumerate(described)])
    products = {"A": "Blue WOOL coat", "B": "blue wool coat", "C": "steel", "D": "plum", "E": "12-5", "F": None, "G": ""}
    specs = frame(spark, "product_specs", [{"material_code": m, "description": d} for m, d in products.items()])
    master = frame(spark, "product_master", [{"material_code": "A", "commodity_code_hs": "61.10"}, {"material_code": "B", "commodity_code_hs": "NA"}])
    found = {r["material_code"]: r for r in suggestions.hs_code_suggestion(rulings, specs, master).collect()}
    assert {m: r["suggested_hs_code"] for m, r in found.items()} == {"A": "61.10", "B": "61.10", "C": "73.20", "D": "73.20", "E": None, "F": None, "G": None}
    assert found["A"]["confidence"] == found["B"]["confidence"] > found["D"]["confidence"] == 0.5
    assert [found[m]["current_hs_code"] for m in "AB"] == ["61.10", None]
    assert all(found[m]["confidence"] is None for m in "EFG")


def test_codes_agree_with_those_on_file(spark):
    source = os.path.join(data_dir(), "sf0.1")
    known = {r["hs_code"] for r in spark.read.parquet(f"{source}/tariff_rulings.parquet").select("hs_code").distinct().collect()}
    rows = [r for r in queries.hs_code_suggestion(spark, source).collect() if r["suggested_hs_code"] and r["current_hs_code"] in known]
    assert sum(r["suggested_hs_code"] == r["current_hs_code"] for r in rows) >= 0.9 * len(rows) > 1000


def test_forecast_is_the_median_of_waits_that_lasted_as_long(spark):
    start = dt.datetime(2026, 1, 1)

    def entered(shipment, gate, day):
        return {"shipment_id": shipment, "stage_gate": gate, "entered_at": start + dt.timedelta(days=day)}

    rows = [e for i, wait in enumerate((2, 4, 10, 20, 30)) for e in (entered(f"past{i}", "SG9", 0), entered(f"past{i}", "SG10", wait))]
    rows += [entered("new", "SG9", 39), entered("new", "SG10", 45), entered("new", "SG10", 44), entered("waiting", "SG9", 25), entered("stuck", "SG9", 1), entered("lost", "SG3", 39)]
    rows += [entered("later", "SG9", 41), entered("past0", "SG9", 0)]
    found = forecasts.sailing_forecast(frame(spark, "stage_gate_events", rows), dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)).collect()
    days = {r["shipment_id"]: tuple(v and (v - start).days for v in tuple(r)[1:]) for r in found}
    # Of those that waited 15 days or more, the median wait is 25.
    assert days == {"new": (39, 49, 44), "waiting": (25, 50, None), "stuck": (1, 40, None), "lost": (39, 40, None)}


def test_forecast_beats_the_median_wait_per_gate(spark):
    source, cutoff = os.path.join(data_dir(), "sf0.1"), dt.datetime(2026, 3, 1)
    forecast = [r for r in queries.sailing_forecast(spark, source).collect() if r["actual_at"]]
    by_shipment = {}
    for r in spark.read.parquet(f"{source}/stage_gate_events.parquet").where(f"entered_at < '{cutoff}'").distinct().collect():
        by_shipment.setdefault(r["shipment_id"], []).append((r["entered_at"], r["stage_gate"]))
    waits = {}
    for entries in by_shipment.values():
        end = min((t for t, g in entries if g == "SG10"), default=None)
        for t, g in entries:
            if end and t < end:
                waits.setdefault(g, []).append(end - t)
    median = {g: sorted(w)[len(w) // 2] for g, w in waits.items()}
    error = Counter()
    for r in forecast:
        plain = max(cutoff, r["last_entry"] + median[max(by_shipment[r["shipment_id"]])[1]])
        error["plain"] += abs(plain - r["actual_at"]).total_seconds()
        error["forecast"] += abs(r["forecast_at"] - r["actual_at"]).total_seconds()
        assert r["forecast_at"] >= cutoff
    assert len(forecast) > 200 and error["forecast"] < 0.9 * error["plain"]
