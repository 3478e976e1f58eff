"""Operators against brute-force Python on random small inputs that mix
nulls, null tokens, blanks, case variants and repeated keys."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame
from tradelens.functions import NULL_TOKENS
from tradelens.operators import risk, silver, validation

FLAG = st.sampled_from(["Y", "N", "N/A", "", None, "y"])
SHIP = st.sampled_from(["S1", "S2", "S3", "S4", ""])
PRODUCT = st.sampled_from(["Alpha", "Beta", "alpha", "Gamma", "N/A", None])
CONTRACT = st.sampled_from(["C1", "C2", "C3", None])
TERMS = st.sampled_from(["LC at sight", "lc 60 days", "TT 30 days", "NULL", None])
LC = st.sampled_from([None, "", " ", "\t", "LC-1", "N/A"])
UTIL = st.sampled_from([None, 79.9, 80.0, 95.0])

trading_rows = st.lists(
    st.fixed_dictionaries(
        {"shipment_id": SHIP, "contract_ref": CONTRACT, "product": PRODUCT, "payment_terms_id": TERMS, "lc_number": LC}
    ),
    min_size=1,
    max_size=12,
)
logistics_rows = st.lists(
    st.fixed_dictionaries(
        {
            "shipment_id": SHIP,
            "k2_flag": FLAG,
            "k2_chit_flag": FLAG,
            "certificate_of_origin_flag": FLAG,
            "bill_of_lading_flag": FLAG,
        }
    ),
    max_size=8,
)
product_rows = st.lists(
    st.fixed_dictionaries(
        {"product": st.sampled_from(["Alpha", "Beta", "Gamma"]), "commodity_code_hs": st.sampled_from(["1000.10", "", None, "NaN"])}
    ),
    max_size=5,
)
position_rows = st.lists(
    st.fixed_dictionaries({"contract_ref": st.sampled_from(["C1", "C2", "C3"]), "limit_utilisation_pct": UTIL}),
    max_size=5,
)


def _clean(v):
    return None if v in NULL_TOKENS else v


def brute_force_scores(trading, logistics, products, positions):
    masters = sorted(((f"M{i}", p) for i, p in enumerate(products)), key=lambda m: m[0])
    first = {}
    for code, p in masters:
        first.setdefault(p["product"], p["commodity_code_hs"] not in NULL_TOKENS and p["commodity_code_hs"] is not None)
    out = Counter()
    for t in trading:
        sid, cref, prod = _clean(t["shipment_id"]), _clean(t["contract_ref"]), _clean(t["product"])
        terms, lc = _clean(t["payment_terms_id"]), _clean(t["lc_number"])
        docs = [d for d in logistics if sid is not None and d["shipment_id"] == sid] or [None]
        limits = [p for p in positions if cref is not None and p["contract_ref"] == cref] or [None]
        for d in docs:
            for p in limits:
                score = 0
                if d is not None:
                    score += sum((d[f] or "") == "N" for f in risk.RISK_DOCUMENT_FLAGS)
                if prod in first and not first[prod]:
                    score += 1
                if terms is not None and "LC" in terms and (lc is None or lc.strip() == ""):
                    score += 1
                if p is not None and p["limit_utilisation_pct"] is not None and p["limit_utilisation_pct"] >= 80:
                    score += 1
                out[(sid, score)] += 1
    return out


@settings(max_examples=15, deadline=None)
@given(trading_rows, logistics_rows, product_rows, position_rows)
def test_risk_score_matches_brute_force(spark, trading, logistics, products, positions):
    masters = [{"material_code": f"M{i}", **p} for i, p in enumerate(products)]
    pos = [{"counterparty_id": "X", "as_of_date": "d", **p} for p in positions]
    tr = [{**t, "shipment_id": t["shipment_id"]} for t in trading]
    factors = risk.risk_factors(
        frame(spark, "trading", tr),
        frame(spark, "logistics", logistics),
        silver.silver_product_hs(frame(spark, "product_master", masters)),
        frame(spark, "risk_positions", pos),
    )
    got = Counter((r.shipment_id, r.risk_score) for r in risk.scored_risk(factors).collect())
    assert got == brute_force_scores(trading, logistics, products, positions)


T0 = dt.datetime(2026, 1, 1)
version_rows = st.lists(
    st.fixed_dictionaries(
        {
            "shipment_id": st.sampled_from(["S1", "S2", "S3"]),
            "status": st.sampled_from(["Open", "Fulfilled", None]),
            "extracted_at": st.integers(0, 3).map(lambda d: T0 + dt.timedelta(days=d)),
        }
    ),
    min_size=1,
    max_size=10,
)


@settings(max_examples=15, deadline=None)
@given(version_rows)
def test_latest_versions_hold_the_newest_extract(spark, rows):
    got = {r.shipment_id: (r.extracted_at, r.status) for r in validation.latest_shipment_versions(frame(spark, "trading", rows)).collect()}
    assert set(got) == {r["shipment_id"] for r in rows}
    for sid, (ts, status) in got.items():
        newest = max(r["extracted_at"] for r in rows if r["shipment_id"] == sid)
        assert ts == newest
        assert status in {r["status"] for r in rows if r["shipment_id"] == sid and r["extracted_at"] == newest}
