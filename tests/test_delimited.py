"""Loading delimited text: every value arrives, or its record is set aside. The
damaged records are made up for the test."""

import os

import pytest

from tradelens.schemas import LOGISTICS, TRADING
from tradelens.sources.delimited import load_delimited


def deliver(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_texts_arrive_unchanged_and_tokens_are_null(spark, scratch):
    text = 'shipment_id,vessel,load_port,quantity_mt,status\nS1," MV ""Ä"", 2\t",a\\b,1.0E-5,N/A\nS2,"two\r\nlines\n",,NaN,""\n'
    loaded = load_delimited(spark, deliver(f"{scratch}/in", {"a.csv": text}), "trading")
    rows = {r["shipment_id"]: r.asDict() for r in loaded.rows.collect()}
    assert loaded.rows.schema.fieldNames() == TRADING.fieldNames()
    assert (rows["S1"]["vessel"], rows["S1"]["load_port"], rows["S1"]["quantity_mt"], rows["S1"]["status"]) == (' MV "Ä", 2\t', "a\\b", 1e-5, None)
    assert (rows["S2"]["vessel"], rows["S2"]["load_port"], rows["S2"]["quantity_mt"], rows["S2"]["status"]) == ("two\r\nlines\n", None, None, None)
    assert rows["S1"]["extracted_at"] is None
    assert loaded.quarantined.count() == 0


def test_each_file_orders_its_own_columns(spark, scratch):
    files = {
        "a b%1.csv": "shipment_id,status,quantity_mt\nS1,Open,1\n",
        "b.csv": '﻿"quantity_mt","remark","shipment_id"\n2,"new, unknown",S2\n',
        "c.csv": "shipment_id,status,quantity_mt\nS3,Open,3\n",
    }
    loaded = load_delimited(spark, deliver(f"{scratch}/in", files), "trading")
    assert sorted((r["shipment_id"], r["status"], r["quantity_mt"]) for r in loaded.rows.collect()) == [("S1", "Open", 1), ("S2", None, 2), ("S3", "Open", 3)]
    assert loaded.quarantined.count() == 0


def test_records_that_do_not_fit_are_set_aside(spark, scratch):
    text = (
        "shipment_id,quantity_mt,price_usd_per_mt,extracted_at\n"
        'S1,"1,000",5,\nS2,12d,abc,\nS3,1,2\nS4,1,2,,9\nS5,1,2,2026-01-05 10:00:00\nS6,1,2,soon\n'
    )
    loaded = load_delimited(spark, deliver(f"{scratch}/in", {"a.csv": text}), "trading")
    assert [r["shipment_id"] for r in loaded.rows.collect()] == ["S5"]
    found = {r["fields"][0]["text"]: r["faults"] for r in loaded.quarantined.collect()}
    width = ["number of fields"]
    assert found == {"S1": ["quantity_mt"], "S2": ["quantity_mt", "price_usd_per_mt"], "S3": width, "S4": width, "S6": ["extracted_at"]}
    counts = {r["column_name"]: r["records"] for r in loaded.faults().collect()}
    assert counts == {"quantity_mt": 2, "price_usd_per_mt": 1, "number of fields": 2, "extracted_at": 1}
    assert loaded.rows.count() == 1


def test_logistics_keeps_blank_and_not_applicable(spark, scratch):
    text = 'shipment_id;k2_flag;loi_flag;stage_gate;ocr_confidence_pct\nS1;N/A;"";;97.5\n'
    loaded = load_delimited(spark, deliver(f"{scratch}/in", {"a.csv": text}), "logistics", sep=";")
    row = loaded.rows.first()
    assert (row["k2_flag"], row["loi_flag"], row["stage_gate"], row["ocr_confidence_pct"]) == ("N/A", "", None, 97.5)
    assert loaded.rows.schema.fieldNames() == LOGISTICS.fieldNames()


def test_files_without_a_header_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="header"):
        load_delimited(spark, deliver(f"{scratch}/in", {"a.csv": "1,2\n"}), "trading")
