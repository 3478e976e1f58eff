"""Voting rules against plain counts and planted accuracies. All texts are made up."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.test_operators import prose
from tradelens.llm.supervision import fit_votes, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, quality string, id string, n_words string"


def figures(text):
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(words) < 20 or 100 * len(inside) > 30 * len(words),
    }


def test_figures_match_plain_counts(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", " ".join("abcdefgh" * 2), "x " * 5000, "é\U0001f600 # | <b>\n\n*\n*\r\n*"]
    texts += [" ".join(draw.choice("abc") for _ in range(draw.randint(1, 60))) for _ in range(40)]
    texts += [prose(1, 40) + " " + prose(2, 30) + "\n" + prose(1, 40), prose(3, 20_000)]
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)] + [(0, "twice", None, None, None)] * 2
    found = judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["id"]:
            expected = figures(texts[r["id"]] or "")
            assert {k: r[k] for k in expected} == expected, texts[r["id"]]


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_accuracies_are_found_without_labels(spark):
    draw = random.Random(5)
    catches = [0.9, 0.6, 0.3]
    rows = []
    for i in range(6000):
        good = i % 5 > 0
        rows.append(tuple((0 if draw.random() < 0.1 else 1) if good else (-1 if draw.random() < c else 1) for c in catches))
    model = fit_votes(spark.createDataFrame(rows, "a int, b int, c int"))
    assert model.good == pytest.approx(0.8, abs=0.03)
    assert [poor[2] for poor in model.among_poor] == pytest.approx(catches, abs=0.08)


def test_labelled_documents_are_told_apart(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("NOT base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    kept = {r["label"]: r["kept"] for r in judged.join(labels, "id").groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05
