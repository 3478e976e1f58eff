"""Quality scores from gradient-boosted trees over statistics of a document.

The statistics look at characters, words and lines, for the whole text and for
its worst block, so that a stretch of junk shows in a long text. Trees are
grown on histograms of binned values and stored as complete binary trees in
flat arrays; scoring walks all rows of a batch down a tree at once.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.text import utf8_texts

BINS = 64
STATISTICS = 22
BLOCK = 400
# Byte classes: lower case, upper case, digit, white space, sentence marks, other ASCII, beyond ASCII.
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, HIGH = range(7)


def _byte_classes() -> np.ndarray:
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = HIGH
    for class_, members in ((LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (SPACE, [9, 10, 11, 12, 13, 32]), (MARK, b".,;:?'\"-()")):
        table[list(members)] = class_
    return table


BYTE_CLASSES = _byte_classes()


def statistics(text: bytes) -> list[float]:
    """The statistics of one text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    classes = BYTE_CLASSES[np.frombuffer(text, np.uint8)]
    shares = np.bincount(classes, minlength=7) / len(classes)
    starts = np.arange(0, max(1, len(classes) - BLOCK // 2), BLOCK)
    sizes = np.diff(np.append(starts, len(classes)))
    worst = [float((np.add.reduceat(classes == c, starts, dtype=np.int64) / sizes).max()) for c in (UPPER, SYMBOL, DIGIT, HIGH)]

    count = len(words)
    lengths = np.fromiter(map(len, words), np.int64, count)
    different = Counter(words)
    repeats = np.fromiter(map(operator.eq, words, words[1:]), bool, count - 1)
    run = np.add.reduceat(repeats, np.arange(0, len(repeats), 40), dtype=np.int64).max() / 40 if len(repeats) else 0.0
    rows = [r for r in text.split(b"\n") if r.strip()]
    symbols = classes == SYMBOL
    return [
        *shares.tolist(),
        *worst,
        float(np.log1p(count)),
        float(lengths.mean()),
        float(lengths.std()),
        float(np.log1p(lengths.max())),
        len(different) / count,
        max(different.values()) / count,
        float(repeats.mean()) if len(repeats) else 0.0,
        float(run),
        len(set(rows)) / len(rows),
        float(np.log1p(len(text) / len(rows))),
        float((symbols[1:] & symbols[:-1]).mean()) if len(symbols) > 1 else 0.0,
    ]


def _table(texts: list[bytes]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], np.float32).reshape(len(texts), len(statistics(b"")))


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth. Node n of a tree has children 2n+1 and
    2n+2; a row goes right when its value exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, least: float = 2.0, ridge: float = 2.0
) -> Trees:
    """Fit on rows of statistics and 0/1 labels, by second-order boosting of
    the logistic loss. Each node splits at the histogram edge of highest gain."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaves = np.zeros((trees, inner + 1))
    if len(y) < 2 or len(np.unique(y)) < 2:
        return Trees(features, thresholds, leaves, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    slots = binned + np.arange(x.shape[1]) * BINS
    total = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            for n in range((1 << level) - 1, (2 << level) - 1):
                own = np.flatnonzero(node == n)
                if len(own):
                    cells = slots[own].ravel()
                    sums = [
                        np.bincount(cells, np.repeat(v[own], x.shape[1]), x.shape[1] * BINS).reshape(-1, BINS).cumsum(axis=1)
                        for v in (slope, weight)
                    ]
                    (g, h), (all_g, all_h) = sums, (slope[own].sum(), weight[own].sum())
                    gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                    gain[(h < least) | (all_h - h < least)] = 0
                    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                    if gain[feature, cut] > 1e-6 and cut < len(edges[feature]):
                        features[tree, n], thresholds[tree, n] = feature, edges[feature][cut]
                node[own] = 2 * n + 1 + (x[own, features[tree, n]] > thresholds[tree, n])
        leaf = node - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (slope, weight)]
        leaves[tree] = rate * sums[0] / (sums[1] + ridge)
        total += leaves[tree][leaf]
    return Trees(features, thresholds, leaves, start)


def train_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, label_column: str = "quality", id_column: str = "doc_id"
) -> Trees:
    """Fit on at most ``max_rows`` labelled documents, picked by a hash of
    their ids; only their statistics come to the driver. Without labelled
    documents every text scores one half."""
    label = F.col(label_column).cast("int")
    known = labels.where(label.isin(0, 1)).select(id_column, label.alias("__label"))
    known = known.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    chosen = documents.select(id_column, F.col("text").cast("string").alias("text")).join(F.broadcast(known), id_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _table(utf8_texts(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(rows), pa.list_(pa.float32()))], ["id", "label", "x"])

    rows = chosen.select(F.col(id_column).cast("long"), "__label", "text").mapInArrow(measure, "id long, label int, x array<float>").collect()
    rows.sort(key=lambda r: r["id"])
    return fit_trees(np.array([r["x"] for r in rows], np.float32).reshape(len(rows), len(statistics(b""))), np.array([r["label"] for r in rows], float))


def quality_score(model: Trees, text: Column) -> Column:
    """Probability (0 to 1) of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_table(utf8_texts(texts))) if len(texts) else [], pa.float64())

    return score(text)
