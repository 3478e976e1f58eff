"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are alike when they share letters in the same order, also with other
letters between them: the kernel compares all subsequences of three letters
that lie within five places, and gaps weigh less. An insult with inserted
characters or spaced-out letters therefore stays close to its plain form.

Labels mark documents, while an insult is one word of one sentence. Training
takes a toxic document's most suspicious word as the reason for its label and
picks these words anew after each fit. The machine works on similarities to a
few landmark words (the Nyström method); since the kernel is a product of
explicit features, the fitted machine folds into one table with a weight per
subsequence, and scoring a text is a sum of table look-ups.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letter classes: 0 white space, 1-26 a-z, 27-30 letters of other scripts, 31 anything else.
SPACE, OTHER, CLASSES = 0, 31, 32
TOXIC_FROM = 0.3  # scores from here on count as toxic
REACH = 4
STEPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
GAP_WEIGHT = 0.7
LANDMARKS = 256
# Clean words that each fit learns from: a random part, and the hardest of each round.
RANDOM_CLEAN, HARD_CLEAN = 6000, 2000
# A reason is at least this many times as frequent in toxic texts as in clean ones.
MIN_RATIO = 20
CHARS_AT_ONCE = 1 << 20


def _letter_classes() -> np.ndarray:
    """Class of every code point; letters with marks count as their base letter."""
    table = np.full(0x110000, OTHER, np.uint8)
    table[0x250:0x323B0] = 27 + np.arange(0x250, 0x323B0) % 4
    table[0x2000:0x2C00] = OTHER
    for point in range(0x250):
        base = unicodedata.normalize("NFKD", chr(point).lower())[:1]
        if "a" <= base <= "z":
            table[point] = ord(base) - 96
        elif base.isalpha():
            table[point] = 27 + point % 4
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    return table


LETTER_CLASSES = _letter_classes()


def letters(text: str) -> np.ndarray:
    """Classes of a text's characters, with white space at both ends.

    White space between single letters counts as inserted, so that a word
    written with spaces stays one word.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.zeros(len(points) + 2, np.uint8)
    codes[1:-1] = LETTER_CLASSES[points]
    space = codes == SPACE
    alone = np.zeros(len(codes), bool)
    alone[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    codes[1:-1][space[1:-1] & alone[:-2] & alone[2:]] = OTHER
    return codes


def _reach(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin (at the white space before them), and how far each
    place is from the end of its word."""
    ends = np.flatnonzero(codes == SPACE)
    gaps = np.diff(ends)
    return ends, (np.repeat(ends[1:], gaps) - np.arange(ends[-1])).astype(np.int32)


def _norms(size: int) -> np.ndarray:
    """Length of the feature vector of a word by its number of characters."""
    room = np.arange(size)
    squares = sum(GAP_WEIGHT ** (2 * b) * np.maximum(room + 2 - b, 0) for _, b in STEPS)
    return np.sqrt(np.maximum(squares, GAP_WEIGHT**4)).astype(np.float32)


NORMS = _norms(1 << 12)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight of all features, in order of words."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    codes = letters("  ".join(words))
    ends, reach = _reach(codes)
    sizes = np.diff(ends) - 1
    number = np.repeat(np.cumsum(sizes > 0) - 1, sizes + 1)
    norms = np.repeat(NORMS[np.minimum(sizes, len(NORMS) - 1)], sizes + 1)
    wide, other = codes.astype(np.int32), codes == OTHER
    owners, indices, weights = [], [], []
    for a, b in STEPS:
        at = np.flatnonzero(reach >= b)
        at = at[~(other[at] | other[at + a] | other[at + b])]
        owners.append(number[at])
        indices.append(wide[at] << 10 | wide[at + a] << 5 | wide[at + b])
        weights.append(np.float32(GAP_WEIGHT**b) / norms[at])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return tuple(np.concatenate(x)[order] for x in (owners, indices, weights))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every subsequence, and the line from a text's highest word
    score to the log odds of being toxic."""

    weights: np.ndarray
    slope: float
    intercept: float

    def word_scores(self, text: str) -> np.ndarray:
        """Score of each word of a text (empty for a text without words)."""
        codes = letters(text)
        ends, reach = _reach(codes)
        if len(ends) < 2:
            return np.empty(0, np.float32)
        wide = codes.astype(np.int32)
        total = np.zeros(len(reach), np.float32)
        for a, b in STEPS:
            n = len(codes) - b
            if n <= 0:
                continue
            index = wide[:n] << 10 | wide[a : a + n] << 5 | wide[b:]
            found = self.weights[index] * np.float32(GAP_WEIGHT**b)
            n = min(n, len(reach))
            total[:n] += found[:n] * (reach[:n] >= b)
        sizes = np.diff(ends) - 1
        sums = np.add.reduceat(total, ends[:-1])
        return (sums / NORMS[np.minimum(sizes, len(NORMS) - 1)])[sizes > 0]

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """Highest word score of each text; -1 without words."""
        return np.array([max((float(s.max()) for s in map(self.word_scores, _parts(t or "")) if len(s)), default=-1.0) for t in texts])

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.intercept, -30, 30)))


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``CHARS_AT_ONCE``, cut at a space."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE:
        end = text.find(" ", start + CHARS_AT_ONCE)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def _word_sums(features: tuple[np.ndarray, np.ndarray, np.ndarray], table: np.ndarray, count: int) -> np.ndarray:
    """Product of every word's features with a table of weights."""
    owners, indices, weights = features
    return np.bincount(owners, weights * table[indices], count)


def _similarities(features: tuple[np.ndarray, np.ndarray, np.ndarray], words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel between the given words and the landmarks, a column each."""
    owners, indices, weights = features
    starts, ends = np.searchsorted(owners, words), np.searchsorted(owners, words, "right")
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for row, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        out[row] = weights[start:end] @ landmarks[indices[start:end]]
    return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, costs: np.ndarray, steps: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        inside = y * (x @ w) < 1
        active = x[inside] * costs[inside, None]
        new = np.linalg.solve(ridge + active.T @ x[inside], active.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log odds, with targets drawn in by the sizes
    of the classes so that a clean split stays finite."""
    ones, zeros = float(y.sum()), float(len(y) - y.sum())
    target = np.where(y > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-4 * np.eye(2), a.T @ (target - p) - 1e-4 * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def _recurring(words: list[str], members: dict[int, np.ndarray], labels: np.ndarray, size: list[int]) -> np.ndarray:
    """Which words can be reasons: the texts with their first five letters are
    toxic so often that chance explains not one such case among all words."""
    stems, stem_of = np.unique([w[:5] for w in words], return_inverse=True)
    seen = np.zeros((2, len(stems)))
    for i, own in members.items():
        seen[labels[i], np.unique(stem_of[own])] += 1
    needed = np.log(len(stems) + 1) / np.log((size[0] + size[1]) / size[1])
    return ((seen[1] >= needed) & (seen[1] / size[1] >= MIN_RATIO * seen[0] / size[0]))[stem_of]


def fit_toxicity(texts: list[str], toxic: list[int], rounds: int = 4, seed: int = 5) -> ToxicityModel:
    """Fit on texts and their 0/1 labels.

    Every fourth text is kept back to turn scores into probabilities. With only
    one class, the model gives that class's share everywhere.
    """
    labels = np.array(toxic, np.int64)
    table = np.zeros(CLASSES**3, np.float32)
    if len(set(toxic)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(table, 0.0, float(np.log(share / (1 - share))))
    fitted = np.ones(len(texts), bool)
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        fitted[own[3::4]] = False
    bags = [sorted(set(text.lower().split())) for text in texts]
    words = sorted({w for i in np.flatnonzero(fitted) for w in bags[i]})
    number = {w: i for i, w in enumerate(words)}
    members = {i: np.array([number[w] for w in bags[i]], np.int64) for i in np.flatnonzero(fitted).tolist() if bags[i]}
    seen = np.zeros((2, len(words)))
    for i, own in members.items():
        seen[labels[i], own] += 1
    features = word_features(words)

    # Start: how much more often words alike occur in toxic texts than in others.
    size = [max(1, sum(labels[i] == k for i in members)) for k in (0, 1)]
    excess = seen[1] / size[1] - 2 * seen[0] / size[0]
    np.add.at(table, features[1], (features[2] * excess[features[0]]).astype(np.float32))
    score = _word_sums(features, table, len(words)) + excess
    weak = ~_recurring(words, members, labels, size)
    score[weak] = -np.inf
    draw = np.random.default_rng(seed)
    clean = np.flatnonzero((seen[0] > 0) & weak)
    others = draw.choice(clean, min(len(clean), RANDOM_CLEAN), replace=False) if len(clean) else clean
    toxic_bags = [own for i, own in members.items() if labels[i] == 1]
    for _ in range(rounds):
        reasons = np.unique(np.array([own[np.argmax(score[own])] for own in toxic_bags], np.int64))
        reasons = reasons[np.isfinite(score[reasons])]
        if not len(reasons) or not len(clean):
            break
        # Clean words that score highest so far join those of earlier rounds.
        hard = clean[np.argsort(-_word_sums(features, table, len(words))[clean], kind="stable")[:HARD_CLEAN]]
        others = np.union1d(others, hard)
        half = LANDMARKS // 2
        marks = np.concatenate([draw.permutation(reasons)[:half], draw.permutation(others)[:half]])
        chosen = np.concatenate([reasons, others])
        y = np.concatenate([np.ones(len(reasons)), -np.ones(len(others))])

        landmark = np.zeros((CLASSES**3, len(marks)), np.float32)
        for column, mark in enumerate(marks.tolist()):
            own = slice(*np.searchsorted(features[0], [mark, mark + 1]))
            np.add.at(landmark[:, column], features[1][own], features[2][own])
        values, vectors = np.linalg.eigh((landmark.T @ landmark).astype(np.float64))
        kept = values > 1e-6 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        x = _similarities(features, chosen, landmark) @ root
        costs = np.where(y > 0, min(200.0, 2 * len(others) / len(reasons)), 10.0)
        w = _squared_hinge(x, y, costs)
        table = (landmark @ (root @ w[:-1])).astype(np.float32)
        score = _word_sums(features, table, len(words))
        score[weak] = -np.inf
        # A reason that many toxic texts share is a better one.
        score += 0.1 * np.log1p(seen[1])
    model = ToxicityModel(table, 0.0, 0.0)
    kept_back = np.flatnonzero(~fitted)
    if len(set(labels[kept_back].tolist())) < 2:
        kept_back = np.arange(len(texts))
    slope, intercept = _logistic(model.highest([texts[i] for i in kept_back]), labels[kept_back])
    return ToxicityModel(table, slope, intercept)


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    per_class: int,
    max_chars: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` texts of each label for fitting, picked by a hash of
    their ids from all labelled rows with at most ``max_chars`` characters."""
    label = F.col(label_column).cast("int")
    known = labels.where(label.isin(0, 1)).select(id_column, label.alias("label"))
    wanted = [known.where(F.col("label") == k).orderBy(F.xxhash64(id_column), id_column).limit(per_class) for k in (0, 1)]
    texts = documents.where(F.length(text_column) <= max_chars).select(id_column, F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(wanted[0].union(wanted[1])), id_column).select(id_column, "text", "label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return [r["text"] for r in rows], [r["label"] for r in rows]


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(model.highest(texts.to_pylist())))

    return score(text)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 20_000, label_column: str = "toxic"
) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents."""
    return fit_toxicity(*sample_labelled(documents, labels, label_column, per_class, max_chars))
