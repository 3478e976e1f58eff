"""Score texts with a bigram model held in a log-frequency Bloom filter.

Counts of word pairs are summed over the whole corpus and rounded down to
classes that grow by a quarter. For a pair in class q the filter holds q
entries, (pair, 1) to (pair, q); its class is found by probing for one entry
after the other until one is missing. Words keep their exact counts.

Words and pairs are dealt into buckets by hash. Each bucket has a segment of the
filter with room for all its pairs, so the model grows with the corpus and no
machine holds it whole. Texts are read in groups: a group sends each of its
distinct words and pairs to its bucket once, with the count in training texts,
and gets back what the bucket has found over all groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.text import mix, utf8_texts, word_hashes
from tradelens.session import job_folder

# Lowest count of each class.
CLASS_STARTS = np.unique(np.ceil(1.25 ** np.arange(190)).clip(max=2**60)).astype(np.int64)
PROBES = 4
BITS_PER_ENTRY = 10
# Of weights from 0.05 to 0.8, the one that makes held-out texts likeliest.
PAIR_WEIGHT = 0.4
# What every known word gives up of its count to unknown ones. Below one half, a
# word seen once stays likelier than an unknown one.
DISCOUNT = 0.3
SMOOTHING = 0.1
# Bytes of text for each group of texts and for each bucket of words and pairs.
GROUP_TEXT, BUCKET_TEXT = 1 << 23, 1 << 25
LEAST_PARTS = 64
END, START = np.uint64(0x9D39247E33776D41), np.uint64(0x2AF7398005AAA5C7)
LOW_BITS = np.uint64((1 << 40) - 1)


def _token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and tokens per text."""
    words = [t.lower().split() for t in texts]
    counts = np.array([len(w) + 1 for w in words], np.int64)
    out = np.full(counts.sum(), END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(counts) - 1] = False
    out[inner] = word_hashes([w for own in words for w in own])
    return out, counts


def _pair_hashes(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it, and the one before it."""
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(counts)[:-1]] = START
    return mix(mix(before) + tokens), before


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(CLASS_STARTS, counts, side="right")


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Order that sorts hashes by bucket, the buckets present, and their slices."""
    bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    return order, present.astype(np.int64), [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _positions(hashes: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """Bit of an entry in a segment of ``size`` bits."""
    return mix((hashes & LOW_BITS) + (np.uint64(level * PROBES + probe + 1) << np.uint64(41))) % np.uint64(size)


@dataclass(frozen=True)
class FilterSegment:
    """The part of the filter that holds the pairs of one bucket."""

    bits: np.ndarray

    @classmethod
    def filled(cls, hashes: np.ndarray, counts: np.ndarray) -> FilterSegment:
        """A segment with all entries of the given pairs, as large as they need."""
        classes = _classes(counts)
        bits = np.zeros(max(64, int(classes.sum()) * BITS_PER_ENTRY), bool)
        for level in range(1, int(classes.max(initial=0)) + 1):
            hashes, classes = hashes[classes >= level], classes[classes >= level]
            for probe in range(PROBES):
                bits[_positions(hashes, level, probe, len(bits))] = True
        return cls(bits)

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """Class of every pair; 0 if it is not there."""
        out = np.zeros(len(hashes), np.uint8)
        active, level = np.arange(len(hashes)), 0
        while len(active):
            level += 1
            for probe in range(PROBES):
                active = active[self.bits[_positions(hashes[active], level, probe, len(self.bits))]]
            out[active] = level
        return out


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count(grouped: DataFrame, buckets: int) -> DataFrame:
    """What each group's words and pairs have as counts over all training texts.

    A row has the words or the pairs of one ``text_group`` in one ``bucket``:
    ``found`` holds exact counts of words or classes of pairs, in the order of
    ``_by_bucket``. One row of a bucket also has its ``tokens`` and ``distinct``
    words.
    """

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens, sizes = _token_hashes(utf8_texts(table.column("text")))
        trained = np.repeat(table.column("trained").to_numpy(), sizes)
        out = []
        for is_pair, hashes in ((False, tokens), (True, _pair_hashes(tokens, sizes)[0])):
            keys, at = np.unique(hashes, return_inverse=True)
            order, present, parts = _by_bucket(keys, buckets)
            counts = np.bincount(at, trained, len(keys))[order].astype(np.uint32)
            # Pairs travel with five bytes of their hash; the bucket has the rest.
            packed = np.ascontiguousarray(keys[order].view(np.uint8).reshape(-1, 8)[:, : 5 if is_pair else 8])
            out += [(key[0].as_py(), b, is_pair, packed[p].tobytes(), counts[p].tobytes()) for b, p in zip(present.tolist(), parts, strict=True)]
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
        names = ["text_group", "bucket", "pairs", "hashes", "counts"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        is_pair = key[1].as_py()
        packed = _joined(table.column("hashes"), np.uint8).reshape(-1, 5 if is_pair else 8)
        wide = np.zeros((len(packed), 8), np.uint8)
        wide[:, : packed.shape[1]] = packed
        keys, at = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
        counts = np.bincount(at, _joined(table.column("counts"), np.uint32), len(keys)).astype(np.int64)
        seen = counts > 0
        found = (FilterSegment.filled(keys[seen], counts[seen]).classes(keys) if is_pair else counts)[at]
        ends = np.cumsum([len(c) // 4 for c in table.column("counts").to_pylist()])
        totals = [0, 0] if is_pair else [int(counts.sum()), int(seen.sum())]
        rest = [None] * (len(table) - 1)
        return pa.table(
            {
                **{c: table.column(c) for c in ("text_group", "bucket", "pairs")},
                "found": pa.array([f.tobytes() for f in np.split(found, ends[:-1])], pa.binary()),
                **{c: pa.array([t, *rest], pa.int64()) for c, t in zip(("tokens", "distinct"), totals, strict=True)},
            }
        )

    sent = grouped.groupBy("text_group").applyInArrow(send, "text_group long, bucket long, pairs boolean, hashes binary, counts binary")
    schema = "text_group long, bucket long, pairs boolean, found binary, tokens long, distinct long"
    return sent.groupBy("bucket", "pairs").applyInArrow(add, schema)


@dataclass(frozen=True)
class Totals:
    """Tokens and distinct words in all training texts."""

    tokens: int
    distinct: int
    pair_weight: float = PAIR_WEIGHT

    def token_scores(self, words: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """log10 probability of tokens after the ones before them, given the
        counts of both and the class of the pair.

        There are taken to be as many unknown words as known ones, and they share
        what the known ones give up. Pairs add to the words' own probabilities.
        """
        middle = np.concatenate([[0.0], np.sqrt(CLASS_STARTS[:-1] * (CLASS_STARTS[1:] - 1.0)), [2.0**60]])
        single = np.where(words > 0, words - DISCOUNT, DISCOUNT) / max(self.tokens, 1)
        together = middle[pairs]
        context = np.maximum(before, together)
        pair = np.divide(together, context, out=np.zeros(len(words)), where=context > 0)
        return np.log10(self.pair_weight * pair + (1 - self.pair_weight) * single)


def _found(hashes: np.ndarray, answers: pa.Table, is_pair: bool, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, what their buckets found for them, and the place of
    every hash among them."""
    keys, at = np.unique(hashes, return_inverse=True)
    own = answers.filter(pa.array([p == is_pair for p in answers.column("pairs").to_pylist()], pa.bool_())).sort_by("bucket")
    values = _joined(own.column("found"), np.uint8 if is_pair else np.int64)
    if len(values) != len(keys):
        raise ValueError("the documents changed between two reads; write them to a table first")
    out = np.empty_like(values)
    out[_by_bucket(keys, buckets)[0]] = values
    return keys, out, at


def score_texts(documents: DataFrame, trained: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of all documents under a model of those where ``trained`` is true.

    Returns ``id``, ``trained``, ``n_tokens`` (words in lower case and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (sum
    of log10((c + 0.1) / (N + 0.1 (V + 1))) from exact counts) and ``score``, the
    model's log10 probability of the text. A null text counts as empty. With no
    training text, every token is unknown. Equal rows each get a row. The
    documents are read more than once and must be the same each time.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    narrow = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"), text.alias("text"))
    size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = max(LEAST_PARTS, size // GROUP_TEXT), max(LEAST_PARTS, size // BUCKET_TEXT)
    grouped = narrow.withColumn("text_group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("long"))

    path = job_folder(spark, "language-model", fresh=True)
    counted = _count(grouped, buckets)
    counted.write.parquet(path)
    counts = spark.read.schema(counted.schema).parquet(path)
    totals = Totals(*counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct")]).first())
    smoothed = np.log10(totals.tokens + SMOOTHING * (totals.distinct + 1))

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = _token_hashes(utf8_texts(own.column("text")))
        hashes, before = _pair_hashes(tokens, sizes)
        words, seen, at = _found(tokens, answers, False, buckets)
        _, classes, pair_at = _found(hashes, answers, True, buckets)
        # Each text starts once, and ends once.
        previous = np.where(before == START, seen[np.searchsorted(words, END)], np.roll(seen[at], 1))
        seen = seen[at]
        values = (seen > 0).astype(np.int64), np.log10(seen + SMOOTHING) - smoothed, totals.token_scores(seen, previous, classes[pair_at])
        sums = [np.add.reduceat(v, np.cumsum(sizes) - sizes) for v in values]
        columns = [own.column("id"), own.column("trained"), pa.array(sizes), *map(pa.array, sums)]
        return pa.table(columns, ["id", "trained", "n_tokens", "n_known", "base_score", "score"])

    answers = counts.select("text_group", "bucket", "pairs", "found")
    schema = "id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
    scored = grouped.groupBy("text_group").cogroup(answers.groupBy("text_group")).applyInArrow(score, schema)
    train_tokens = F.lit(totals.tokens).cast("long").alias("train_tokens")
    return scored.select("id", "trained", "n_tokens", "n_known", train_tokens, "base_score", "score")
