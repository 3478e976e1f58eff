"""Quality filtering by rules that vote, without labels.

Each rule calls a document good or poor, or abstains. How often a rule is right is
not known beforehand: expectation-maximisation finds accuracies that fit how the
rules agree with each other. A document is then as good as the votes of reliable
rules make it, instead of having to pass every rule. All of it is column
expressions and aggregates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import job_folder

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``size`` words found twice or more.

    Runs are compared by a 64-bit hash, within one text only.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _once(
            placed,
            lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
        )
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(twice["i"]),
            start,
            lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(size), i - a["last"])).alias("words")),
        )["words"]

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))
    counted = _once(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > size, counted).otherwise(0).cast("long")


def text_statistics(documents: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What the rules look at, per document; a null text is empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(*keep, text.alias("text")).select(
        *keep, "text", F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"), lines.alias("lines")
    )
    before = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    split = split.withColumn("echoes", F.zip_with(F.slice("words", 2, F.size("words")), before, lambda a, b: a == b))

    def count(characters: str) -> Column:
        return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")

    def only(kind: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{kind}]+", "")).cast("long")

    return split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_different"),
        only(r"\p{L}").alias("n_letters"),
        only(r"\p{Lu}").alias("n_capitals"),
        F.size(F.filter("words", lambda w: w.rlike(r"\p{L}"))).cast("long").alias("n_lettered"),
        F.size(F.filter("echoes", lambda e: e)).cast("long").alias("n_echoes"),
        count("!?").alias("n_calls"),
        count(".!?:;,").alias("n_marks"),
    )


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


@dataclass(frozen=True)
class Rule:
    """Poor if the measure is outside ``poor``, good if inside ``good``."""

    name: str
    measure: Column
    good: tuple[float, float]
    poor: tuple[float, float]

    def vote(self) -> Column:
        """1 for good, -1 for poor, 0 to abstain, as it does without a measure."""
        poor = (self.measure < self.poor[0]) | (self.measure > self.poor[1])
        return F.when(poor, -1).when(self.measure.between(*self.good), 1).otherwise(0).cast("tinyint")


def quality_rules() -> list[Rule]:
    """Rules that hold in any language written with an alphabet."""
    return [
        Rule("symbols per word", _share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        Rule("share of capitals", _share("n_capitals", "n_letters"), (0.002, 0.12), (0, 0.25)),
        Rule("share of letters", _share("n_letters", "word_chars"), (0.9, 1), (0.7, 1)),
        Rule("words with a letter", _share("n_lettered", "n_words"), (0.9, 1), (0.8, 1)),
        Rule("characters per word", _share("word_chars", "n_words"), (3.5, 9), (3, 10)),
        Rule("words in repeated runs", _share("n_repeat_words", "n_words"), (0, 0.02), (0, 0.3)),
        Rule("words like the one before", _share("n_echoes", "n_words"), (0, 0.02), (0, 0.1)),
        Rule("repeated lines", _share("n_dup_lines", "n_lines"), (0, 0), (0, 0.3)),
        Rule("calls per word", _share("n_calls", "n_words"), (0, 0.05), (0, 0.2)),
        Rule("marks per word", _share("n_marks", "n_words"), (0.03, 0.3), (0.01, 0.5)),
    ]


VOTES = (1, 0, -1)
# Before any data: chances of a vote for good, of none and of one for poor.
GOOD_START, POOR_START = (0.8, 0.199, 0.001), (0.4, 0.2, 0.4)
# Rules are set so loosely that they call hardly any good document poor. Without
# this bound, only the most frequent kind of poor document would stand apart.
FALSE_ALARMS = 0.001


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and each rule's accuracy among good and among
    poor ones: its chances there of each of ``VOTES``."""

    good: float
    among_good: list[tuple[float, ...]]
    among_poor: list[tuple[float, ...]]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a document is good."""
        weights = [math.log(self.good / (1 - self.good))]
        for good, poor in zip(self.among_good, self.among_poor, strict=True):
            weights += [math.log(g / p) for g, p in zip(good, poor, strict=True)]
        # As one array, new weights do not need newly generated code.
        table = F.array(*[F.lit(w) for w in weights])
        odds = sum((F.get(table, 3 * i + 2 - vote) for i, vote in enumerate(votes)), start=F.get(table, F.lit(0)))
        return 1 / (1 + F.exp(-odds))

    def numbers(self) -> list[float]:
        return [self.good, *(c for rule in self.among_good + self.among_poor for c in rule)]


def _accuracy(counts: list[float], start: tuple[float, ...], alarms: float = 1.0) -> tuple[float, ...]:
    """Chances of each vote, leaning on the start as on one more document, with at
    most ``alarms`` for poor."""
    chances = [(c + s) / (sum(counts) + 1) for c, s in zip(counts, start, strict=True)]
    poor = min(chances[2], alarms)
    return *(c * (1 - poor) / (1 - chances[2]) for c in chances[:2]), poor


def fit_votes(votes: DataFrame, rounds: int = 50, tolerance: float = 1e-4) -> VoteModel:
    """Expectation-maximisation over the columns of ``votes``, one per rule.

    Documents with equal votes are counted first, which leaves at most three to
    the power of the number of rules. Without documents the model stays at its start.
    """
    path = job_folder(votes.sparkSession, "vote-counts", fresh=True)
    votes.groupBy(votes.columns).count().coalesce(1).write.parquet(path)
    counts = votes.sparkSession.read.parquet(path)
    columns = [F.col(c) for c in votes.columns]
    model = VoteModel(0.5, [GOOD_START] * len(columns), [POOR_START] * len(columns))
    kinds = [c == v for c in columns for v in VOTES]

    def summed(weight: Column) -> list[float]:
        return [v or 0.0 for v in counts.withColumn("w", weight).select(F.sum("w"), *[F.sum(F.when(k, F.col("w"))) for k in kinds]).first()]

    every, *cast = summed(F.col("count").cast("double"))
    for _ in range(rounds):
        good, *found = summed(model.probability(columns) * F.col("count"))
        among_good = [found[i : i + 3] for i in range(0, len(found), 3)]
        among_poor = [[c - f for c, f in zip(cast[i : i + 3], found[i : i + 3], strict=True)] for i in range(0, len(found), 3)]
        new = VoteModel((good + 1) / (every + 2), [_accuracy(c, GOOD_START, FALSE_ALARMS) for c in among_good], [_accuracy(c, POOR_START) for c in among_poor])
        moved = max(abs(a - b) for a, b in zip(new.numbers(), model.numbers(), strict=True))
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(
    documents: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text", keep_from: float = 0.5
) -> DataFrame:
    """Statistics, votes and verdict per document.

    ``base_failed`` marks documents of fewer than 20 words or with over 30% of
    their words in repeated runs, which are not kept whatever the rules say.
    Others are kept if ``quality``, the posterior probability of being good, is
    at least ``keep_from``. A null or empty text has no words. Repeated rows each
    get a row; columns besides id and text are neither read nor returned.
    """
    rules = quality_rules() if rules is None else rules
    path = job_folder(documents.sparkSession, "text-statistics", fresh=True)
    statistics = text_statistics(documents.select(F.col(id_column).alias("id"), text_column), text_column, ("id",))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    statistics.withColumn("base_failed", failed).write.parquet(path)
    measured = documents.sparkSession.read.parquet(path)
    votes = {f"vote_{i}": rule.vote() for i, rule in enumerate(rules)}
    model = fit_votes(measured.select(*[v.alias(name) for name, v in votes.items()]))
    judged = measured.withColumns(votes).withColumn("quality", model.probability([F.col(v) for v in votes]))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
