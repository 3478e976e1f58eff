"""Mix sources to target weights.

Every document gets a pseudo-random key from its id. Within a source, documents
are taken in key order until the source's budget of words is spent: whole
epochs first, then the documents before a cut, then part of the document at the
cut. Word counts are summed per source and range of keys, so only the one range
that holds a source's cut is ever sorted; all other documents are decided where
they are read, without a shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.text import WORD_PATTERN, word_count
from tradelens.session import checkpoint_root

# Ranges of keys whose word counts are summed; one range per source is sorted.
KEY_RANGES = 4096
MAX_SOURCES = 100_000


def share_budget(sizes: list[int], weights: list[float], budget: float, max_epochs: float) -> list[float]:
    """Split ``budget`` by weight, none above ``max_epochs`` times its size.

    What a full source cannot take is shared among the others by weight, again
    and again until no source is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_sources = {i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0}
    left = float(budget)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / total >= max_epochs * sizes[i]}
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_sources -= full
    return targets


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating over the sources in their given order."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def _key(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column))


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = cyclic_weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """All documents with a struct column ``mix``: ``size`` and ``source_size``
    in words, the source's ``target``, and the words ``taken``, repeats counted.

    ``weigh`` maps the list of sources, sorted by code point with null last, to
    weights; it may hold at most ``MAX_SOURCES`` sources, since weights are a
    list that a caller sets. The budget is ``budget_share`` of all words. A null
    text has size 0 and takes nothing; a null source is a source of its own.
    Rows with the same id that fall on a cut share what is left there in
    proportion to their sizes. Other columns pass through unchanged, except
    one called ``mix``, which is replaced.
    """
    checkpoint_root(documents.sparkSession)
    key, source = _key(id_column, seed), F.col(source_column)
    bits = KEY_RANGES.bit_length() - 1
    # Shift the signed key so that ranges ascend with it.
    key_range = F.shiftright(key, 64 - bits)
    narrow = documents.select(source.alias("s"), key.alias("k"), key_range.alias("r"), word_count(F.col(text_column)).alias("n"))
    sums = narrow.groupBy("s", "r").agg(F.sum("n").alias("n")).checkpoint()

    totals = sums.groupBy("s").agg(F.sum("n").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row["s"] is None, (row["s"] or "").encode("utf-32-be")))
    sizes = [row["n"] for row in totals]
    targets = share_budget(sizes, weigh([row["s"] for row in totals]), budget_share * sum(sizes), max_epochs)

    plan = []
    for row, size, target in zip(totals, sizes, targets, strict=True):
        words = round(target)
        plan.append((row["s"], size, target, words // size if size else 0, words % size if size else 0))
    spark = documents.sparkSession
    budgets = spark.createDataFrame(plan, "s string, size long, target double, epochs long, rest long")

    # The key range in which each source's remaining words run out, then the key.
    before = F.sum("n").over(Window.partitionBy("s").orderBy("r")) - F.col("n")
    ranges = sums.withColumn("before", before)
    cut_ranges = (
        ranges.alias("a")
        .join(F.broadcast(budgets.alias("b")), F.col("a.s").eqNullSafe(F.col("b.s")))
        .where("before <= rest and rest < before + n")
        .select("b.s", "a.r", (F.col("rest") - F.col("before")).alias("rest"))
    )
    in_cut = narrow.alias("a").join(
        F.broadcast(cut_ranges.alias("b")), F.col("a.s").eqNullSafe(F.col("b.s")) & (F.col("a.r") == F.col("b.r"))
    )
    keys = in_cut.groupBy("b.s", "k", "rest").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("s").orderBy("k")) - F.col("n")
    cuts = {
        row["s"]: (row["k"], row["rest"] - row["before"], row["n"])
        for row in keys.withColumn("before", before).where("before <= rest and rest < before + n").collect()
    }
    rows = [(s, size, target, epochs, *cuts.get(s, (None, 0, 1))) for s, size, target, epochs, _ in plan]
    table = spark.createDataFrame(
        rows, "s string, size long, target double, epochs long, cut long, cut_rest long, cut_size long"
    )

    size = F.col("__size")
    partial = (
        F.when(F.col("b.cut").isNull() | (F.col("__key") > F.col("b.cut")), F.lit(0))
        .when(F.col("__key") < F.col("b.cut"), size)
        .otherwise(F.floor(size.cast("decimal(19,0)") * F.col("b.cut_rest") / F.col("b.cut_size")).cast("long"))
    )
    mixed = F.struct(
        size.alias("size"),
        F.col("b.size").alias("source_size"),
        F.col("b.target").alias("target"),
        (F.col("b.epochs") * size + partial).alias("taken"),
    )
    columns = [F.col(f"a.`{c}`") for c in documents.columns if c != "mix"]
    sized = documents.select("*", word_count(F.col(text_column)).alias("__size"), key.alias("__key"))
    return sized.alias("a").join(F.broadcast(table.alias("b")), source.eqNullSafe(F.col("b.s")), "left").select(
        *columns, mixed.alias("mix")
    )


def repeat_mixed(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents of a mix as training rows: one row per whole epoch and one
    with the first words of a document that is taken in part; documents of
    which nothing is taken are left out. An empty text that is in a source with
    a target stays once, since it costs nothing.
    """
    size, taken = F.col("mix.size"), F.col("mix.taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(F.lit(1)).cast("int")
    part = F.when(size > 0, taken - whole * size).otherwise(F.lit(0)).cast("int")
    lengths = F.concat(
        F.array_repeat(F.lit(-1), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>"))
    )
    # Words with the white space before them, so that the kept part reads as before.
    pieces = F.regexp_extract_all(F.col(text_column), F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    text = F.when(F.col("__words") < 0, F.col(text_column)).otherwise(F.array_join(F.slice(pieces, 1, F.col("__words")), ""))
    exploded = mixed.withColumn("__words", F.explode(lengths))
    return exploded.select(*[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in mixed.columns if c != "mix"])
