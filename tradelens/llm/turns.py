"""Least repair of conversations whose turns are damaged or out of order.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation, or no turn at all. Its turns are kept, given the other
role, deleted or inserted, as cheaply as possible. That is a shortest path over
four states: nothing yet, after a system, a user or an assistant turn.

Long conversations are cut into chunks that are solved side by side (a parallel
Viterbi search). Costs to the end are computed backwards. Every chunk starts from
the costs that would hold if the conversation ended with it, and gets the true
ones of its successor in a later pass. As costs matter only up to a constant, a
pass stops where old and new costs differ by one, mostly after a few turns. With
all costs known, the edits are traced forwards in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.session import job_folder

CHUNK_BITS = 12  # 4096 turns
NOT_BLANK = r"[^\x20\x09-\x0D]"
FULL_STOP = r"[.!?][\x20\x09-\x0D]*\z"

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the role that an inserted or changed turn gets
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Costs to the end of a conversation by state, less the smallest, one digit each.
ENDED = "0420"


@cache
def costs_before(after: str, turn: str) -> tuple[str, int]:
    """Costs before a turn from those after it, and the constant taken off them.

    A turn is ``s``, ``u``, ``a`` or ``x`` by its role (capital if truncated), or
    ``b`` or ``d`` if it is blank or a duplicate and has to go.
    """
    v = [int(c) for c in after]
    costs = [DELETE + c for c in v]
    if turn not in "bd":
        fault = TRUNCATED * turn.isupper()
        costs = [min(c, REROLE + fault + v[NEXT[q]]) for q, c in enumerate(costs)]
        for q, then in KEPT[turn.lower()].items():
            costs[q] = min(costs[q], fault + v[then])
    for _ in range(3):  # as many inserts as lead back to the same state
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return "".join(str(c - min(costs)) for c in costs), min(costs)


@cache
def edits(state: int, turn: str, after: str) -> tuple[str, int]:
    """The first of the cheapest edits by letter, up to and including this turn,
    and the state then. Inserts and changes name the new role: ``Iu``, ``Ra``."""
    (before, taken), done = costs_before(after, turn), ""
    while True:
        cost, then, fault = int(before[state]) + taken, NEXT[state], TRUNCATED * turn.isupper()
        if DELETE + int(after[state]) == cost:
            return done + "D", state
        if INSERT + int(before[then]) + taken == cost:
            done, state = done + "I" + ROLES[then][0], then
            continue
        kept = KEPT.get(turn.lower(), {}).get(state)
        if kept is not None and fault + int(after[kept]) == cost:
            return done + "K", kept
        return done + "R" + ROLES[then][0], then


def chunk_costs(turns: str, after: str, known_after: str | None = None, known: str | None = None) -> str:
    """Costs before a chunk of turns; from where the costs agree with an earlier
    pass, its result holds."""
    for turn in reversed(turns):
        if after == known_after:
            return known
        after = costs_before(after, turn)[0]
        known_after = known_after and costs_before(known_after, turn)[0]
    return known if after == known_after else after


def _costs_after_each(turns: str, after: str) -> list[str]:
    found = [after]
    for turn in reversed(turns[1:]):
        found.append(costs_before(found[-1], turn)[0])
    return found[::-1]


def chunk_state(turns: str, after: str, state: int) -> int:
    """The state in which the cheapest edits leave a chunk entered in ``state``."""
    for turn, costs in zip(turns, _costs_after_each(turns, after), strict=True):
        state = edits(state, turn, costs)[1]
    return state


def chunk_edits(turns: str, after: str, state: int, last: bool) -> list[str]:
    """The edits of every turn; those of the last one complete the conversation."""
    plan = []
    for turn, costs in zip(turns, _costs_after_each(turns, after), strict=True):
        done, state = edits(state, turn, costs)
        plan.append(done)
    while last and state in (SYSTEM, USER):
        state = NEXT[state]
        plan[-1] += "I" + ROLES[state][0]
    return plan


def _written(df: DataFrame, name: str) -> DataFrame:
    path = job_folder(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _settled(chunks: DataFrame, given: str, result: str, link: str, edge: Column, run: Callable[..., Column]) -> DataFrame:
    """Pass ``result`` on to the chunks that name this one in ``link``, as their
    ``given``, and run those again for which it is new, until none is."""
    while True:
        chunks = _written(chunks, "conversation-chunks")
        passed = chunks.select(F.col("start").alias(link), F.col(result).alias("__passed"))
        compared = chunks.join(passed, link, "left").withColumn("__passed", F.coalesce("__passed", edge))
        if compared.where(F.col("__passed") != F.col(given)).isEmpty():
            return chunks
        again = F.when(F.col("__passed") != F.col(given), run(F.col("__passed"))).otherwise(F.col(result))
        chunks = compared.withColumn(result, again).withColumn(given, F.col("__passed")).select(chunks.columns)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns numbered by conversation and turn in ``place``, with gaps, with what
    tells duplicates. No conversation is held together, however long it is."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    rows = rows.select("*", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    by = ["conv_id", "turn", "role", F.substring("text", 1, 40), "digest", "row"]
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("row")
    return _written(ordered.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")


def _signs(ordered: DataFrame) -> DataFrame:
    """One letter per turn, as ``costs_before`` reads it."""
    written = F.col("text").rlike(NOT_BLANK)
    firsts = ordered.where(written).groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    sign = F.when(~written, "b").when(F.col("text").rlike(FULL_STOP), role).otherwise(F.upper(role))
    signs = ordered.select("conv_id", "place", sign.alias("sign")).join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    return signs.withColumn("sign", F.when(F.col("first").isNull() & (F.col("sign") != "b"), "d").otherwise(F.col("sign")))


def _plans(signs: DataFrame, chunk_bits: int) -> DataFrame:
    """The edits of every turn, by its place."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "sign")))
    chunks = signs.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk")).agg(
        F.min("place").alias("start"), F.array_join(in_order["sign"], "").alias("signs")
    )
    near = Window.partitionBy("conv_id").orderBy("start")
    costs = F.udf(chunk_costs, "string", useArrow=True)
    state = F.udf(chunk_state, "int", useArrow=True)
    chunks = chunks.select(
        "conv_id", "start", "signs", F.lag("start").over(near).alias("previous"), F.lead("start").over(near).alias("following"),
        F.lit(ENDED).alias("after"), F.lit(START).alias("entered"),
    )
    chunks = _written(chunks, "conversation-chunks")
    alone = F.col("previous").isNull() & F.col("following").isNull()
    parts = chunks.where(~alone).withColumn("before", costs("signs", "after"))
    parts = _settled(parts, "after", "before", "following", F.lit(ENDED), lambda new: costs("signs", new, "after", "before"))
    parts = parts.withColumn("left", state("signs", "after", "entered"))
    parts = _settled(parts, "entered", "left", "previous", F.lit(START), lambda new: state("signs", "after", new))
    solved = chunks.where(alone).unionByName(parts.select(chunks.columns))
    plan = F.udf(chunk_edits, "array<string>", useArrow=True)(F.col("signs"), F.col("after"), F.col("entered"), F.col("following").isNull())
    each = solved.select("conv_id", "start", "signs", F.posexplode(plan).alias("i", "edits"))
    return each.select("conv_id", (F.col("start") + F.col("i")).alias("place"), F.expr("substring(signs, i + 1, 1)").alias("sign"), "edits")


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every turn with its sign and its edits as (letter, role, text)."""
    sign = plan = None
    for batch in batches:
        for conversation, place, turn, role, text, new_sign, new_plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if new_plan is not None:  # comes before the turn that it is for
                sign, plan = new_sign, new_plan
                continue
            done, letters = [], iter(plan)
            for letter in letters:
                new_role = {"u": "user", "a": "assistant"}[next(letters)] if letter in "IR" else role
                done.append((letter, new_role, "" if letter == "I" else text))
            yield conversation, place, turn, role, sign, done


def _with_plans(turns: DataFrame, chunk_bits: int, together: str) -> DataFrame:
    """Turns and plans by conversation and place, each plan before its turn."""
    ordered = _ordered(turns)
    rows = ordered.select("conv_id", "place", "turn", "role", "text", F.lit(None).cast("string").alias("sign"), F.lit(None).cast("string").alias("edits"))
    both = _plans(_signs(ordered), chunk_bits).unionByName(rows, allowMissingColumns=True).select(rows.columns)
    return both.repartition(F.expr(together)).sortWithinPartitions("conv_id", "place", F.col("edits").isNull())


def repaired_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The turns of all repaired conversations, with the edit that each came from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. Turns count in order of ``turn``, null first, equal ones by role and
    text. A null role fits nowhere; a null text is blank. Blank turns and ones that
    repeat an earlier role and text are deleted. ``place`` and ``step`` give the
    order within a conversation; deleted turns are left out.
    """
    key = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "step", "edit", "role", "text"]
        rows = []
        for conversation, place, _, _, _, done in _replayed(batches):
            rows += [(conversation, place, i, *edit) for i, edit in enumerate(done) if edit[0] != "D"]
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    result = f"conv_id {key}, place long, step int, edit string, role string, text string"
    schema = _arrow_schema(turns.sparkSession, result)
    return _with_plans(turns, chunk_bits, f"shiftright(place, {chunk_bits})").mapInArrow(write, result)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema


class _Summary:
    """Figures of one conversation, added up turn by turn."""

    def __init__(self, conversation):
        self.conversation, self.audit, self.text, self.cost = conversation, [], hashlib.sha256(), 0
        self.faults, self.illegal, self.first, self.last, self.turns, self.role = dict.fromkeys("bdt", 0), 0, None, None, 0, None
        self.empty = True

    def add(self, turn, role: str, sign: str, done: list[tuple]) -> None:
        fault = "t" if sign.isupper() else sign
        if fault in self.faults:
            self.faults[fault] += 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        for letter, new_role, text in done:
            self.audit.append(letter)
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + TRUNCATED * (fault == "t" and letter in "KR")
            if letter != "D":
                self.text.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
                self.empty = False

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conversation, "gaps": gaps, "blank": self.faults["b"], "duplicate": self.faults["d"], "truncated": self.faults["t"],
            "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest(),
        }


def repair_summaries(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """What was wrong with each conversation, its cheapest edits and a checksum of
    the repaired ``role:text`` lines.

    ``gaps`` counts the numbers missing between the least and greatest ``turn``,
    ``illegal`` the neighbouring turns whose roles may not follow each other. For
    the rest see ``repaired_turns``. A checksum runs over one conversation in
    order, so one task reads its texts, but never holds more than a batch of them.
    """
    result = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string"
    )
    schema = _arrow_schema(turns.sparkSession, result)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for conversation, _, turn, role, sign, done in _replayed(batches):
            if current is None or current.conversation != conversation:
                rows += [current.row()] if current else []
                current = _Summary(conversation)
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            current.add(turn, role, sign, done)
        yield pa.RecordBatch.from_pylist(rows + ([current.row()] if current else []), schema)

    return _with_plans(turns, chunk_bits, "conv_id").mapInArrow(summarise, result)
