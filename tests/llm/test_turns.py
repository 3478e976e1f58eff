"""Conversation repair against an exhaustive search. All turns are made up."""

import hashlib
import random
import re
from functools import cache

import pytest

from tradelens.llm.turns import repair_summaries, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """(cost, audit, roles and texts) by trying every edit of every turn."""
    seen, kinds = set(), []
    for _, role, text in rows:
        fault = "blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen else ""
        if not fault and text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        kinds.append(fault)

    def fits(before, role):
        return before + role in ("s", "u", "su", "ua", "au") or (not before and role in "su")

    @cache
    def best(i, before, inserts):
        found = []
        if inserts < 4:
            found += [(2 + c, "I" + a, ((n, ""), *t)) for n in ("user", "assistant") if fits(before, n[0]) for c, a, t in [best(i, n[0], inserts + 1)]]
        if i == len(rows):
            return min(found + ([(0, "", ())] if before in ("", "a") else []), default=(99, "", ()))
        _, role, text = rows[i]
        found += [(3 + c, "D" + a, t) for c, a, t in [best(i + 1, before, 0)]]
        if kinds[i] in ("", "truncated"):
            extra = kinds[i] == "truncated"
            for letter, cost, new in [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")]:
                if new and new[0] in "sua" and fits(before, new[0]):
                    found += [(cost + extra + c, letter + a, ((new, text), *t)) for c, a, t in [best(i + 1, new[0], 0)]]
        return min(found)

    return kinds, best(0, "", 0)


def conversation(draw, conversation_id, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", ""] + [f"Turn {i}." for i in range(30)]
    return [(conversation_id, i, draw.choice(roles[: draw.choice([2, 6])]), draw.choice(texts), "x") for i in range(length)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    made = [r for c in range(60) for r in conversation(draw, c, draw.randint(1, 9))]
    made += conversation(draw, 100, 150)
    made += [(101, i, "tool", f"Note {i}.", "x") for i in range(60)]  # costs of the chunks never settle on their own
    made += [(102, i, "user", "Same.", "x") for i in range(60)]
    return made


@pytest.mark.parametrize("bits", [12, 3])
def test_repairs_are_the_cheapest(spark, rows, bits):
    found = {r["conv_id"]: r for r in repair_summaries(spark.createDataFrame(rows, SCHEMA).repartition(4), bits).collect()}
    assert len(found) == len({r[0] for r in rows})
    for key, got in found.items():
        own = [r[1:4] for r in rows if r[0] == key]
        kinds, (cost, audit, repaired) = cheapest(own)
        assert (got["cost"], got["audit"]) == (cost, audit), own
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0][0] for r in repaired))
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        assert [got[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_repaired_turns_hold_the_texts(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    turns = repaired_turns(table, 3).orderBy("conv_id", "place", "step").collect()
    for key in (3, 100, 101):
        expected = cheapest([r[1:4] for r in rows if r[0] == key])[1][2]
        assert [(r["role"], r["text"]) for r in turns if r["conv_id"] == key] == list(expected)


def test_odd_turns(spark):
    odd = [(1, None, "user", "First.", ""), (1, 5, "assistant", "Last.", ""), (1, 2, None, None, ""), (2, None, None, "Alone.", ""), (None, 1, "user", "Hm.", "")]
    table = spark.createDataFrame(odd, SCHEMA)
    found = {r["conv_id"]: r for r in repair_summaries(table).collect()}
    assert (found[1]["audit"], found[1]["gaps"], found[1]["blank"]) == ("KDK", 2, 1)
    assert (found[2]["audit"], found[2]["gaps"]) == ("D", 0)
    assert found[None]["audit"] == "KI"
    assert repair_summaries(table.where("conv_id = 7")).count() == 0
    assert repaired_turns(table.where("conv_id = 7")).count() == 0
