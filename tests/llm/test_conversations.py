"""Conversation repair against a search of all edits. The conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from storelens.llm.conversations import audit_of, cheapest_edits, digests, plan_repairs, repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _best(rows: str) -> tuple[int, str]:
    """The cheapest edits, the alphabetically first of equals, by trying all of them in the order of their cost."""
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, audit, at, last = heapq.heappop(todo)
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        turns = NEXT[last].replace("s", "")
        heapq.heappush(todo, (cost + 5, audit + "I", at, turns))
        if at < len(rows):
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, last))
            if rows[at] != "-":
                extra = 5 * rows[at].isupper()
                heapq.heappush(todo, (cost + 1 + extra, audit + "R", at + 1, turns))
                if rows[at].lower() in NEXT[last]:
                    heapq.heappush(todo, (cost + extra, audit + "K", at + 1, rows[at].lower()))
    raise AssertionError("every conversation can be repaired")


def test_cheapest_edits_equal_those_of_an_exhaustive_search():
    dice = random.Random(3)
    for _ in range(1500):
        rows = "".join(dice.choice("suaoSUAO-") for _ in range(dice.randrange(25)))
        cost, edits = cheapest_edits(rows)
        assert (cost, edits.translate(str.maketrans("uaUA", "RRII"))) == _best(rows), rows


def _rows(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string, position int")


def test_faults_and_repaired_turns(spark):
    rows = _rows(spark, [(*r, "clash", 7) for r in [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Because."), (1, 5, "user", "Why?"),
        (2, None, "user", "First."), (2, 0, "assistant", "breaks off"), (2, 1, "assistant", " \n"), (2, 2, None, None),
        (None, 3, "user", "No id."), (None, 3, "user", "No id.")]])
    plans = plan_repairs(rows)
    found = {r[0]: tuple(r)[1:] for r in plans.withColumn("edits", audit_of(plans.edits)).collect()}
    assert found == {1: (2, 0, 1, 0, 2, 3, "KKRD"), 2: (0, 2, 0, 1, 2, 8, "DDDD"), None: (0, 0, 1, 0, 1, 4, "DD")}
    turns = repair(rows, plans)
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because.")]
    assert [tuple(r) for r in digests(turns).collect()] == [
        (1, sha256(b"system:Be brief.\nuser:Why?\nassistant:Because.").hexdigest())]


def test_long_conversations_and_empty_tables(spark):
    text = "word " * 20_000 + "end."
    rows = _rows(spark, [(1, i, ("user", "assistant")[i % 2], f"{i} {text}", None, None) for i in range(40)])
    plans = plan_repairs(rows)
    assert plans.first()["edits"] == "K" * 40
    assert repair(rows, plans).filter(f"length(text) >= {len(text)}").count() == 40
    assert repair(rows.limit(0), plan_repairs(rows.limit(0))).count() == 0
