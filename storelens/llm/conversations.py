"""Repair of conversations: the cheapest edits that make the roles take turns, found by an auction.

A repaired conversation is empty or has an optional system turn, then a user and an assistant turn by turns. Rows
that are blank or repeat an earlier one must go, and a text that breaks off costs extra to keep. The edits of a
conversation are the steps of a path: its places are the numbers of rows dealt with, each with the role that came last.

The shortest path is found by an auction. Every place has a price, which never exceeds its distance
to the end. A path grows from the start along the step that its last place finds cheapest. Where the price is
below that, it rises, and the path draws back. Steps whose cost equals the difference of the final prices lie on
shortest paths; the alphabetically first such path is taken. Long conversations are solved in blocks of a few rows
from the end, whose prices carry over, so that the work grows with their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
BLOCK = 3
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DELETE, REROLE, INSERT, BROKEN_OFF = 2, 1, 5, 5
END = "$"  # stands behind the last row
GONE = "-"  # a row that must go


@lru_cache(1 << 12)
def _steps(row: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits at a row, as (edit, cost, rows dealt with, last role), in the order of their names in the audit.

    ``row`` is its role's initial, in upper case if its text breaks off, or one of the marks above.
    """
    role, after = next((r, s) for r, s in AFTER[last].items() if r != "s")
    insert = (role.upper(), INSERT, 0, after)
    if row == END:
        return [("", 0, 1, last), insert] if last in (START, ASSISTANT) else [insert]
    steps = [("D", DELETE, 1, last), insert]
    if row != GONE:
        extra = BROKEN_OFF if row.isupper() else 0
        if row.lower() in AFTER[last]:
            steps.append(("K", extra, 1, AFTER[last][row.lower()]))
        steps.append((role, REROLE + extra, 1, after))
    return steps


class Lattice:
    """The places of a block of rows, with prices. ``ahead`` has the distances from the places behind it."""

    def __init__(self, rows: str, ahead: tuple[int, ...]):
        self.rows, self.prices = rows, [[0] * 4 for _ in rows] + [list(ahead)]

    def _cheapest(self, at: int, last: int) -> tuple[int, int, int]:
        return min((cost + self.prices[at + n][to], at + n, to) for _, cost, n, to in _steps(self.rows[at], last))

    def distance(self, at: int, last: int) -> int:
        """Hold the auction from a place, after which its price is its distance to the end."""
        path = [(at, last)]
        while path[-1][0] < len(self.rows):
            at, last = path[-1]
            least, *to = self._cheapest(at, last)
            if self.prices[at][last] < least:
                self.prices[at][last] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(tuple(to))
        return self.prices[path[0][0]][path[0][1]]


@lru_cache(1 << 14)
def _lattice(rows: str, ahead: tuple[int, ...]) -> tuple[Lattice, tuple[int, ...]]:
    lattice = Lattice(rows, ahead)
    return lattice, tuple(lattice.distance(0, last) for last in range(4))


@lru_cache(1 << 14)
def _edits(rows: str, ahead: tuple[int, ...], last: int) -> tuple[str, int]:
    """The first of the cheapest ways through a block, and the last role behind it."""
    lattice, edits, at = _lattice(rows, ahead)[0], "", 0
    while at < len(rows):
        here = lattice.distance(at, last)
        edit, _, n, last = next(s for s in _steps(rows[at], last) if here == s[1] + lattice.distance(at + s[2], s[3]))
        edits, at = edits + edit, at + n
    return edits, last


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits; see :func:`_steps` for the letters."""
    blocks = [(rows + END)[i:i + BLOCK] for i in range(0, len(rows) + 1, BLOCK)]
    base, ahead, todo = 0, (0,) * 4, []
    for block in reversed(blocks):
        todo.append((block, ahead))
        prices = _lattice(block, ahead)[1]
        base, ahead = base + min(prices), tuple(p - min(prices) for p in prices)
    cost, last, edits = base + ahead[START], START, []
    for block, ahead in reversed(todo):
        found, last = _edits(block, ahead, last)
        edits.append(found)
    return cost, "".join(edits)


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows with the columns that put a conversation in order, ties by role and text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return rows.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                       F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.left(text, F.lit(32)).alias("opening"),
                       F.xxhash64(text).alias("content"), text.alias("text"))


ORDER = ["turn", "role", "opening", "content"]


def _streamed(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows in one task, one after the other, so that tasks needn't hold them together."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "conv_id").sortWithinPartitions("conv_id", *order)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Groups of rows with one conversation id, the first column."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in part], schema)
            part = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in part], schema)


PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("edits", pa.string())])


def plan_repairs(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Count each conversation's faults and find its cheapest edits.

    Rows go by turn, null turns first, and rows of one turn by role and text; null roles and texts count as empty. A
    row's first fault counts: ``blank`` (no text), ``duplicate`` (role and text as in an earlier row), ``truncated``
    (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are turns missing between the first and last one, and ``illegal``
    neighbours are those other than system and user, user and assistant, or assistant and user. Returns one row for each
    conversation, with ``cost`` and ``edits``, a letter for each edit. Texts aren't shuffled here, only their hashes.
    """
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "opening", "content").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate") \
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    known = _turns(rows, id_col, turn_col, role_col, text_col).withColumn("end", end).drop("text")
    ordered = _streamed(known.withColumn("again", again).withColumn("fault", fault), *ORDER, "again") \
        .select("conv_id", "turn", F.left("role", F.lit(1)), "fault")

    def plan(conversation: tuple) -> tuple:
        conv_id, found = conversation
        turns, first, last, before, illegal, marks = 0, None, None, None, 0, []
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, turn, role, fault in found:
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if fault:
                faults[fault] += 1
            known = role if role in ("s", "u", "a") else "o"
            marks.append(known if not fault else known.upper() if fault == "truncated" else GONE)
        gaps = last - first + 1 - turns if turns else 0
        return conv_id, gaps, *faults.values(), illegal, *cheapest_edits("".join(marks))

    return ordered.mapInArrow(lambda batches: _batches(map(plan, _each(batches)), PLAN),
                              "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")


def audit_of(edits: Column) -> Column:
    """Edits as K (keep), D (delete), R (new role) and I (inserted turn)."""
    return F.translate(edits, "uaUA", "RRII")


TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def repair(rows: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 1), ``role`` and ``text``, each in order within one task.

    ``plans`` comes from :func:`plan_repairs` over the same rows. Inserted turns have an empty text.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    plan = plans.select("conv_id", "edits", F.lit(True).alias("is_plan"))
    ordered = _streamed(turns.withColumn("is_plan", F.lit(False)).unionByName(plan, allowMissingColumns=True),
                        F.desc("is_plan"), *ORDER).select("conv_id", "edits", "role", "text")

    def repaired(conversation: tuple) -> Iterator[tuple]:
        conv_id, found = conversation
        position = 0
        for edit in next(found)[1]:
            role, text = {"U": "user", "A": "assistant"}.get(edit), ""
            if not role:
                _, _, role, text = next(found)
                role = {"u": "user", "a": "assistant"}.get(edit, role)
            if edit != "D":
                position += 1
                yield conv_id, position, role, text

    return ordered.mapInArrow(lambda batches: _batches(chain.from_iterable(map(repaired, _each(batches))), TURNS),
                              "conv_id long, position long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of :func:`repair`, written as lines of ``role:text``. Empty ones have no row."""
    def digest(conversation: tuple) -> tuple:
        conv_id, found = conversation
        total = sha256()
        for _, position, role, text in found:
            total.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
        return conv_id, total.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return turns.mapInArrow(lambda batches: _batches(map(digest, _each(batches)), schema), "conv_id long, sha256 string")
