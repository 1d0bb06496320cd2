"""Repair of damaged conversations at the least cost.

A well-formed conversation is an optional system turn followed by exchanges of a user turn and an
assistant turn. The rows of a conversation are sorted and streamed past a dynamic program that keeps,
for each state of that pattern, the cheapest edits so far. Its state is carried from batch to batch.
What a conversation needs for its repair afterwards, two bytes a row and the texts, goes to a spool that
moves from memory to disk as it grows, so conversations of any length pass through one task.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

#: Which role may follow in each state, and the state after it: 0 nothing yet, 1 system, 2 user, 3 a whole exchange.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)

#: Edits: delete, insert an empty turn, keep, change the role. Keeping a truncated turn costs extra.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
SPOOL_BYTES = 1 << 20


def added(state: int) -> str:
    """The role that an inserted or changed turn takes in a state; there is always just one."""
    return "a" if state == 2 else "u"


def inserted(state: int, turns: int) -> int:
    for _ in range(turns):
        state = FOLLOWS[state][added(state)]
    return state


@cache
def step(front: tuple, initial: str, fault: str) -> tuple[tuple, int, tuple]:
    """One row more: the new front, the least cost of its states, and each state's (state before, edits).

    A front holds per state None or (cost above the cheapest state, rank of its edits in text order).
    Edits end with that of the row itself, so none of them begins with all of another, and ranks decide
    ties for good. There are few different fronts, so nearly every row is a lookup.
    """
    ways: list[list[tuple]] = [[] for _ in FOLLOWS]
    for before, reached in enumerate(front):
        if reached is None:
            continue
        for turns in range(3):
            state = inserted(before, turns)
            cost, edits = reached[0] + turns * COST[INSERT], INSERT * turns
            ways[state].append((cost + COST[DELETE], reached[1], edits + DELETE, before))
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED_COST if fault == TRUNCATED else 0
                ways[FOLLOWS[state][added(state)]].append((cost + COST[REROLE], reached[1], edits + REROLE, before))
                if initial in FOLLOWS[state]:
                    ways[FOLLOWS[state][initial]].append((cost + COST[KEEP], reached[1], edits + KEEP, before))
    best = [min(w, default=None) for w in ways]
    least, order = min(b[0] for b in best if b), sorted(b[1:3] for b in best if b)
    new = tuple(b and (b[0] - least, order.index(b[1:3])) for b in best)
    return new, least, tuple(b and (b[3], b[2]) for b in best)


START = ((0, 0), None, None, None)


@dataclass
class Conversation:
    """What is known of a conversation while its rows pass by."""

    conv_id: str | None
    front: tuple = START
    cost: int = 0
    gaps: int = 0
    illegal: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0))
    last: str | None = None
    backs: dict[tuple, int] = field(default_factory=dict)
    steps: SpooledTemporaryFile = field(default_factory=lambda: SpooledTemporaryFile(SPOOL_BYTES))
    turns: SpooledTemporaryFile = field(default_factory=lambda: SpooledTemporaryFile(SPOOL_BYTES))

    def add(self, role: str, text: str, fault: str, gap: int) -> None:
        initial = role[:1]
        self.front, cost, back = step(self.front, initial, fault)
        self.cost += cost
        self.gaps += gap
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        self.steps.write(array("H", [self.backs.setdefault(back, len(self.backs))]).tobytes())
        pickle.dump((role, text), self.turns)

    def finish(self) -> list[str]:
        """Settle the cost and return the edits: one entry per row, with insertions before it, and one for the end."""
        ends = []
        for state, reached in enumerate(self.front):
            turns = next(n for n in range(3) if inserted(state, n) in COMPLETE)
            if reached:
                ends.append((reached[0] + turns * COST[INSERT], reached[1], INSERT * turns, state))
        cost, _, edits, state = min(ends)
        self.cost += cost
        backs, found, end = list(self.backs), [edits], self.steps.tell()
        while end:
            begin = max(0, end - SPOOL_BYTES)
            self.steps.seek(begin)
            for back in reversed(array("H", self.steps.read(end - begin))):
                state, edits = backs[back][state]
                found.append(edits)
            end = begin
        return found[::-1]

    def repaired(self, edits: list[str]) -> Iterator[tuple[str, str]]:
        """Role and text of every turn after the edits."""
        state = 0
        self.turns.seek(0)
        for todo in edits[:-1]:
            role, text = pickle.load(self.turns)
            for edit in todo:
                if edit == DELETE:
                    continue
                said = (role, text) if edit == KEEP else (ROLES[added(state)], text if edit == REROLE else "")
                state = FOLLOWS[state][said[0][:1]]
                yield said
        for _ in edits[-1]:
            yield ROLES[added(state)], ""
            state = inserted(state, 1)


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Each conversation once all of its rows have passed; rows come sorted, in batches cut anywhere."""
    now = None
    for batch in batches:
        for conv_id, *row in zip(*(batch[c].tolist() for c in ("conv_id", "role", "text", "fault", "gap"))):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield now
                now = Conversation(conv_id)
            now.add(*row)
    if now:
        yield now


def with_faults(turns: DataFrame) -> DataFrame:
    """Rows of every conversation together and in order: (conv_id as text, role, text, fault, gap).

    gap counts the turn numbers missing before a row. Order is by turn, then role and text.
    """
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    order = ["turn", "role", "text", "copy"]
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    said = F.btrim("text", F.lit(BLANKS))
    fault = F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(said, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    gap = F.greatest(F.col("turn") - F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*order)) - 1, F.lit(0))
    rows = rows.withColumn("gap", F.coalesce(gap, F.lit(0)).cast("long")).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", *order).select("conv_id", "role", "text", "fault", "gap")


def streamed(turns: DataFrame, make: Callable[[Iterator[pd.DataFrame]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows (conv_id as text, then ``schema``) that ``make`` yields, with conv_id in its own type again."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = make(batches)
        while some := list(islice(rows, 1000)):
            yield pd.DataFrame(some)

    found = with_faults(turns).mapInPandas(run, f"conv_id string, {schema}")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256). A row
    counts under the first fault it has: without visible text, said before in the same role, not ended
    by a full stop, exclamation or question mark. illegal counts neighbours whose roles may not follow
    each other. audit lists the edits in order; of equally cheap repairs it is the first in text order.
    The digest is over the lines ``role:text`` of the repaired conversation.

    Rows without a turn number come first, a null role fits nowhere, and null texts are blank. Rows
    without conv_id make up one conversation. Repeated rows are duplicates. Other columns are not read.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for c in conversations(batches):
            edits, digest = c.finish(), hashlib.sha256()
            for n, (role, text) in enumerate(c.repaired(edits)):
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield c.conv_id, c.gaps, c.faults[BLANK], c.faults[DUPLICATE], c.faults[TRUNCATED], c.illegal, c.cost, "".join(edits), digest.hexdigest()

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return streamed(turns, summed, f"{', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), place counting from 1; see ``report``.

    Conversations of which nothing remains have no rows.
    """

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for c in conversations(batches):
            for place, said in enumerate(c.repaired(c.finish()), 1):
                yield c.conv_id, place, *said

    return streamed(turns, written, "place long, role string, text string")
