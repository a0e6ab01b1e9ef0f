"""Cheapest repair of damaged conversations, found by iterative-deepening A*.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Turns may be kept (K), given the other role (R), deleted
(D), or inserted without text (I).  A depth-first search tries these edits in
alphabetical order under a bound on their cost, and the bound grows to what the
search says is needed at least.  What failed states need is kept in a table, so no
state is searched twice under the same means.  The first path that ends well is the
cheapest one, and the first in the alphabet among equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.context import ship_package, written

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: The role that must come next, by the initial of the turn before; "" stands for the start and the end.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u"), ("a", ""), ("", "")}
#: Turns between two places at which the need of all that follows is settled.
STRETCH = 64
#: Edits that leave a task in one batch.
BATCH_ROWS = 10_000

EDITS_SCHEMA = "conv_id long, step long, edit string, position long, new_role string, cost long"


class Repair:
    """The search over one conversation, given each turn's role initial and whether it must go or is unfinished."""

    def __init__(self, initials: str, gone: bytes, unfinished: bytes) -> None:
        self._turns = list(zip(initials, gone, unfinished))
        # What the turns from i on need at least: their own faults, and an edit for every second unsound meeting.
        self._following = [len(initials)] * (len(initials) + 1)
        self._least = [0] * (len(initials) + 1)
        for i in range(len(initials) - 1, -1, -1):
            if gone[i]:
                self._following[i] = self._following[i + 1]
                self._least[i] = self._least[i + 1] + DELETE
            else:
                self._following[i] = i
                own = UNFINISHED if unfinished[i] else 0
                self._least[i] = max(own + self._least[i + 1], self._meeting(initials[i], own, i + 1))
        self._needed: dict[tuple[int, str], int] = {}
        self._beyond = [0] * (len(initials) // STRETCH + 2)  # by stretch: what later ones need above that estimate

    def _meeting(self, before: str, own: int, i: int) -> int:
        """Least cost from turn i on, with a turn before it that costs `own`, if an edit must part the two."""
        n = self._following[i]
        deleted = self._least[i] - self._least[n]
        if n == len(self._turns):
            return 0 if (before, "") in SOUND else deleted + own + (1 if own else REROLE)
        initial, _, unfinished = self._turns[n]
        if (before, initial) in SOUND:
            return 0
        own += UNFINISHED if unfinished else 0
        return deleted + own + (1 if own else REROLE) + self._least[n + 1]

    def _needs(self, i: int, before: str) -> int:
        known = self._needed.get((i, before))
        return max(self._least[i], self._meeting(before, 0, i)) + self._beyond[i // STRETCH] if known is None else known

    def _moves(self, i: int, before: str) -> Iterator[tuple[str, int, int, str]]:
        """(edit, cost, next turn, role initial before it), in alphabetical order of the edits."""
        due = FOLLOWS[before]
        if i < len(self._turns):
            yield "D", DELETE, i + 1, before
        yield "I", INSERT, i, due
        if i < len(self._turns):
            initial, gone, unfinished = self._turns[i]
            if not gone:
                own = UNFINISHED if unfinished else 0
                if (before, initial) in SOUND:
                    yield "K", own, i + 1, initial
                yield "R", own + REROLE, i + 1, due

    def cheapest(self) -> tuple[int, str]:
        """The cost of the best edits and their letters.

        What the later turns need is settled first, stretch by stretch, so that a long
        conversation takes time in proportion to its length.
        """
        for i in range((len(self._turns) - 1) // STRETCH * STRETCH, 0, -STRETCH):
            for before in FOLLOWS:
                self._needed[i, before], _ = self._deepen(i, before, settled=i + STRETCH)
            # The estimate may count one edit between the turns on both sides of i.
            beyond = min(self._needed[i, before] for before in FOLLOWS) - self._least[i] - REROLE
            self._beyond[i // STRETCH - 1] = max(0, beyond)
        return self._deepen(0, "", settled=len(self._turns) + 1)

    def _deepen(self, start: int, role: str, settled: int) -> tuple[int, str]:
        """Raise the bound until a path from this state ends well, or reaches a turn from which the need is known."""
        bound = self._needs(start, role)
        while True:
            # Each entry of the path: turn, role before it, means left, moves to try, least need found, edit taken.
            path = [[start, role, bound, self._moves(start, role), None, ""]]
            while path:
                i, before, left, moves, least, _ = path[-1]
                if i == settled or i == len(self._turns) and (before, "") in SOUND:
                    return bound, "".join(entry[5] for entry in path)
                for edit, cost, after, next_role in moves:
                    need = cost + self._needs(after, next_role)
                    if need <= left:
                        path.append([after, next_role, left - cost, self._moves(after, next_role), None, edit])
                        path[-2][4] = least
                        break
                    least = need if least is None else min(least, need)
                else:
                    # Every way on from here needs more than is left.
                    self._needed[i, before] = max(least, self._needs(i, before))
                    path.pop()
                    if path:
                        above = path[-1]
                        need = above[2] - left + self._needed[i, before]
                        above[4] = need if above[4] is None else min(above[4], need)
            bound = self._needed[start, role]


def _ends_unfinished(text: Column) -> Column:
    return ~F.substring(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), -1, 1).isin(".", "!", "?")


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with each turn's position from 1, the initial of its role, and its first fault.

    Turns are ordered by their number, null first, then by role and text.  A turn
    without text is blank; one whose role and text stood earlier in the conversation
    is a duplicate; one that does not end in a full stop, exclamation or question
    mark is truncated.
    """
    source = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.trim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")) == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(_ends_unfinished(F.col("text")), TRUNCATED)
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    counted = source.withColumn("copy", F.row_number().over(same)).withColumns({"fault": fault, "initial": initial})
    return counted.withColumn("position", F.row_number().over(in_order).cast("long")).drop("copy")


def cheapest_edits(faulty: DataFrame) -> DataFrame:
    """(conv_id, step, edit, position, new_role, cost): the edits of every conversation, in order.

    position names the turn that is edited and is null for an inserted one.  A task
    holds three bytes for each turn of a conversation, never the texts.
    """
    ship_package(faulty.sparkSession)

    def edits_of(conv_id: int | None, initials: str, gone: bytes, unfinished: bytes) -> Iterator[tuple]:
        _, letters = Repair(initials, gone, unfinished).cheapest()
        at, before = 0, ""
        for step, edit in enumerate(letters):
            role, cost = (ROLES[FOLLOWS[before]], INSERT) if edit in "IR" else (None, 0)
            if edit == "D":
                cost = DELETE
            else:
                before = role[0] if role else initials[at]
                cost += UNFINISHED if edit != "I" and unfinished[at] else 0
            yield conv_id, step, edit, None if edit == "I" else at + 1, role, cost
            at += edit != "I"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("position", pa.int64()), ("new_role", pa.string()), ("cost", pa.int64())]
        done: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

        def finish(conv_id: int | None) -> Iterator[pa.RecordBatch]:
            for edit in edits_of(conv_id, "".join(initials), bytes(gone), bytes(unfinished)):
                done.append(edit)
                if len(done) == BATCH_ROWS:
                    yield batch_of(done)
                    done.clear()

        initials, gone, unfinished, current = [], bytearray(), bytearray(), None
        for batch in batches:
            for conv_id, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "initial", "fault"))):
                if initials and conv_id != current:
                    yield from finish(current)
                    initials, gone, unfinished = [], bytearray(), bytearray()
                current = conv_id
                initials.append(initial)
                gone.append(fault in (BLANK, DUPLICATE))
                unfinished.append(fault == TRUNCATED)
        if initials:
            yield from finish(current)
        if done:
            yield batch_of(done)

    narrow = faulty.select("conv_id", "position", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return narrow.mapInArrow(search, EDITS_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation, with the turn that it leaves.

    Returns conv_id, step, edit (D, I, K or R), cost, role and text as repaired (null
    for a deleted turn), and of the turn before the edit its position, turn, fault and
    initial.  The rows with a role, in order of step, are the repaired conversation.

    A null role or text counts as one space, so such a text is blank and such a role
    must change.  Null conversation ids form a conversation, and repeated rows are
    duplicates.  An empty table gives an empty result.  Other columns are not read.
    """
    faulty = written(with_faults(turns), "faulty-turns")
    edits = written(cheapest_edits(faulty), "edits").alias("e")
    before = faulty.alias("t")
    same = F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("e.position") == F.col("t.position"))
    stays = F.col("edit") != "D"
    return edits.join(before, same, "left").select(
        "e.conv_id", "step", "edit", "cost",
        F.when(stays, F.coalesce("new_role", "role")).alias("role"),
        F.when(stays, F.coalesce("text", F.lit(""))).alias("text"),
        "e.position", "turn", "fault", "initial",
    )


SUMMARY = {
    "conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
    "cost": "long", "audit": "string", "repaired_sha256": "string",
}


class _Summary:
    """What the edits of one conversation add up to."""

    def __init__(self, conv_id: int | None) -> None:
        self._conv_id, self._first, self._last, self._distinct = conv_id, None, None, 0
        self._faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self._illegal = self._cost = 0
        self._before, self._audit, self._digest, self._empty = None, [], hashlib.sha256(), True

    def add(self, edit: str, cost: int, role: str | None, text: str | None, position: int | None, turn: int | None, fault: str | None, initial: str | None) -> None:
        self._audit.append(edit)
        self._cost += cost
        if position is not None:
            if turn is not None and turn != self._last:
                self._first = turn if self._first is None else self._first
                self._last, self._distinct = turn, self._distinct + 1
            if fault:
                self._faults[fault] += 1
            self._illegal += self._before is not None and self._before + initial not in ("su", "ua", "au")
            self._before = initial
        if role is not None:
            self._digest.update(f"{'' if self._empty else chr(10)}{role}:{text}".encode())
            self._empty = False

    def row(self) -> tuple:
        gaps = self._last - self._first + 1 - self._distinct if self._distinct else 0
        return self._conv_id, gaps, *self._faults.values(), self._illegal, self._cost, "".join(self._audit), self._digest.hexdigest()


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faults by kind, and what the repair did.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal (neighbours whose roles
    must not meet), cost, audit (the edits in order) and repaired_sha256.  With
    `conversations`, a table of conv_id, those without any turn are listed too.
    Edits stream through one after another, so a conversation may be longer than memory.
    """
    columns = ["conv_id", "step", "edit", "cost", "role", "text", "position", "turn", "fault", "initial"]
    repaired = repair_conversations(turns).select(columns)
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long")).distinct()
        repaired = repaired.unionByName(listed, allowMissingColumns=True)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "string": pa.string()}

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, t in zip(zip(*rows), SUMMARY.values())], list(SUMMARY))

        summary, current = None, None
        for batch in batches:
            done = []
            for conv_id, step, *edit in zip(*(batch[c].to_pylist() for c in columns)):
                if summary is None or conv_id != current:
                    if summary is not None:
                        done.append(summary.row())
                    summary, current = _Summary(conv_id), conv_id
                if step is not None:
                    summary.add(*edit)
            if done:
                yield batch_of(done)
        if summary is not None:
            yield batch_of([summary.row()])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(summarise, ", ".join(f"{n} {t}" for n, t in SUMMARY.items()))
