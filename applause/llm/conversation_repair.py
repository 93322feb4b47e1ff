"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn and then exchanges of a user and an assistant turn. A generalised
LR parser reads the turns in order: its stacks are linked nodes that share their lower parts, each turn may be kept,
given another role or deleted, and turns may be inserted. Of stacks with the same top, which all continue alike, only
the cheapest stays, so a handful are alive at any time however long the conversation is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# LR table of: conversation = [system] exchanges | nothing; exchanges = exchange | exchanges exchange; exchange = u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
#: States that end a rule: how many symbols it takes from the stack.
REDUCE = {5: 2, 7: 3}
#: Where the exchanges lead from the state below them.
EXCHANGES = {0: 3, 1: 4}
COMPLETE = (0, 3, 4)

EDITED = "conv_id long, turn long, fault string, old_role string, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
SPACE = " \t\n\x0b\x0c\r"
WAITING = 32
ROWS_OUT = 2048


class Top(NamedTuple):
    """A stack's cheapest history: costs and edits so far, and its nodes (state, node below)."""

    cost: int
    edits: str
    stack: tuple


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def shifted(stack: tuple, symbol: str) -> tuple | None:
    """The stack after one more symbol, with every finished rule reduced; null if the symbol cannot follow."""
    state = SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (EXCHANGES[stack[0]], stack)
    return stack


def _add(tops: dict[int, Top], top: Top) -> bool:
    """Merge a stack into those with the same top; tells whether it is now the cheapest."""
    known = tops.get(top.stack[0])
    if known is None or top[:2] < known[:2]:
        tops[top.stack[0]] = top
        return True
    return False


def with_insertions(tops: dict[int, Top]) -> dict[int, Top]:
    """The tops that inserted turns reach, too."""
    open_tops = list(tops.values())
    while open_tops:
        top = open_tops.pop()
        for symbol in ROLES:
            stack = shifted(top.stack, symbol)
            if stack:
                longer = Top(top.cost + COST[INSERT], top.edits + INSERT, stack)
                if _add(tops, longer):
                    open_tops.append(longer)
    return tops


def advanced(tops: dict[int, Top], initial: str, fault: str | None) -> dict[int, Top]:
    """The tops after one more turn of the conversation."""
    after: dict[int, Top] = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for cost, edits, stack in tops.values():
        _add(after, Top(cost + COST[DELETE], edits + DELETE, stack))
        if fault in ("blank", "duplicate"):
            continue
        for edit, symbol in ((KEEP, initial), *((REROLE, s) for s in ROLES)):
            longer = shifted(stack, symbol)
            if longer:
                _add(after, Top(cost + COST[edit] + extra, edits + edit, longer))
    return with_insertions(after)


class Steps(dict):
    """Remembers steps of the parser: few different sets of tops occur, apart from costs and edits that all share."""

    def __missing__(self, key):
        tops, initial, fault = key
        after = advanced({top.stack[0]: top for top in tops}, initial, fault)
        step = settled(after)
        if len(self) < 100_000 and all(len(top.edits) < WAITING for top in tops):
            self[key] = step
        return step


def settled(tops: dict[int, Top]) -> tuple[tuple[Top, ...], str, int]:
    """The tops without the edits and costs that all of them share, and those edits and costs."""
    edits = os.path.commonprefix([top.edits for top in tops.values()])
    cost = min(top.cost for top in tops.values())
    rest = tuple(Top(top.cost - cost, top.edits[len(edits):], top.stack) for _, top in sorted(tops.items()))
    return rest, edits, cost


STEPS = Steps()
START = settled(with_insertions({0: Top(0, "", (0, None))}))[0]


def repaired(turns: Iterable[Turn]) -> Iterator[tuple]:
    """(turn, fault, old role, edit, new role, new text) for each edit of one conversation, in order.

    A turn waits only until all live stacks agree on its edit. That is mostly the next turn or the one after it; in a
    conversation where one role speaks alone, it can be the last one.
    """
    waiting: list[Turn] = []
    placed = 0
    first: str | None = None

    def decided(edits: str) -> Iterator[tuple]:
        nonlocal placed, first
        taken = 0
        for edit in edits:
            turn = None
            if edit != INSERT:
                turn = waiting[taken]
                taken += 1
            if edit == DELETE:
                yield turn.turn, turn.fault, turn.role, edit, None, None
                continue
            if first is None:
                first = "s" if edit == KEEP and turn.role[:1] == "s" else "u"
            role = ROLES["ua"[(placed - (first == "s")) % 2]]
            placed += 1
            if edit == INSERT:
                yield None, None, None, edit, role, ""
            else:
                yield turn.turn, turn.fault, turn.role, edit, turn.role if edit == KEEP else role, turn.text
        del waiting[:taken]

    tops = START
    for turn in turns:
        waiting.append(turn)
        tops, edits, _ = STEPS[tops, turn.role[:1], turn.fault]
        if edits:
            yield from decided(edits)
    best = min(top for top in tops if top.stack[0] in COMPLETE)
    yield from decided(best.edits)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[Turn]]]:
    """Each conversation of a sorted stream with an iterator over its turns."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    ahead = next(rows, None)

    def turns(conv_id) -> Iterator[Turn]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv_id:
            turn = Turn(*ahead[1:])
            ahead = next(rows, None)
            yield turn

    while ahead is not None:
        yield ahead[0], turns(ahead[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
    schema = pa.schema([(column.split()[0], kind) for column, kind in zip(EDITED.split(", "), kinds)])
    return _batches(((conv_id, *edit) for conv_id, turns in _conversations(batches) for edit in repaired(turns)), schema)


def report(conv_id: int, turns: Iterator[Turn]) -> tuple:
    """Faults, edits and a digest of the repaired text of one conversation, in constant memory but for the edits."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    low = high = role = None
    distinct = illegal = cost = 0
    audit: list[str] = []
    digest = hashlib.sha256()
    gap = b""
    for turn, fault, old_role, edit, new_role, text in repaired(turns):
        audit.append(edit)
        cost += COST[edit]
        if edit != INSERT:
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            illegal += role is not None and role + old_role[:1] not in LEGAL_NEIGHBOURS
            role = old_role[:1]
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        if edit != DELETE:
            digest.update(gap + f"{new_role}:{text}".encode())
            gap = b"\n"
    gaps = 0 if low is None else high - low + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _report_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    schema = pa.schema([(column.split()[0], kind) for column, kind in zip(REPORT.split(", "), kinds)])
    return _batches((report(conv_id, turns) for conv_id, turns in _conversations(batches)), schema)


def diagnosed(conversations: DataFrame) -> DataFrame:
    """The turns sorted within their conversation, with the first fault of each.

    A turn is blank, a duplicate of an earlier turn (same role and text), or truncated: its last visible character ends
    no sentence. Turns without a number come first; turns of one number go by role and text. Null roles and texts are
    empty, turns without a conversation id form one conversation.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    visible = F.rtrim(F.col("text"), F.lit(SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(visible == "", "blank")
        .when(earlier, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return turns.select("*", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").isNotNull(), "fault")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """One row for each edit (K keep, R rerole, D delete, I insert) of every conversation (conv_id, turn, role, text).

    ``role`` and ``text`` are those of the repaired turn, null for deleted ones. The edits of a conversation have the
    least total cost, and among the cheapest the least letters. No rows give no rows.
    """
    return diagnosed(conversations).mapInArrow(_edit_batches, EDITED)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles
    cannot follow each other. Conversations stream through their task turn by turn and are never gathered.
    """
    return diagnosed(conversations).mapInArrow(_report_batches, REPORT)
