"""Conversation repair against a search over all edit scripts."""

import hashlib
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from applause.llm.conversation_repair import COST, TRUNCATED_COST, Turn, repair_reports, repaired, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return rest == "ua" * (len(rest) // 2) and (bool(rest) or not roles)


def cheapest(turns: list[Turn], most_insertions: int = 2) -> tuple[int, str]:
    """The least (cost, letters) over every choice of edits with a few insertions at every place."""
    best = None
    choices = [
        [("D", "")] + ([] if t.fault in ("blank", "duplicate") else [("K", t.role[:1]), ("R", "u"), ("R", "a")]) for t in turns
    ]
    inserted = [c for n in range(most_insertions + 1) for c in product("ua", repeat=n)]
    for gaps in product(inserted, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > most_insertions:
            continue
        for edits in product(*choices):
            letters, roles = "I" * len(gaps[0]), "".join(gaps[0])
            cost = sum(COST[e] for e, _ in edits) + COST["I"] * sum(map(len, gaps))
            for turn, (edit, role), gap in zip(turns, edits, gaps[1:]):
                cost += TRUNCATED_COST if turn.fault == "truncated" and edit != "D" else 0
                letters += edit + "I" * len(gap)
                roles += role + "".join(gap)
            if sound(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool"]), st.sampled_from([None, None, "blank", "truncated"])), max_size=4))
def test_edits_are_the_cheapest(rows):
    turns = [Turn(k, role, "x", fault) for k, (role, fault) in enumerate(rows)]
    edits = list(repaired(turns))
    cost = sum(COST[e[3]] + (TRUNCATED_COST if e[1] == "truncated" and e[3] != "D" else 0) for e in edits)
    assert (cost, "".join(e[3] for e in edits)) == cheapest(turns)
    assert sound("".join(e[4][0] for e in edits if e[3] != "D"))


# Made-up chat turns.
ROWS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."), (1, 4, "user", "And now"),
    (2, None, None, None), (2, 5, "assistant", "Yes."),
    (3, 1, "user", " \n"), (3, None, "system", "Be brief."), (3, 2, "user", "Why?"), (3, 3, "user", "So?"),
    (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
]


def test_reports_of_damaged_conversations(spark):
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hello.\nassistant:Good day."))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 2, 3, "KDKR", digest("system:Be brief.\nuser:Why?\nassistant:So?"))
    assert found[None].audit == "KK"


def test_edited_rows_keep_deleted_turns_visible(spark):
    rows = [tuple(r) for r in repaired_turns(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 1").collect()]
    assert rows[2] == (1, 1, "duplicate", "assistant", "D", None, None)
    assert [r[4] for r in rows] == list("KKDD")


@pytest.mark.parametrize("turns", [0, 20_000])
def test_no_and_very_many_turns(spark, turns):
    rows = spark.range(turns).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "1 fault")
    audits = [r.audit for r in repair_reports(rows).collect()]
    assert audits == (["K" * turns] if turns else [])
