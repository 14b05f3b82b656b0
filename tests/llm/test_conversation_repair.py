"""Repair of conversations against all edits of small made-up ones, tried one by one."""

import hashlib
import random
import re
from itertools import product

import pytest

from reqlens.llm import conversation_repair as C

WHOLE = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, audit string, conversation string"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        kept = text.strip(C.SPACE)
        out.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _every_repair(turns, faults):
    """All ways to edit the turns with up to two insertions in every gap."""
    for edits in product(*("D" if f in ("blank", "duplicate") else "KRD" for f in faults)):
        for gaps in product((0, 1, 2), repeat=len(turns) + 1):
            cost, audit, slots = 2 * sum(gaps), "", []
            for i, gap in enumerate(gaps):
                audit += "I" * gap
                slots += [(None, "")] * gap
                if i < len(turns):
                    edit, (role, text) = edits[i], turns[i]
                    cost += {"K": 0, "R": 2, "D": 3}[edit] + (faults[i] == "truncated" and edit != "D")
                    audit += edit
                    slots += {"K": [(role, text)], "R": [(None, text)], "D": []}[edit]
            shape = ("s" if len(slots) % 2 else "") + "ua" * (len(slots) // 2)
            if WHOLE.fullmatch(shape) and all(r is None and c != "s" or r and r[0] == c for (r, _), c in zip(slots, shape)):
                named = [(r or {"u": "user", "a": "assistant"}[c], t) for (r, t), c in zip(slots, shape)]
                yield cost, audit, "\n".join(f"{r}:{t}" for r, t in named)


def _made_up_conversations():
    draw = random.Random(5)
    # Made-up turns, deliberately damaged: empty, cut short, repeated, and with roles in the wrong place.
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "cut", "", " \n", "a. ", None]
    found = [[(draw.choice(roles[: draw.choice((2, 6))]), draw.choice(texts)) for _ in range(k)] for k in (1, 2, 3, 3) * 12]
    return [*found, [("user", "Hi."), ("user", "Hi.")], [("user", ""), ("assistant", " ")]]


def test_repairs_are_the_cheapest_of_all(spark):
    conversations = _made_up_conversations()
    rows = [(i, n, r, t, "own", "own") for i, turns in enumerate(conversations) for n, (r, t) in enumerate(turns)]
    got = {r.conversation: r for r in C.repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert len(got) == len(conversations)
    for i, turns in enumerate(conversations):
        turns = [(" " if r is None else r, " " if t is None else t) for r, t in turns]
        faults = _faults(turns)
        cost, audit, text = min(_every_repair(turns, faults))
        row, initials = got[i], [r[:1] for r, _ in turns]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == 0


def test_order_gaps_and_missing_numbers(spark):
    rows = [(1, 9, "assistant", "B."), (1, 4, "user", "A."), (1, 4, "user", "A."), (1, None, "system", "S.")]
    rows += [(None, None, "user", "A."), (2, None, None, None), (3, 7, "assistant", "x" * 3_000_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parsed = C.parse_conversations(turns).cache()
    got = {r.conversation: (r.gaps, r.duplicate, r.cost, r.audit) for r in parsed.collect()}
    assert got == {1: (4, 1, 3, "KKDK"), None: (0, 0, 2, "KI"), 2: (0, 0, 3, "D"), 3: (0, 0, 2, "IK")}
    texts = [tuple(r) for r in C.repaired_turns(turns, parsed).filter("conversation = 1").collect()]
    assert texts == [(1, 0, "system", "S.", "K"), (1, 1, "user", "A.", "K"), (1, 2, "assistant", "B.", "K")]
    assert C.repair_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("cut", [1, 7, 250])
def test_a_conversation_may_be_parsed_in_stretches(cut):
    letters = "".join(random.Random(cut).choices("suaxUA01", k=500))
    assert C._combined([C.chart(letters[:cut]), C.chart(letters[cut:])]) == C.chart(letters)
