"""Conversation repair against a search over all edits. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import count

import pytest

from larkspur.llm import conversation_repair
from larkspur.llm.conversation_repair import repair_conversations, report_conversations

NAMES = {"u": "user", "a": "assistant"}


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """Try all edits up to a cost, raising it until some repair the conversation; then take the smallest letters."""
    faults = plain_faults(rows)

    def search(i, roles, left):
        if re.fullmatch("(s?(ua)+)?", roles) and i == len(rows):
            yield "", []
        if not any(re.fullmatch("(s?(ua)+)?", roles + end) for end in ("", "a", "ua")):
            return
        if left >= 5:
            for r in "ua":
                yield from (("I" + audit, [(NAMES[r], "")] + out) for audit, out in search(i, roles + r, left - 5))
        if i == len(rows):
            return
        _, role, text = rows[i]
        extra = 5 if faults[i] == "truncated" else 0
        if left >= 2:
            yield from (("D" + audit, out) for audit, out in search(i + 1, roles, left - 2))
        if faults[i] in ("blank", "duplicate"):
            return
        if left >= extra:
            yield from (("K" + audit, [(role, text)] + out) for audit, out in search(i + 1, roles + (role[:1] or "?"), left - extra))
        if left >= extra + 1:
            for r in "ua":
                yield from (("R" + audit, [(NAMES[r], text)] + out) for audit, out in search(i + 1, roles + r, left - extra - 1))

    for cost in count():
        if found := list(search(0, "", cost)):
            return cost, *min(found)


def plain_report(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    faults, initials = plain_faults(rows), [r[:1] for _, r, _ in rows]
    cost, audit, out = plain_repair(rows)
    text = "\n".join(f"{r}:{x}" for r, x in out)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest()), out


def random_conversation(seed):
    pick = random.Random(seed)
    return [(pick.choice([None, i, i, i + 1]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             pick.choice(["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "é.", f"Text {i}."])) for i in range(pick.randrange(1, 7))]


FORM = "conv_id long, turn long, role string, text string"


def test_small_conversations_get_the_cheapest_repair(spark):
    conversations = {i: random_conversation(i) for i in range(150)}
    conversations[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    rows = spark.createDataFrame([(i, *r) for i, c in conversations.items() for r in c], FORM).repartition(5)
    reports = {r["conv_id"]: tuple(r)[1:] for r in report_conversations(rows).collect()}
    turns = {}
    for r in repair_conversations(rows).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for i, conversation in conversations.items():
        report, out = plain_report(conversation)
        assert reports[i] == report, conversation
        assert turns.get(i, []) == out
    assert len(reports) == len(conversations)
    assert report_conversations(rows.limit(0)).count() == 0 == repair_conversations(rows.limit(0)).count()


@pytest.mark.parametrize("role", ["mixed", "user", "blank"])
def test_long_conversations_are_settled_in_blocks(monkeypatch, role):
    pick = random.Random(3)

    def repaired(block):
        monkeypatch.setattr(conversation_repair, "_BLOCK_ROWS", block)
        conversation = conversation_repair._Conversation(1, keep_turns=False)
        most = 0
        for i, (r, f) in enumerate(rows):
            conversation.add(i, r, "x", f)
            most = max(most, len(conversation.pending))
        return conversation.report(), most

    rows = [("user" if role != "mixed" else pick.choice(["system", "user", "assistant"]),
             "blank" if role == "blank" else pick.choice(["", "", "truncated", "duplicate"])) for _ in range(3000)]
    (whole, _), (blocks, most) = repaired(10_000), repaired(20)
    assert whole == blocks
    assert most < 200 or role == "user"  # with one role throughout, two ways stay equally cheap to the end
