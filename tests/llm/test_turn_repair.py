"""Conversation repair against a search over every edit; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from sensorlake.llm import turn_repair
from sensorlake.llm.turn_repair import Costs

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, seen long, fault string, audit string"


def faults(turns):
    """Each turn's first fault."""
    seen, out = set(), []
    for role, text in turns:
        said = text.rstrip(turn_repair.SPACE)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns, costs):
    """``(cost, audit, repaired turns)`` of the first of all sound repairs, by cost and audit."""
    marks = faults(turns)

    @cache
    def rest(at, before, inserts):
        """The best edits from turn ``at`` on, after the roles ``before`` (the last two count), with so many inserts left."""
        out = [(0, "", ())] if at == len(turns) and SOUND.fullmatch(before) else []

        def follow(letter, cost, turn, at, left):
            roles = before + turn[0][:1] if turn else before
            if any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
                short = roles if len(roles) < 4 else roles[:-2]
                best = rest(at, short, left)
                if best:
                    out.append((best[0] + cost, letter + best[1], ((turn,) if turn else ()) + best[2]))

        for role in ("user", "assistant") if inserts else ():
            follow("I", costs.insert, (role, ""), at, inserts - 1)
        if at < len(turns):
            (role, text), mark = turns[at], marks[at]
            stays = costs.truncated if mark == "truncated" else 0
            follow("D", costs.delete, None, at + 1, inserts)
            if mark not in ("blank", "duplicate"):
                follow("K", stays, (role, text), at + 1, inserts)
                for new in ("user", "assistant"):
                    follow("R", costs.rerole + stays, (new, text), at + 1, inserts)
        return min(out, default=None)

    return rest(0, "", 2 * len(turns) + 2)


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=7, insert=1, truncated=2)])
def test_repairs_equal_a_full_search(spark, costs):
    rng = random.Random(11)
    texts = ["Hi.", "Yes!", "cut", " ", "Why?\n", "ü"]
    chats = [[(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts))
              for _ in range(rng.randint(1, 7))] for _ in range(80)]
    rows = [(c, t, *turn, 0, "", "") for c, chat in enumerate(chats) for t, turn in enumerate(chat)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in turn_repair.repair(spark.createDataFrame(rows, SCHEMA), costs).collect()}
    assert len(got) == len(chats)
    for c, chat in enumerate(chats):
        cost, audit, kept = cheapest(chat, costs)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        marks, initials = faults(chat), "".join(role[0] for role, _ in chat)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), chat
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_long_conversations_do_not_depend_on_the_block(monkeypatch):
    rng = random.Random(2)
    turns = [(1, i, rng.choice([b"user", b"assistant", b"system"]), b"%d" % i, rng.choice([None, None, "blank", "truncated"]))
             for i in range(700)]
    costs = Costs(rerole=2, delete=3, insert=2, truncated=1)
    short = list(turn_repair.repairs(turns, costs))
    monkeypatch.setattr(turn_repair, "BLOCK", 1000)
    monkeypatch.setattr(turn_repair, "PLACES", 3 * 1001 + 1)
    assert short == list(turn_repair.repairs(turns, costs))


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 2, "assistant", "Ho."), (1, 5, "user", "Hi."), (2, None, "user", "One."),
            (2, None, "assistant", "Two."), (3, 1, "system", "x" * 200_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in turn_repair.repair(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal) == (2, 1, 1, 2)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "RR", 2)
    assert (got[3].audit, got[3].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair(table.limit(0)).count() == 0
