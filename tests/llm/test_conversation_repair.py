"""Repairs against a search through all edits, and against the grammar as a pattern."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from quoteflow.llm.conversation_repair import SOUND, cheapest_edits, repair_conversations, summarise_repairs

SOUND_ROLES = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id bigint, turn bigint, role string, text string, position int"


def all_repairs(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits, by trying all role sequences of few turns in order of cost."""
    queue, seen = [(0, "", 0, "")], set()  # cost, edits, turns read, roles so far
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(roles) and SOUND_ROLES.fullmatch(out):
            return cost, audit
        # Only the last roles matter for what may follow.
        if (at, out[:1], out[-2:], len(out) % 2) in seen and len(out) > 3 or len(out) > len(roles) + 3:
            continue
        heapq.heappush(queue, (cost + 2, audit + "I", at, out + "u"))
        heapq.heappush(queue, (cost + 2, audit + "I", at, out + "a"))
        if at < len(roles):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, out))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, out + roles[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 2, audit + "R", at + 1, out + role))
    raise AssertionError


def test_cheapest_edits_equal_a_full_search():
    for n in range(4):
        for roles in itertools.product("sua-", repeat=n):
            for faults in itertools.product(" bt", repeat=n):
                found = cheapest_edits("".join(roles), "".join(faults))
                assert min(found[s] for s in SOUND if s in found) == all_repairs("".join(roles), "".join(faults)), (roles, faults)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """The summary of each conversation, turn by turn. ``rows`` of (conv_id, turn, role, text)."""
    result = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: tuple((v is not None, v) for v in r))
        faults, seen = "", set()
        for _, role, text in turns:
            bare = (text or "").rstrip(" \t\n\x0b\x0c\r")
            faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else " "
            seen.add((role, text))
        roles = "".join(r[0] if r and r[0] in "sua" else "-" for _, r, _ in turns)
        found = cheapest_edits(roles, faults)
        cost, audit = min(found[s] for s in SOUND if s in found)
        lines, at = [], 0
        for edit in audit:
            follow = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit == "I":
                lines.append(follow + ":")
                continue
            _, role, text = turns[at]
            at += 1
            if edit != "D":
                lines.append(f"{role if edit == 'K' else follow}:{text}")
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        assert SOUND_ROLES.fullmatch("".join(x[0] for x in lines))
        result[conv] = (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return result


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_conversations_across_partitions(spark, partitions):
    """Made-up turns, a third of them in one conversation that lies in several partitions."""
    draw = random.Random(3)
    texts = ["Yes.", "No!  \n", "Why?", "cut of", " \t", "", None, "Ünd so.", "More. "]
    rows = []
    for i in range(900):
        conv = 7 if i % 3 == 0 else draw.randrange(60)
        role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = draw.choice(texts) if draw.random() < 0.3 else f"Turn {i}" + draw.choice([".", "", "!"])
        rows.append((conv, draw.choice([None, i // 3, i // 3, i // 3, 5]), role, text))
    rows += rows[:20]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame([(*r, 0) for r in rows], TURNS)
        found = {r[0]: tuple(r)[1:] for r in summarise_repairs(repair_conversations(table)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == expected(rows)


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 3, "user", "Made up?", 0), (1, 4, "user", "So it is.", 0), (1, 4, "user", "So it is.", 0), (1, 6, "system", "Late.", 0)]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("place").collect()
    assert [(e.edit, e.role, e.text, e.turn, e.fault, e.misplaced) for e in edits] == [
        ("K", "user", "Made up?", 3, None, False),
        ("I", "assistant", "", None, None, None),
        ("K", "user", "So it is.", 4, None, True),
        ("D", "user", "So it is.", 4, "d", True),
        ("R", "assistant", "Late.", 6, None, True),
    ]
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
