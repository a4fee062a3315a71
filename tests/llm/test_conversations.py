"""Conversation repair against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from carbonledger.llm.conversations import find_edits, repair_report, repaired_turns, turn_blocks

EMPTY = hashlib.sha256().hexdigest()


def search(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits of (role, text, fault), by trying them in order of cost and initials."""
    def whole(roles):
        return re.fullmatch("(s?(ua)+)?", roles)

    def begun(roles):
        return any(whole(roles + end) for end in ("", "a", "ua"))

    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and whole(roles):
            return cost, audit, list(out)
        state = (i, roles[-1:], roles == "")
        if state in seen:
            continue
        seen.add(state)
        steps = [(3, "I", i, name, "") for name in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append((4, "D", i + 1, None, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps.append((more, "K", i + 1, role, text))
                steps += [(3 + more, "R", i + 1, name, text) for name in ("user", "assistant")]
        for price, letter, at, role, text in steps:
            now = roles if role is None else roles + (role[:1] or " ")
            if begun(now):
                heapq.heappush(queue, (cost + price, audit + letter, at, now, out if role is None else (*out, (role, text))))


def expected(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, said = [], set()
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not last else "duplicate" if (role, text) in said else "truncated" if last[-1] not in ".!?" else ""
        said.add((role, text))
        turns.append((role, text, fault))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] or " " for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = search(turns)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    faults = [sum(t[2] == name for t in turns) for name in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, digest


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, found = random.Random(8), []
    texts = ["Yes.", "No!", "Well", "So?", "", " \t", None, "Ok.", "Ünd. ", "x" * 5_000 + "."]
    for conv_id in [None, *range(150)]:
        for i in range(rng.randint(1, 12)):
            role = rng.choice([("user", "assistant")[i % 2]] * 6 + ["user", "system", "tool", "", None])
            turn = rng.choice([i] * 8 + [None, i + 3])
            found += [(conv_id, turn, role, rng.choice(texts))] * rng.choice([1, 1, 1, 1, 2])
    found += [(500, i, ("assistant", "user")[i % 2], f"Turn {i}." if i % 7 else "Cut") for i in range(60)]
    found += [(501, 1, "user", "Same.")] * 40
    return found


@pytest.mark.parametrize("block_turns", [512, 3])
def test_cheapest_repairs(spark, rows, block_turns):
    turns = spark.createDataFrame([(*row, "y", 1) for row in rows], "conv_id long, turn long, role string, text string, audit string, block int")
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(900,), (900,)], "conv_id long"))
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns.repartition(6), ids, block_turns).collect()}
    by_id = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {k: expected([r[1:] for r in group]) for k, group in groupby(by_id, key=lambda r: r[0])}
    assert got == want | {900: (0, 0, 0, 0, 0, 0, "", EMPTY)}


def test_repaired_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "There?"), (1, 2, "assistant", "Yes.")],
                                  "conv_id long, turn long, role string, text string")
    blocks = turn_blocks(turns)
    edits = find_edits(blocks)
    assert [r.audit for r in edits.collect()] == ["KIKK"]
    assert [tuple(r) for r in repaired_turns(blocks, edits).orderBy("position").collect()] == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", ""), (1, 2, "user", "There?"), (1, 3, "assistant", "Yes.")]
    none = turns.limit(0)
    assert repair_report(none, none).count() == 0
    assert [r.repaired_sha256 for r in repair_report(none, turns).collect()] == [EMPTY]
