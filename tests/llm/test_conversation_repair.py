"""Cheapest edits against a search over all of them, and whole conversations, on turns made up for the tests."""

import heapq
import re
from hashlib import sha256

import numpy as np
import pytest

from clearstat.llm import conversation_repair as repair


def by_brute_force(rows):
    """Cheapest edits by trying all paths in order of cost and ASCII; faults and digest from plain loops."""
    rows = sorted(((-2**63 if t is None else t), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, initials, turns = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            if cost < 40:
                heapq.heappush(heap, (cost + 2, audit + "I", i, initials + role[0], turns + (role + ":",)))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, initials, turns))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, initials + (own[:1] or "?"), turns + (f"{own}:{text}",)))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, initials + role[0], turns + (f"{role}:{text}",)))
    numbers = {t for t, _, _ in rows if t != -2**63}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit, "repaired_sha256": sha256("\n".join(turns).encode()).hexdigest()}


def made_up(rng, size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "so", "Well?\n", " ", "", None] + [f"t{i}." for i in range(12)]
    turns = np.cumsum(rng.integers(0, 3, size)) if rng.random() < 0.3 else np.arange(size)
    return [(None if rng.random() < 0.05 else int(t), roles[rng.integers(0, 8)] if rng.random() < 0.3 else ("user", "assistant")[i % 2], texts[rng.integers(0, len(texts))])
            for i, t in enumerate(turns)]


@pytest.mark.parametrize("segment", [128, 2])
def test_reports_equal_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT_TURNS", segment)
    rng = np.random.default_rng(3)
    talks = {i: made_up(rng, int(rng.integers(1, 7))) for i in range(150)}
    rows = spark.createDataFrame([(i, *row, "x") for i, own in talks.items() for row in own], "conv_id long, turn long, role string, text string, place string")
    names = spark.createDataFrame([(i,) for i in [*talks, 999, 999]], "conv_id long")
    got = {r.conv_id: r.asDict() for r in repair.repair_report(spark, rows.repartition(3), names).collect()}
    assert len(got) == len(talks) + 1
    for i, own in talks.items():
        assert got[i] == {"conv_id": i, **by_brute_force(own)}, own
    assert got[999] == {"conv_id": 999, **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0), "audit": "", "repaired_sha256": sha256(b"").hexdigest()}


def test_a_conversation_longer_than_any_task(spark):
    """Thousands of turns of one conversation, among them many equal ones, lie in several segments and partitions."""
    rows = [(1, t, ("user", "assistant")[t % 2], f"turn {t}." if t % 5 else "Again.") for t in range(4000)] + [(2, 0, "user", "Hi."), (2, 1, "assistant", "Hello.")]
    report = {r.conv_id: r for r in repair.repair_report(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()}
    assert (report[1].duplicate, report[1].gaps, report[1].illegal, len(report[1].audit.replace("I", ""))) == (798, 0, 0, 4000)
    assert (report[2].cost, report[2].audit) == (0, "KK")
    turns = repair.repair_conversations(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "turn").collect()
    own = [r for r in turns if r.conv_id == 1]
    assert [r.turn for r in own] == list(range(len(own))) and re.fullmatch("(ua)+", "".join(r.role[0] for r in own))
    assert sha256("\n".join(f"{r.role}:{r.text}" for r in own).encode()).hexdigest() == report[1].repaired_sha256


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(spark, rows).count() == repair.repair_conversations(spark, rows).count() == 0
