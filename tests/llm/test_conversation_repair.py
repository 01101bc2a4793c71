"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

from blotter.llm import conversation_repair as repair


def cheapest_of_all(turns, insertions=3):
    """Cost and audit from trying every edit of every turn."""
    best = None

    def go(k, out, cost, audit, left):
        nonlocal best
        if best and cost > best[0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            best = min(best or (cost, audit), (cost, audit))
        for role in "ua" if left else "":
            go(k, out + role, cost + 5, audit + "I", left - 1)
        if k < len(turns):
            role, fault = turns[k]
            go(k + 1, out, cost + 2, audit + "D", left)
            if fault not in (repair.BLANK, repair.DUPLICATE):
                more = 5 if fault == repair.CUT else 0
                go(k + 1, out + (role or "-"), cost + more, audit + "K", left)
                for other in "ua":
                    go(k + 1, out + other, cost + more + 1, audit + "R", left)

    go(0, "", 0, "", insertions)
    return best


def test_cheapest_audit_equals_a_full_search():
    draw = random.Random(5)
    for _ in range(400):
        turns = tuple((draw.choice(["u", "u", "a", "a", "s", "t", ""]), draw.choice([0, 0, 0, 1, 2, 3]))
                      for _ in range(draw.randint(0, 6)))
        assert repair.audit_of(turns) == cheapest_of_all(turns), turns


def test_audits_are_ordered_like_their_letters():
    draw, audits = random.Random(3), repair.Audits()
    nodes = {"": 0}
    for _ in range(300):
        text = draw.choice(list(nodes))
        letter = draw.choice("DIKR")
        nodes.setdefault(text + letter, audits.extend(nodes[text], letter))
    for a in draw.sample(list(nodes), 60):
        for b in draw.sample(list(nodes), 60):
            assert audits.less(nodes[a], nodes[b]) == (a < b), (a, b)
            assert audits.same(nodes[a], nodes[b]) == (a == b)


def plain(turns):
    """Audit and repaired turns of one conversation, from its turns in order."""
    seen, codes = set(), []
    for role, text in turns:
        codes.append((role[:1], repair.fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    cost, audit = repair.audit_of.__wrapped__(tuple(codes))
    return cost, audit, repair.applied(turns, audit)


def test_long_conversation_is_solved_in_parts(spark):
    draw = random.Random(8)
    turns = [(draw.choice(["user", "assistant", "assistant", "system"]), f"Made-up turn {draw.randint(0, 9000)}{draw.choice('.?! ')}")
             for _ in range(23_000)]
    rows = [(7, k, role, text) for k, (role, text) in enumerate(turns)]
    rows += [(c, k, role, f"Turn {k}.") for c in range(8, 40) for k, role in enumerate(["user", "assistant"])]
    found = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    parts = found.where("conv = '7'").orderBy("part").collect()
    cost, audit, after = plain(turns)
    assert len(parts) > 2
    assert "".join(p.audit for p in parts) == audit and sum(p.cost for p in parts) == cost
    assert [tuple(t) for p in parts for t in p.repaired] == after
    summary = {r.conv: r for r in repair.summaries(found).collect()}
    assert len(summary) == 33 and summary["7"].audit == audit and summary["7"].gaps == 0
    assert all(summary[str(c)].audit == "KK" and summary[str(c)].cost == 0 for c in range(8, 40))


def test_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 3, "assistant", None), (1, 3, "assistant", "Third."), (1, 7, "assistant", "Third."),
            (None, 1, None, "No role."), (2, 5, "user", " \n"), (3, 1, "user", "x" * 200_000)]
    frame = spark.createDataFrame([(*r, "?") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = {r.conv: r for r in repair.summaries(repair.repair(frame)).collect()}
    first = got["1"]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.audit) == (3, 1, 1, 0, "KDKD")
    assert got[None].audit == "D" and got["2"].blank == 1 and got["3"].truncated == 1
    assert repair.summaries(repair.repair(frame.limit(0))).count() == 0
