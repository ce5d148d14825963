"""Repair of conversations against a search through all edits. Turns are made
up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from bracketeer.llm import dialogue


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits, then the first audit, by trying every edit in order of
    cost; roles are checked as a whole at the end."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(r"[ \t-\r]", "", text)
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, best = [(0, "", 0, ())], None
    while waiting:
        cost, audit, at, out = heapq.heappop(waiting)
        if best and cost > best[0]:
            return best
        initials = "".join(r[:1] for r, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, "Z"), (cost, audit, list(out)))
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            if audit.count("I") < 3:
                heapq.heappush(waiting, (cost + 5, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, out))
            if faults[at] != "gone":
                more = 5 * (faults[at] == "cut")
                heapq.heappush(waiting, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    if other != role:
                        heapq.heappush(waiting, (cost + 1 + more, audit + "R", at + 1, (*out, (other, text))))


def made_up(rng: random.Random, n: int) -> list[tuple[str, str]]:
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "no", " ", "Why?", f"{i}!", f"{i}."]))
            for i in range(n)]


def test_edits_are_the_cheapest(spark):
    rng = random.Random(5)
    known = {i: made_up(rng, rng.randint(1, 7)) for i in range(300)}
    rows = [(i, 10 * i + k, *t) for i, turns in known.items() for k, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    after = {i: [] for i in known}
    for r in dialogue.repaired(turns).orderBy("conv_id", "span", "place").collect():
        after[r.conv_id].append((r.role, r.text))
    for r in dialogue.audits(turns).collect():
        assert (r.cost, r.audit, after[r.conv_id]) == cheapest(known[r.conv_id]), known[r.conv_id]
        assert r.gaps == 0 and r.illegal == sum(
            a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(known[r.conv_id], known[r.conv_id][1:]))


def test_runs_join_into_the_whole():
    """Cutting turns into runs changes no edit, whatever costs insertions have."""
    rng = random.Random(8)
    for _ in range(60):
        turns = "".join(rng.choices("xsuaoUA", k=12))
        at = rng.randint(0, 12)
        parts = dialogue.joined(dialogue.run_table(turns[:at]), dialogue.run_table(turns[at:]))
        assert dialogue.closed(dialogue.run_table(turns)) == dialogue.closed(parts)


def test_long_and_odd_conversations(spark):
    """One conversation over several spans, with a turn repeated far behind;
    missing roles, texts and turn numbers count as one space or come first."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(600)] + [(1, 700, "user", "4."), (2, None, None, None), (2, 3, "user", "a.")]
    found, after = dialogue.repaired_spans(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, two = found.orderBy("conv_id").collect()
    assert (one.gaps, one.duplicate, one.cost, one.audit) == (100, 1, 2, "K" * 600 + "D")
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (0, 1, 1, 4, "DD")
    assert sum(len(r.turns) for r in after.collect()) == 600
    assert dialogue.audits(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
