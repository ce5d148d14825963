"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation reads ``(s?(ua)+)?`` by the initials of its roles: an
optional system turn, then user and assistant in turn. Turns are aligned to
each string of that form they could become (edit distance by dynamic
programming, within the band that the best alignment so far leaves open), and
the edits are read back as an audit. Long conversations are aligned in short
runs whose results join into those of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bracketeer.session import checkpointed

#: Turn numbers that one row of turns spans, and turns aligned at once.
SPAN = 256
RUN = 8
#: Cost of each edit. Turns that are kept although they are cut off cost more.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"
#: States while reading roles: nothing yet, after s, after u, after a. Each
#: gives the next role and the state behind it.
START = 0
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"u": "user", "a": "assistant"}
#: A turn in one letter: x must go, else the initial of its role (o for any
#: other), as a capital if its text is cut off.
GONE = "x"


def strings(state: int, length: int) -> Iterator[tuple[str, int]]:
    """Role strings of a length that can follow a state, and where they end."""
    for first in NEXT[state] if length else ("",):
        roles, at = first, NEXT[state][first] if first else state
        while len(roles) < length:
            (role, at), = NEXT[at].items()
            roles += role
        yield roles, at


def align(turns: str, roles: str, limit: float) -> tuple[int, str] | None:
    """Cheapest edits that turn ``turns`` into ``roles`` and, of equal ones,
    the first in alphabetical order; None beyond ``limit``. Nothing is
    inserted behind the last turn (see ``closed``).

    Cells too far from the diagonal to stay within the limit are left out.
    """
    n, m = len(turns), len(roles)

    def least(i: int, j: int) -> int:
        """Cost of the insertions or deletions that both sides of a cell need."""
        return sum(INSERT * d if d > 0 else -DELETE * d for d in (j - i, (m - j) - (n - i)))

    cost = {(n, m): 0}
    steps: dict[tuple[int, int], str] = {}
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) == (n, m) or least(i, j) > limit:
                continue
            ways = []
            if i < n:
                turn = turns[i]
                ways.append((DELETE + cost.get((i + 1, j), limit + 1), "D"))
                if j < m and turn != GONE:
                    after = cost.get((i + 1, j + 1), limit + 1) + CUT_OFF * turn.isupper()
                    if turn.lower() == roles[j]:
                        ways.append((after, "K"))
                    elif roles[j] in ROLES:
                        ways.append((after + RELABEL, "R"))
            if j < m and roles[j] in ROLES and i < n:
                ways.append((INSERT + cost.get((i, j + 1), limit + 1), "I"))
            if ways and (best := min(ways))[0] <= limit:
                cost[i, j], steps[i, j] = best
    if (0, 0) not in cost:
        return None
    i = j = 0
    audit = ""
    while (i, j) != (n, m):
        audit += (step := steps[i, j])
        i, j = i + (step != "I"), j + (step != "D")
    return cost[0, 0], audit


@lru_cache(maxsize=100_000)
def run_table(turns: str) -> dict[tuple[int, int], tuple[int, str]]:
    """For each state before and after a run of turns, the cheapest edits.
    Lengths near the run's own are tried first; those that cannot cost less
    than the best so far are passed over."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    worst = (INSERT + DELETE + CUT_OFF) * (len(turns) + 2)
    for state in NEXT:
        for length in sorted(range(len(turns) + 3), key=lambda n: abs(n - len(turns))):
            for roles, end in strings(state, length):
                known = found.get((state, end), (worst, "Z"))
                if (made := align(turns, roles, known[0])) and made < known:
                    found[state, end] = made
    return found


def joined(left: dict, right: dict) -> dict:
    """The table of two runs, one after the other. Edits of a run end with a
    turn, so the first of equal audits is made of first parts."""
    found: dict = {}
    for (a, b), (cost, audit) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in found or (cost + more, audit + rest) < found[a, d]):
                found[a, d] = cost + more, audit + rest
    return found


def table_of(turns: str) -> dict:
    """The table of any number of turns."""
    found = run_table(turns[:RUN])
    for i in range(RUN, len(turns), RUN):
        found = joined(found, run_table(turns[i:i + RUN]))
    return found


def closed(found: dict) -> tuple[int, str]:
    """The cheapest edits of a whole conversation: what is open behind its
    last turn is closed by insertions."""
    missing = {0: 0, 1: 2, 2: 1, 3: 0}
    return min((cost + INSERT * missing[end], audit + "I" * missing[end]) for (start, end), (cost, audit) in found.items() if start == START)


def letter(role: str, text: str, repeated: bool) -> tuple[str, str]:
    """A turn's letter for alignment, and its fault."""
    bare = text.strip(SPACE)
    if not bare or repeated:
        return GONE, "duplicate" if bare else "blank"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return (initial, "") if bare[-1] in ".!?" else (initial.upper(), "truncated")


def spans(turns: DataFrame) -> DataFrame:
    """Turns of each conversation in order, in rows of bounded size: conv_id,
    span and ``turns`` (turn, role, text, key; null roles and texts are one
    space), with ``earlier``, the keys that spans before this one hold too."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).withColumn("key", key)
    dealt = checkpointed(rows.groupBy("conv_id", F.floor(F.col("turn") / SPAN).alias("span")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "key"))).alias("turns"))
        .withColumn("span", F.coalesce("span", F.lit(-2**63))))
    keys = dealt.select("conv_id", "span", F.explode(F.array_distinct("turns.key")).alias("key"))
    first = keys.groupBy("conv_id", "key").agg(F.min("span").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (keys.join(first, ["conv_id", "key"]).where("span > first")
             .groupBy("conv_id", "span").agg(F.collect_list("key").alias("earlier")))
    return dealt.join(again, ["conv_id", "span"], "left")


NUMBER, TEXT = pa.int64(), pa.string()
SUMMARY = pa.schema({"conv_id": NUMBER, "span": NUMBER, "letters": TEXT, "initials": pa.list_(TEXT), "blank": NUMBER, "duplicate": NUMBER,
                     "truncated": NUMBER, "low": NUMBER, "high": NUMBER, "turns_seen": NUMBER,
                     "table": pa.list_(pa.struct({"before": NUMBER, "after": NUMBER, "cost": NUMBER, "audit": TEXT}))})
AUDIT = pa.schema({"conv_id": NUMBER, "gaps": NUMBER, "blank": NUMBER, "duplicate": NUMBER, "truncated": NUMBER, "illegal": NUMBER, "cost": NUMBER,
                   "audit": TEXT, "parts": pa.list_(pa.struct({"span": NUMBER, "state": NUMBER, "audit": TEXT}))})
REPAIRED = pa.schema({"conv_id": NUMBER, "span": NUMBER, "turns": pa.list_(pa.struct({"role": TEXT, "text": TEXT}))})


def arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cheapest edits of each span (see ``SUMMARY``)."""
    for batch in batches:
        out = []
        for conv_id, span, turns, earlier in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "span", "turns", "earlier"))):
            seen, letters, faults = set(earlier or ()), "", {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
            for t in turns:
                made, fault = letter(t["role"], t["text"], t["key"] in seen)
                seen.add(t["key"])
                letters += made
                faults[fault] += 1
            numbers = [t["turn"] for t in turns if t["turn"] is not None]
            out.append((conv_id, span, letters, [t["role"][:1] for t in turns], faults["blank"], faults["duplicate"], faults["truncated"],
                        min(numbers, default=None), max(numbers, default=None), len(set(numbers)),
                        [dict(zip(("before", "after", "cost", "audit"), (*k, *v))) for k, v in table_of(letters).items()]))
        yield arrow(out, SUMMARY)


def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cheapest edits of whole conversations from their spans."""
    for batch in batches:
        out = []
        for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
            found = {(START, START): (0, "")}
            for p in parts:
                found = joined(found, {(t["before"], t["after"]): (t["cost"], t["audit"]) for t in p["table"]})
            cost, audit = closed(found)
            initials = [x for p in parts for x in p["initials"]]
            numbers = [p for p in parts if p["low"] is not None]
            gaps = max(p["high"] for p in numbers) - min(p["low"] for p in numbers) + 1 - sum(p["turns_seen"] for p in numbers) if numbers else 0
            out.append((conv_id, gaps, *(sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated")),
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, divided(audit, parts)))
        yield arrow(out, AUDIT)


def divided(audit: str, parts: list[dict]) -> list[dict]:
    """The audit of each span and the state before it."""
    out, at, state = [], 0, START
    for i, p in enumerate(parts, 1):
        start, before, left = at, state, len(p["letters"])
        for turn in p["letters"]:
            while audit[at] == "I":
                state, at = NEXT[state]["a" if state == 2 else "u"], at + 1
            if audit[at] != "D":
                state = NEXT[state][turn.lower() if audit[at] == "K" else "a" if state == 2 else "u"]
            at += 1
        out.append({"span": p["span"], "state": before, "audit": audit[start:] if i == len(parts) else audit[start:at]})
    return out


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text):
    gaps in its turn numbers; blank, duplicate and truncated turns, each by
    its first fault; illegal neighbours; cost and letters (keep, relabel,
    delete, insert) of the cheapest edits that make it sound.

    Turns are ordered by number, nulls first, then by role and text. Cheapest
    edits that are equal in cost give the audit that is first in ASCII order.
    """
    return conversations(spans(turns)).drop("parts")


def conversations(dealt: DataFrame) -> DataFrame:
    found = dealt.mapInArrow(summarised, from_arrow_schema(SUMMARY))
    parts = F.sort_array(F.collect_list(F.struct(*(c for c in found.columns if c != "conv_id"))))
    return found.groupBy("conv_id").agg(parts.alias("parts")).mapInArrow(settled, from_arrow_schema(AUDIT))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of each span after its edits."""
    for batch in batches:
        out = []
        for conv_id, span, turns, state, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "span", "turns", "state", "audit"))):
            made, left = [], iter(turns)
            for step in audit:
                turn = next(left) if step != "I" else {"text": ""}
                if step == "D":
                    continue
                role = turn["role"] if step == "K" else ROLES["a" if state == 2 else "u"]
                state = NEXT[state][role[0]]
                made.append({"role": role, "text": turn["text"]})
            out.append((conv_id, span, made))
        yield arrow(out, REPAIRED)


def repaired_spans(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits (see ``audits``) and repaired turns by conv_id and span."""
    dealt = checkpointed(spans(turns))
    found = checkpointed(conversations(dealt))
    edits = found.select("conv_id", F.inline("parts"))
    return found.drop("parts"), dealt.join(edits, ["conv_id", "span"]).mapInArrow(edited, from_arrow_schema(REPAIRED))


def repaired(turns: DataFrame) -> DataFrame:
    """The sound conversations: conv_id, span and place (their order), role
    and text. Inserted turns have an empty text."""
    return repaired_spans(turns)[1].select("conv_id", "span", F.posexplode("turns").alias("place", "turn")).select(
        "conv_id", "span", "place", "turn.role", "turn.text")
