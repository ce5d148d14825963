"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

from bracketeer.llm import passages


def plain(texts: dict[int, bytes]) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data, gone = texts[doc_id], bytearray(len(texts[doc_id]))
        for at in range(len(data) - 99):
            if (window := data[at:at + 100]) in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        out[doc_id] = (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_passages(docs, odd, none):
    want = plain({r.doc_id: (r.text or "").encode() for r in docs.collect()})
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(docs).collect()}
    assert found == want
    assert sum(n > 0 for n, _, _ in want.values()) > 15
    assert passages.without_repeats(none).count() == 0
    assert passages.without_repeats(odd).count() == odd.count()


def test_edited_copies(spark):
    """Copies with changed bytes, shifted and cut, of a text made up here."""
    rng = random.Random(11)
    base = "".join(rng.choices("abcdefgh é", k=3000))
    texts = {}
    for i in range(80):
        start = rng.randrange(1500)
        part = list(base[start:start + rng.randint(90, 1500)])
        for _ in range(rng.randint(0, 6)):
            part[rng.randrange(len(part))] = rng.choice("xyz")
        texts[i * 7 % 80] = "".join(rng.choices("ijkl", k=rng.randint(0, 50))) + "".join(part)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(rows).collect()}
    assert found == plain({i: t.encode() for i, t in texts.items()})


def test_crowded_anchors(spark):
    """Many texts share a passage and differ beside it, so that their windows
    are dealt out one by one."""
    rng = random.Random(3)
    line = "".join(rng.choices("abcdefgh ", k=90))
    texts = {i: "".join(rng.choices("ijk ", k=rng.randint(0, 60))) + line + "".join(rng.choices("xy", k=rng.choice([3, 9, 80])))
             for i in range(400)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    want = plain({i: t.encode() for i, t in texts.items()})
    around = [r.around for r in passages.judged_stretches(rows).collect()]
    assert max(around) >= passages.CROWDED
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(rows).collect()} == want
    assert sum(n > 0 for n, _, _ in want.values()) > 20


def test_texts_are_shuffled_once(docs):
    """Both joins read one exchange of the texts."""
    found = passages.without_repeats(docs)
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
