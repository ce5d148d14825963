"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from bracketeer.llm import search


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain(texts: dict[int, str | None], item: str | None, k: int) -> list[tuple[int, int]]:
    held = {i: Counter(words(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in held.items() if c}
    n, total, out = len(sizes), sum(sizes.values()), []
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in held.values()) + 1))) for t in set(words(item))}
    for i, size in sizes.items():
        m = 25 + 75 * size * n // total
        score = sum(weight[t] * (10**9 * held[i][t] // (1000 * held[i][t] + 8 * m)) for t in words(item))
        out += [(-score, i)] * (score > 0)
    return [(i, -s) for s, i in sorted(out)[:k]]


def test_best_documents(spark, docs, odd, none):
    texts = {r.doc_id: r.text for r in docs.collect()}
    some = [t for t in texts.values() if t]
    items = [some[3][:200], some[8][50:90], "THE the Ba é", None, "", "nowhere", " ".join(t[:30] for t in some[:20]), some[3][:200]]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {i: [] for i in range(len(items))}
    for r in search.search(docs, rows).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == {i: plain(texts, t, 10) for i, t in enumerate(items)}
    assert search.search(none, rows).count() == 0 and search.search(docs, rows.limit(0)).count() == 0
    assert all(r.doc_id is not None for r in search.search(odd, rows).collect())


def test_skipped_blocks_hold_nothing_better():
    """An index finds what scoring all its documents finds, ties included."""
    rng = np.random.default_rng(2)
    for _ in range(20):
        sizes = rng.integers(0, 12, 300)
        held = np.concatenate([rng.choice(40, n, replace=False, p=np.arange(1, 41) / 820) for n in sizes])
        shares = rng.integers(0, 6, len(held)) * (41 - held)
        index = search.Index(rng.permutation(300), sizes, held, shares, 40)
        items = [(np.sort(rng.choice(40, 6, replace=False)), rng.integers(1, 3, 6)) for _ in range(9)]
        for (terms, times), (ids, scores) in zip(items, index.best(items, 10)):
            weight = np.zeros(40, int)
            weight[terms] = times
            every = np.bincount(index.row, shares * weight[held], 300).astype(int)
            want = sorted((-s, i) for s, i in zip(every.tolist(), index.ids.tolist()) if s > 0)[:10]
            assert [(-s, i) for i, s in zip(ids.tolist(), scores.tolist())] == want
