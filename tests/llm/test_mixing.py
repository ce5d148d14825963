"""Mixing of sources against the rule worked out step by step."""

from __future__ import annotations

from collections import defaultdict

import pytest

from bracketeer.llm import mixing


def shared(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Targets by resharing what sources at their limit leave, until none is
    above it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        out = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if s not in capped and out[s] > most * sizes[s]}
        if not above:
            return out
        capped |= above


def sources(spark, sizes: dict):
    """One document of one word for each word of a source, and a few longer ones."""
    rows = [(s, 1) for s, n in sizes.items() for _ in range(n - n // 3 * 2)] + [(s, 2) for s, n in sizes.items() for _ in range(n // 3)]
    return spark.createDataFrame([(i, s, "word " * n, 1) for i, (s, n) in enumerate(rows)], "doc_id long, source string, text string, key int")


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 40, "é": 300, None: 60, "Z": 5}, {"x": 7}, {None: 30, "": 30}])
def test_targets_and_words_taken(spark, sizes):
    rows = mixing.mixed(sources(spark, sizes)).join(sources(spark, sizes).select("doc_id", "source"), "doc_id").collect()
    want, taken = shared(sizes), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_larger_budgets_keep_what_smaller_ones_take(spark):
    docs = sources(spark, {"a": 500, "b": 200})
    small, large = ({r.doc_id: r.copies for r in mixing.mixed(docs, share=s).collect()} for s in (0.4, 0.9))
    assert all(small[i] <= large[i] for i in small) and sum(small.values()) < sum(large.values())


def test_odd_rows(docs, odd, none):
    assert mixing.mixed(none).count() == 0 and mixing.mixture(none).count() == 0
    assert mixing.mixed(odd).count() == odd.count()
    found = {r.doc_id: r.copies for r in mixing.mixed(docs).collect()}
    mix = mixing.mixture(docs)
    assert mix.columns == docs.columns and mix.count() == sum(found.values())
