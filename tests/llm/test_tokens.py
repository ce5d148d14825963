"""Token counts, encoding and packing against the tokenizer library."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from bracketeer.llm import bpe, chunks, counts, packing
from bracketeer.llm.merging import merges


def library(path, texts):
    return chunks.encode_all(path, [t or "" for t in texts])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_merging_equals_library(vocabulary, name, texts):
    path = vocabulary(name)
    found = chunks.look_up([t or "" for t in texts], {}, merges(path).encode)
    assert [np.frombuffer(b"".join(f), "<u4").tolist() for f in found] == library(path, texts)


def test_random_strings_encode_as_in_library(vocabulary):
    rng, path = random.Random(3), vocabulary("byte_bpe_50k.json")
    letters = ["a", "b", " ", "  ", "\n", "'s", "'", "1", "²", "é", "ß", "!", "...", "\t", "the", "ing", " ", "ſ", "-", "aa"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in bpe.encode(texts, path)] == library(path, texts)


def test_token_counts(docs, vocabulary, none, odd):
    path = vocabulary("byte_bpe_50k.json")
    rows = docs.collect()
    want = {r.doc_id: (len((r.text or "").encode()), len(i)) for r, i in zip(rows, library(path, [r.text for r in rows]))}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.token_counts(docs, path).collect()} == want
    assert counts.token_counts(none, path).count() == 0
    assert counts.token_counts(odd, path).count() == odd.count()


def test_round_trip(docs, vocabulary, none, odd):
    path = vocabulary("byte_bpe_50k.json")
    rows = docs.collect()
    want = {r.doc_id: (len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256((r.text or "").encode()).hexdigest())
            for r, i in zip(rows, library(path, [r.text for r in rows]))}
    found = bpe.round_trip(docs, path).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == want
    back = bpe.decoded(bpe.encoded(docs, path), path)
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text or "" for r in rows}
    assert bpe.round_trip(none, path).count() == 0
    assert bpe.round_trip(odd, path).count() == odd.count()


def test_packing(docs, vocabulary, none, odd):
    path, capacity = vocabulary("word_bpe_49k.json"), 500
    parts = packing.pieces(docs, path, capacity)
    found = packing.pack(parts, 1, capacity).collect()
    rows = docs.collect()
    whole = {r.doc_id: np.array([*i, 1], "<u4").tobytes() for r, i in zip(rows, library(path, [r.text for r in rows]))}
    by_doc, filled = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append((r.piece, r.start, r.ids))
        filled[r.sequence_id].append((r.offset, r.length))
    for doc_id, pieces in by_doc.items():
        pieces.sort()
        assert b"".join(p[2] for p in pieces) == whole[doc_id]
        assert [p[:2] for p in pieces] == [(i, i * capacity) for i in range(math.ceil(len(whole[doc_id]) / 4 / capacity))]
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(filled) <= 1.03 * sum(r.length for r in found) / capacity + 2
    assert packing.packed(none, path).count() == 0
    assert packing.packed(odd, path).count() == odd.count()


def test_place_meets_the_sum_of_squares_rule():
    """Against a plain search for the place with the smallest sum."""
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 20) for _ in range(300)), reverse=True)
    bins, _ = packing.place(lengths, 20)
    gaps: list[int] = []
    for n, b in zip(lengths, bins):
        def total(at, gaps=gaps, n=n):
            after = [*gaps, 20] if at == len(gaps) else list(gaps)
            after[at] -= n
            return sum(after.count(g) ** 2 for g in set(after) if g)
        fits = [i for i, g in enumerate(gaps) if g >= n] + [len(gaps)]
        assert total(b) == min(map(total, fits))
        if b == len(gaps):
            gaps.append(20)
        gaps[b] -= n


def test_only_special_tokens_reach_the_library(texts, vocabulary, monkeypatch):
    """Foreign letters, curly quotes and rare white space are proposed and
    checked like any text; very long words that fail the check are the other
    exception."""
    from bracketeer.llm import merging
    from bracketeer.llm.chunks import encode_all

    asked = []
    monkeypatch.setattr(merging, "encode_all", lambda path, parts: asked.extend(parts) or encode_all(path, parts))
    path = vocabulary("byte_bpe_50k.json")
    some = [t for t in texts if t] + ["“Да” — 日本語、ὅς ἥ ½", "a\u00a0b\u2003c"]
    assert [np.frombuffer(i, "<u4").tolist() for i in bpe.encode(some, path)] == encode_all(path, some)
    assert all("<|" in part or len(part.encode()) > merging.LONGEST for part in asked)
