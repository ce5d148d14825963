"""Exact and near duplicates, shards and connected components against
brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from bracketeer.llm import exact, sharding, simhash
from bracketeer.llm.texts import components


@pytest.mark.parametrize(("block", "bits"), [(exact.BLOCK, exact.NAME_BITS), (50, 63), (50, 3)])
def test_exact_duplicates(docs, block, bits):
    """Small blocks make many rounds, names of three bits many clashes."""
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[ \t-\r]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = {}
    for text, rows in groups.items():
        for _, doc_id in rows:
            keep = min(rows)[1]
            want[doc_id] = (keep, len(rows), doc_id == keep, hashlib.sha256(text.encode()).hexdigest())
    found = exact.exact_duplicates(docs, block, bits).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    assert len(found) == docs.count()


def test_exact_duplicates_of_odd_rows(odd, none, docs):
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(odd, 50).collect())
    assert found == Counter({(None, None, 1, True): 1, (None, 3, 2, False): 1, (1, 1, 3, True): 2, (1, 1, 1, True): 1,
                             (2, 1, 3, False): 1, (3, 3, 2, True): 1})
    assert exact.exact_duplicates(none).count() == 0
    kept = exact.keep_one(docs)
    assert kept.columns == docs.columns
    assert exact.exact_duplicates(kept).where("not kept").count() == 0
    assert exact.exact_duplicates(kept).select("text_sha256").distinct().count() == kept.count()


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, odd, none):
    rows = {r.doc_id: plain_fingerprint(r.text or "") for r in docs.collect()}
    want = {i: i for i in rows}
    for _ in rows:
        want = {i: min(want[j] for j in rows if (rows[i] ^ rows[j]).bit_count() <= 2) for i in rows}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (rows[i], want[i]) for i in rows}
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.near_duplicates(odd).count() == odd.count()
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(want.values()))


def test_tree_search_and_links():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = list({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(300)})
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == sorted(w for w in values if (v ^ w).bit_count() <= 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in simhash.shard_links(values, 2))


def test_components(spark):
    """Chains, a star, a ring and a pair, with links in any order."""
    chain = [(i, i + 1) for i in range(0, 40)]
    links = chain + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)] + [(-5, 300), (300, -5)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200, 202: 200}
                     | {-5: -5, 300: -5})


@pytest.mark.parametrize("shards", [2, 8])
def test_shards(docs, odd, none, shards):
    found = sharding.shard_documents(docs, shards).collect()
    slots, texts = defaultdict(list), {r.doc_id: r.text or "" for r in docs.collect()}
    groups = defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
        assert r.size == len(texts[r.doc_id].encode()) + 1
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) - 1 for s in groups.values()) <= shards // 2
    assert sharding.shard_documents(none).count() == 0
    assert sharding.shard_documents(odd, 3).count() == odd.count()


def test_shards_of_one_large_group(spark):
    """Two thirds of the rows are equal; they fill whole shards."""
    rows = [(i, "same" if i % 3 else f"text {i}") for i in range(900)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes.values()) == [112, 112, 112, 112, 113, 113, 113, 113]


@pytest.mark.parametrize("rounds", [0, sharding.ROUNDS])
def test_shards_keep_groups_whole(spark, rounds):
    """A third of the rows are equal and fill shards; all smaller groups stay
    whole, wherever they start and move."""
    texts = ["same"] * 800 + [f"group {i}" for i in range(300) for _ in range(2 + i % 5)] + [f"text {i}" for i in range(400)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8, rounds).collect()
    groups = defaultdict(set)
    for r in found:
        groups[texts[r.doc_id]].add(r.shard)
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(groups.pop("same")) == 3
    assert [t for t, s in groups.items() if len(s) > 1] == []


def test_shards_draw_similar_texts_together(spark):
    """Of 60 families of near copies, fewer and fewer pairs lie in different
    shards from round to round, and shards stay even."""
    texts = [(f, f". Family {f}, ".join(f"sentence {i}" for i in range(9) if i != k)) for f in range(60) for k in range(5)]
    texts += [(None, f"single {i}") for i in range(100)] + [(60, "same. All the same")] * 90
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    cuts = []
    for rounds in (0, 1, 3, 6):
        shard = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 4, rounds).collect()}
        sizes = Counter(shard.values())
        assert len(shard) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
        families = defaultdict(list)
        for i, (family, _) in enumerate(texts):
            families[family].append(shard[i])
        cuts.append(sum(a != b for f in range(60) for i, a in enumerate(families[f]) for b in families[f][:i]))
        assert len(set(families[60])) == 1
    assert cuts == sorted(cuts, reverse=True) and cuts[-1] < cuts[0] / 5, cuts
