"""Near duplicates by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import components, join_hot, map_texts
from bracketeer.session import checkpointed

#: Quarters of a fingerprint. Two that differ in at most two bits agree on at
#: least two quarters, so every link lies within a shard of such a pair.
BAND_BITS = 16
BANDS = 64 // BAND_BITS


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned
    integer: a bit is 1 if it is set in over half of their XXH64 (seed 42).
    Fewer words make one shingle; a text without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know A-Z and ASCII white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(words_per_shingle, len(words)))))
    hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """Integers in a tree whose children are keyed by their Hamming distance
    to the parent: what lies within a radius of a query is below edges whose
    key differs from the parent's distance by no more than that radius."""

    def __init__(self, root: int):
        self.root = (root, {})

    def within(self, value: int, radius: int) -> list[int]:
        """All members at a distance of at most ``radius``."""
        found, waiting = [], [self.root]
        while waiting:
            member, children = waiting.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            for key in range(distance - radius, distance + radius + 1):
                if key in children:
                    waiting.append(children[key])
        return found

    def add(self, value: int) -> None:
        member, children = self.root
        while distance := (member ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            member, children = children[distance]


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` within ``radius`` of each other,
    directly or through others: at most one per value."""
    tree, parent, links = BKTree(values[0]), {values[0]: values[0]}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values[1:]:
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``prints`` (one column
    ``fingerprint``, no value twice) into their groups.

    Every fingerprint goes to the shard of each pair of its quarters, and
    each shard's tree is built where its rows meet.
    """
    if radius > BANDS - 2:
        raise ValueError(f"shards hold links of at most {BANDS - 2} bits")
    band = [F.shiftrightunsigned("fingerprint", BAND_BITS * i).bitwiseAND(F.lit((1 << BAND_BITS) - 1)) for i in range(BANDS)]
    keys = [F.struct(F.lit(n).alias("bands"), (band[i] * (1 << BAND_BITS) + band[j]).alias("bits"))
            for n, (i, j) in enumerate(combinations(range(BANDS), 2))]
    dealt = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard")).select("shard.*", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting = None, []

        def done() -> pa.RecordBatch:
            links = np.array(shard_links(waiting, radius) or np.empty((0, 2)), np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            bands, bits = (batch.column(i).to_numpy() for i in (0, 1))
            values = batch.column(2).to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero((np.diff(bits) != 0) | (np.diff(bands) != 0)) + 1).tolist(), len(bits)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if shard != (key := (bands[start], bits[start])):
                    if len(waiting) > 1:
                        yield done()
                    shard, waiting = key, []
                waiting += values[start:stop].tolist()
        if len(waiting) > 1:
            yield done()

    return (dealt.repartition("bands", "bits").sortWithinPartitions("bands", "bits", "fingerprint")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed 64 bits) and
    component_id, the smallest doc_id that links of at most ``radius``
    differing bits lead to, itself included. Null and blank texts share the
    fingerprint 0. Rows without doc_id never name a group that has another."""
    def prints(texts: list[str]) -> dict[str, np.ndarray]:
        return {"fingerprint": np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)}

    marked = checkpointed(map_texts(docs, "fingerprint long", prints))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_links(classes.select("fingerprint"), radius))
    rooted = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return join_hot(marked, groups, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """Rows of ``docs`` that are the first of their group of near duplicates,
    with their columns; rows without doc_id stay."""
    later = near_duplicates(docs, words_per_shingle, radius).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
