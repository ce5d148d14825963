"""Byte-pair encoding by guess and check: the longest vocabulary entries are
proposed from the left, all neighbouring pairs are checked at once, and only
words with a pair that merging would not leave apart are merged exactly."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from bracketeer.llm.chunks import look_up, worker_table
from bracketeer.llm.merging import NEVER, Merges
from bracketeer.llm.texts import map_texts

class Pairs(Merges):
    """Merge rules of a byte-level vocabulary, with checks of neighbours.

    Merging goes by rank, so the last token of a left part passes through
    the right halves of its merge tree, and the first token of a right part
    through the left halves of its own. Two neighbours stay apart unless two
    such halves can merge while both are there.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.bytes = [b""] * self.size
        for name, i in self.names.items():
            self.bytes[i] = bytes(map(self.letters.__getitem__, name))
        self.ids = {self.bytes[i]: i for i in self.names.values()}
        for name, i in self.special.items():
            self.bytes[i] = name.encode()
        #: The entries for search from the left, each byte as one character.
        self.entries = ahocorasick.Automaton()
        for b, i in self.ids.items():
            self.entries.add_word(b.decode("latin-1"), i)
        self.entries.make_automaton()
        self.halves = np.full((2, self.size), -1)
        self.born = np.full(self.size, -1)
        for rank in range(len(self.made) - 1, -1, -1):
            self.halves[:, self.made[rank]] = self.left[rank], self.right[rank]
            self.born[self.made[rank]] = rank
        # A token is sound if merging its bytes leads to it and nothing else.
        first = self.crossing(self.left, self.right) == self.born[self.made]
        self.sound = np.zeros(self.size, bool)
        self.sound[[i for b, i in self.ids.items() if len(b) == 1]] = True
        for rank, token in enumerate(self.made):
            self.sound[token] = first[rank] and self.sound[self.left[rank]] and self.sound[self.right[rank]]
        self.apart: dict[int, bool] = {}

    def crossing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of each pair."""
        found = np.full(len(a), NEVER)
        rows, x, x_ends = np.arange(len(a)), a, np.full(len(a), NEVER)
        while len(rows):
            inner, y, y_ends = np.arange(len(rows)), b[rows], np.full(len(rows), NEVER)
            while len(inner):
                r = self.rank(x[inner], y)
                # Of two equal merges the left one comes first.
                hit = (r != NEVER) & (r < x_ends[inner]) & (r <= y_ends)
                np.minimum.at(found, rows[inner[hit]], r[hit])
                more = self.halves[0, y] >= 0
                inner, y, y_ends = inner[more], self.halves[0, y[more]], self.born[y[more]]
            more = self.halves[1, x] >= 0
            rows, x, x_ends = rows[more], self.halves[1, x[more]], self.born[x[more]]
        return found

    def propose(self, word: bytes) -> list[int]:
        """Longest entries from the left; every single byte has an entry."""
        return [i for _, i in self.entries.iter_long(word.decode("latin-1"))]

    def words_to_ids(self, words: list[str]) -> list[bytes]:
        """Proposals where they stand the check, exact merging elsewhere."""
        proposed = [self.propose(w.encode()) for w in words]
        bad = self.wrong(proposed)
        failing = np.flatnonzero(bad).tolist()
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        raw = np.fromiter((t for p in proposed for t in p), "<u4", sizes.sum()).tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        out = [raw[a:b] for a, b in zip([0, *ends], ends)]
        for at, exact in zip(failing, self.exact([words[i] for i in failing])):
            out[at] = exact
        return out

    def wrong(self, proposed: list[list[int]]) -> np.ndarray:
        """For each proposal, whether exact merging gives something else."""
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, sizes.sum())
        word = np.repeat(np.arange(len(proposed)), sizes)
        bad = np.zeros(len(proposed), bool)
        bad[word[~self.sound[flat]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        fresh = np.array([p for p in pairs.tolist() if p not in self.apart], np.int64)
        if len(self.apart) > 2_000_000:
            self.apart.clear()
            fresh = pairs
        self.apart.update(zip(fresh.tolist(), (self.crossing(fresh // self.size, fresh % self.size) == NEVER).tolist()))
        apart = np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))
        bad[word[inside[~apart[back]]]] = True
        return bad


@lru_cache(maxsize=2)
def pairs_of(path: str) -> Pairs:
    """The vocabulary of a file, loaded once per Python worker."""
    return Pairs(path)


def encode(texts: list[str], path: str) -> list[bytes]:
    """Ids of each whole text as little-endian 32-bit integers."""
    pairs = pairs_of(path)
    found = look_up(texts, worker_table("ids", path), lambda parts: pairs.encode(parts, pairs.words_to_ids))
    return list(map(b"".join, found))


def decode(ids: bytes, path: str) -> str:
    """The text of ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(pairs_of(path).bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``ids``, the token ids of the
    whole text as little-endian 32-bit integers. A null text has none."""
    return map_texts(docs, "ids binary", lambda texts: {"ids": encode(texts, vocabulary)})


def decoded(rows: DataFrame, vocabulary: str) -> DataFrame:
    """The way back: doc_id and text of rows with doc_id and ``ids``."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([decode(i or b"", vocabulary) for i in batch.column("ids").to_pylist()])],
                names=["doc_id", "text"])

    schema = rows.select("doc_id").schema.add("text", "string")
    return rows.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digest of both ways, without storing ids: doc_id, n_tokens and the
    SHA-256 of the ids and of the decoded text in UTF-8."""
    def digest(texts: list[str]) -> dict[str, list]:
        ids = encode(texts, vocabulary)
        return {"n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(decode(i, vocabulary).encode()).hexdigest() for i in ids]}

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)
