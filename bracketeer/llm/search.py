"""Ranked search for the words of given items among all documents.

Each task indexes the documents it holds. A term's posting list falls into
blocks of similar documents, and a block's summary is the largest share that
each term has in any of its documents: no document of the block can score more
with an item than the summary does. A block is skipped only where that bound
is below the item's tenth best score so far; all others are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.llm.texts import slices
from bracketeer.session import checkpointed

#: Characters of items that are searched for in one pass over the documents.
ITEM_CHARS = 500_000
#: Postings that a task indexes at once, and documents that stand for the
#: kinds of document among them.
POSTINGS = 4_000_000
KINDS = 32
#: Everything but letters, digits and what lies beyond ASCII parts terms; A-Z
#: become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


def vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """How often each document holds the terms of ``numbers``, and ``n``, how
    many terms it has in all. The table of terms is broadcast: it belongs to
    one pass over the items and is bounded like them."""
    table = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = table.value.get
        for batch in batches:
            for rows in slices(batch.column("row")):
                out = []
                for text in rows.field("text").to_pylist():
                    found = terms(text)
                    held = Counter(map(number, found))
                    held.pop(None, None)
                    out.append((len(found), list(held), list(held.values())))
                n, held, times = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.field("doc_id"), pa.array(n, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                    names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).alias("row"))
    return rows.mapInArrow(count, VECTORS)


def document_counts(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    counts = np.zeros(size, np.int64)
    for r in found.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r["term"]] = r["n"]
    return counts


class Index:
    """Documents of one task: for each, the terms it holds and their shares in
    its score, and for each term the documents that hold it."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, held: np.ndarray, shares: np.ndarray, n_terms: int):
        self.ids, self.held, self.shares, self.n_terms = ids, held, shares, n_terms
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.row = np.repeat(np.arange(len(ids)), sizes)
        kinds = self.kinds()
        order = np.lexsort((self.row, kinds[self.row], held))
        self.postings, self.posted_kinds = self.row[order], kinds[self.row[order]]
        self.lists = np.searchsorted(held[order], np.arange(n_terms + 1))
        #: The largest share that each term has anywhere.
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, held, shares)

    def kinds(self) -> np.ndarray:
        """For each document the most similar of a few, by the cosine of
        their shares; these few are spread evenly over the documents."""
        if not len(self.held):
            return np.zeros(len(self.ids), np.int64)
        chosen = np.unique(np.linspace(0, len(self.ids) - 1, KINDS).astype(int))
        best, kind = np.full(len(self.ids), -1.0), np.zeros(len(self.ids), np.int64)
        for i, doc in enumerate(chosen):
            own = np.zeros(self.n_terms)
            own[self.held[self.starts[doc]:self.ends[doc]]] = self.shares[self.starts[doc]:self.ends[doc]]
            like = np.bincount(self.row, self.shares * own[self.held], len(self.ids)) / (np.linalg.norm(own) or 1)
            closer = like > best
            best[closer], kind[closer] = like[closer], i
        return kind

    def parts(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of ``docs``, and where each one's begin."""
        sizes = self.ends[docs] - self.starts[docs]
        first = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - first, sizes) + np.arange(sizes.sum()), first

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents of each block of a term's list, and the summaries."""
        docs, kinds = (x[self.lists[term]:self.lists[term + 1]] for x in (self.postings, self.posted_kinds))
        cuts = np.flatnonzero(np.diff(kinds)) + 1
        found, summaries = np.split(docs, cuts), np.zeros((len(cuts) + 1, self.n_terms), np.int64)
        for block, summary in zip(found, summaries):
            at, _ = self.parts(block)
            np.maximum.at(summary, self.held[at], self.shares[at])
        return found, summaries

    def best(self, items: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """doc_id and score of the ``k`` best documents of each item, which is
        the terms it holds and how often.

        Terms are opened in the order of their largest shares. An item is done
        when all terms it has left could not lift a new document to its k-th
        best score.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        scored = np.zeros((len(items), len(self.ids)), bool)
        left = [int((self.most[held] * times).sum()) for held, times in items]
        users: dict[int, list[tuple[int, int]]] = {}
        for i, (held, times) in enumerate(items):
            for term, n in zip(held.tolist(), times.tolist()):
                users.setdefault(term, []).append((i, n))
        weights = np.zeros(self.n_terms, np.int64)
        for term in sorted((t for t in users if self.most[t]), key=lambda t: -self.most[t]):
            least = {i: int(found[i][1][-1]) if len(found[i][1]) == k else 1 for i, _ in users[term]}
            waiting = [i for i in least if left[i] >= least[i]]
            docs, summaries = self.blocks(term) if waiting else ([], None)
            for i in waiting:
                held, times = items[i]
                weights[held] = times
                chosen = np.flatnonzero(summaries[:, held] @ times >= least[i])
                fresh = np.concatenate([docs[b] for b in chosen]) if len(chosen) else np.empty(0, np.int64)
                fresh = fresh[~scored[i, fresh]]
                if len(fresh):
                    scored[i, fresh] = True
                    at, first = self.parts(fresh)
                    scores = np.add.reduceat(self.shares[at] * weights[self.held[at]], first)
                    ids, scores = np.concatenate([found[i][0], self.ids[fresh]]), np.concatenate([found[i][1], scores])
                    order = np.lexsort((ids, -scores))[:min(k, np.count_nonzero(scores))]
                    found[i] = ids[order], scores[order]
                weights[held] = 0
            for i, n in users[term]:
                left[i] -= n * int(self.most[term])
        return found


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each row of ``items`` (item_id, text):
    item_id, rank, doc_id and score. Only scores above 0 count; equal ones
    are ranked by doc_id. Null texts have no terms. Documents without doc_id
    count in the statistics but are not listed.

    With N documents that hold a term, L terms in all of them and n in one, a
    term held by df documents weighs ``w = floor(1000 ln((2N + 2)/(2df + 1)))``
    and adds ``w (10**9 tf div (1000 tf + 8 m))`` to the score of a document
    that holds it tf times, where ``m = 25 + 75 n N div L``.

    Items are searched for in blocks, each in one pass over all documents.
    """
    found, block, size = None, [], 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator():
        block.append((row["item_id"], Counter(terms(row["text"]))))
        size += len(row["text"] or "")
        if size > ITEM_CHARS:
            more = searched(docs, block, k, items.schema["item_id"].dataType.simpleString())
            found, block, size = found.union(more) if found else more, [], 0
    if block or found is None:
        more = searched(docs, block, k, items.schema["item_id"].dataType.simpleString())
        found = found.union(more) if found else more
    return found


def searched(docs: DataFrame, items: list[tuple[object, Counter]], k: int, kind: str) -> DataFrame:
    """``search`` for items that are counted already."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for _, held in items for t in held))}
    stored = checkpointed(vectors(docs, numbers))
    n_docs, n_terms = stored.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = document_counts(stored, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    wanted = [(np.array([numbers[t] for t in held], np.int64), np.array(list(held.values()), np.int64)) for _, held in items]
    shared = spark.sparkContext.broadcast((weights, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        gathered: list[tuple] = []

        def done() -> pa.RecordBatch:
            ids, n, sizes, held, times = map(np.concatenate, zip(*gathered))
            m = 25 + np.repeat(75 * n * n_docs // max(n_terms, 1), sizes)
            index = Index(ids, sizes, held, weights[held] * (10**9 * times // (1000 * times + 8 * m)), len(weights))
            found = index.best(wanted, k)
            item = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (item, *map(np.concatenate, zip(*found)))], names=["item", "doc_id", "score"])

        for batch in batches:
            if batch.num_rows:
                held = batch.column("terms")
                gathered.append((batch.column("doc_id").to_numpy(), batch.column("n").to_numpy(), np.diff(held.offsets.to_numpy()).astype(np.int64),
                                 held.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)))
            if sum(len(g[3]) for g in gathered) > POSTINGS:
                yield done()
                gathered = []
        if gathered and wanted:
            yield done()

    best = stored.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(items)], f"item long, item_id {kind}")
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score"))
