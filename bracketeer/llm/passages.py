"""Removal of passages that stand earlier in the corpus, to the byte.

Every window of 100 bytes has an anchor: the place of its smallest hashed run
of 32 bytes. Equal windows have equal anchors wherever they stand, so only
texts around equal anchors need comparing, and neighbouring windows share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import slices
from bracketeer.session import checkpointed

WINDOW = 100
#: Bytes of an anchor (a power of two) and the places it can have in a window.
GRAM = 32
PLACES = WINDOW - GRAM + 1
#: Stretches that a task gathers before it combines them.
GATHERED = 2_000_000
#: Bytes of text around equal anchors that are compared in one go.
COMPARED = 4_000_000
#: Different stretches around one anchor from which on their windows are dealt
#: out one by one, so that no task gets all texts around a frequent passage.
CROWDED = 64
#: An odd factor for hashes of byte runs, and its inverse modulo 2**64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def powers(factor: int, bits: int) -> np.ndarray:
    """factor**0, factor**1, ... up to 2**bits of them, modulo 2**64."""
    factors = np.full(1 << bits, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashes:
    """Hashes of any runs of bytes within one text."""

    def __init__(self, data: np.ndarray):
        bits = len(data).bit_length()
        self.back = powers(int(INVERSE), bits)
        weighed = (data.astype(np.uint64) + np.uint64(1)) * powers(int(FACTOR), bits)[:len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighed, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def stretches(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor, for texts that stand one
    after another in ``data``: first window, number of windows, hash of the
    anchor and hash of all bytes that the windows cover."""
    if len(data) < WINDOW:
        return tuple(np.empty((4, 0), np.int64))
    hashes = Hashes(data)
    starts = np.arange(len(data) - GRAM + 1, dtype=np.int32)
    value, at, width = hashes.of(starts, starts + GRAM), starts, 1
    while width < PLACES:
        step = min(width, PLACES - width)
        later = value[step:] < value[:-step]
        value, at = np.where(later, value[step:], value[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[:len(at)] == text[WINDOW - 1:]
    change = np.flatnonzero((at[1:] != at[:-1]) | (whole[1:] != whole[:-1])) + 1
    first = np.concatenate([[0], change])
    count = np.diff(np.concatenate([first, [len(at)]]))
    first, count = first[whole[first]], count[whole[first]]
    covered = hashes.of(first, first + count + WINDOW - 1) ^ mixed((at[first] - first).astype(np.uint64))
    return first, count, value[first].view(np.int64), covered.view(np.int64)


def texts_of(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, their sizes and where they start."""
    texts = [(t or "").encode() for t in rows.field("text").to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), sizes, np.cumsum(sizes) - sizes


def changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


FOUND = "anchor long, bytes long, doc_id long, start long, windows long, seen boolean"
#: ``around`` is the number of different stretches at an anchor, 0 for a seen one.
JUDGED = "anchor long, doc_id long, start long, windows long, around long"
#: ``window`` is 0 for a stretch with its ``data``; else it is the hash of a
#: single window, which has no data.
OPEN = "anchor long, window long, doc_id long, start long, windows long, data binary"
RUNS = "doc_id long, start long, windows long"


def frame(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[n.split()[0] for n in names.split(", ")])


def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of a task's texts. Of equal ones only the first can be new;
    the others are marked as ``seen`` here, so that a passage that many texts
    share leaves a task once."""
    gathered: list[list[np.ndarray]] = []

    def done() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*gathered)]
        order = np.lexsort(columns[3::-1])
        columns = [c[order] for c in columns]
        return frame([*columns, ~changes(columns[0], columns[1])], FOUND)

    for batch in batches:
        for rows in slices(batch.column("row")):
            data, sizes, begins = texts_of(rows)
            first, count, anchor, covered = stretches(data, sizes)
            text = np.searchsorted(begins, first, "right") - 1
            ids = rows.field("doc_id").to_numpy(zero_copy_only=False)
            gathered.append([anchor, covered, ids[text], first - begins[text], count])
            if sum(len(g[0]) for g in gathered) > GATHERED:
                yield done()
                gathered = []
    if gathered:
        yield done()


def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by anchor, bytes and place: ``seen`` ones, and
    the first of each where an anchor has several different ones (``open``),
    with their number."""
    rest = [np.empty(0, t) for t in (np.int64,) * 5 + (bool,)]

    def judged(columns: list[np.ndarray]) -> pa.RecordBatch:
        anchor, covered, doc_id, start, windows, seen = columns
        fresh = np.flatnonzero(~seen)
        new = changes(anchor[fresh], covered[fresh])
        seen = seen.copy()
        seen[fresh[~new]] = True
        reps = fresh[new]
        group = np.cumsum(changes(anchor[reps])) - 1
        around = np.bincount(group, minlength=1)[group]
        several = around > 1
        done = np.flatnonzero(seen)
        keep = np.concatenate([done, reps[several]])
        return frame([anchor[keep], doc_id[keep], start[keep], windows[keep], np.concatenate([0 * done, around[several]])], JUDGED)

    for batch in batches:
        if batch.num_rows:
            columns = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns)]
            cut = np.searchsorted(columns[0], columns[0][-1])  # the last anchor may go on
            rest = [c[cut:] for c in columns]
            yield judged([c[:cut] for c in columns])
    yield judged(rest)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the open stretches of each text, or the hashes of their
    windows where an anchor is crowded. Of equal windows in the texts at hand
    the first goes on; the others repeat it and count as -1 windows."""
    for batch in batches:
        for rows in slices(batch.column("row")):
            out, single = [], []
            for doc_id, text, places in zip(*(rows.field(c).to_pylist() for c in ("doc_id", "text", "places"))):
                data = (text or "").encode()
                for anchor, start, windows, around in (p.values() for p in places):
                    part = data[start:start + windows + WINDOW - 1]
                    if around < CROWDED:
                        out.append((anchor, 0, doc_id, start, windows, part))
                    else:
                        single.append((anchor, doc_id, start, windows, part))
            if single:
                anchor, doc_id, start, windows, parts = zip(*single)
                sizes, windows = np.fromiter(map(len, parts), np.int64, len(parts)), np.array(windows)
                row, at, inside = window_places(sizes, windows)
                found = Hashes(np.frombuffer(b"".join(parts), np.uint8)).of(at, at + WINDOW).view(np.int64)
                columns = [np.array(anchor)[row], found | 1, np.array(doc_id)[row], np.array(start)[row] + inside]
                order = np.lexsort(columns[::-1])
                columns = [c[order] for c in columns]
                first = changes(columns[0], columns[1])
                out += zip(*(c.tolist() for c in (*columns, np.where(first, 1, -1))), repeat(None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, (
                *[pa.int64()] * 5, pa.binary()))], names=[n.split()[0] for n in OPEN.split(", ")])


def window_places(sizes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of stretches that stand one after another: its
    stretch, its place in the joined bytes and its place in the stretch."""
    row = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return row, (np.cumsum(sizes) - sizes)[row] + inside, inside


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that stand in an earlier stretch of their anchor, from
    open stretches and single windows sorted by anchor, window and place."""
    waiting: list[tuple] = []
    size, last = 0, None

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        _, _, doc_id, start, windows, data = zip(*rows)
        windows = np.array(windows)
        row, at, inside = window_places(np.fromiter(map(len, data), np.int64, len(data)), windows)
        _, first, back = np.unique(Hashes(np.frombuffer(b"".join(data), np.uint8)).of(at, at + WINDOW),
                                   return_index=True, return_inverse=True)
        again = np.flatnonzero(first[back] != np.arange(len(at)))
        # Neighbours in one stretch become one run.
        new = np.flatnonzero(changes(row[again], again - np.arange(len(again))))
        count = np.diff(np.concatenate([new, [len(again)]]))
        lead = again[new]
        return frame([np.array(doc_id)[row[lead]], np.array(start)[row[lead]] + inside[lead], count], RUNS)

    for batch in batches:
        single = pc.not_equal(batch.column("window"), 0)
        alone = batch.filter(single)
        if alone.num_rows:
            # Equal windows follow each other: all but the first are repeats.
            anchor, window, doc_id, start, windows = (c.to_numpy(zero_copy_only=False) for c in alone.columns[:5])
            again = ~changes(anchor, window) | (windows < 0)
            again[0] |= (anchor[0], window[0]) == last
            last = (anchor[-1], window[-1])
            yield frame([doc_id[again], start[again], abs(windows[again])], RUNS)
        for row in zip(*(c.to_pylist() for c in batch.filter(pc.invert(single)).columns)):
            if size > COMPARED and row[0] != waiting[-1][0]:
                yield judged(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[5])
    if waiting:
        yield judged(waiting)


def named_texts(docs: DataFrame) -> DataFrame:
    """Rows with a doc_id. Dealt out by it, they serve two joins in one plan,
    and Spark shuffles them once."""
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def judged_stretches(docs: DataFrame) -> DataFrame:
    """Stretches that stand earlier and those still open (see ``by_anchor``)."""
    found = named_texts(docs).select(F.struct("doc_id", "text").alias("row")).mapInArrow(combined, FOUND)
    # What is settled already is dealt out evenly.
    target = F.when(F.col("seen"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    return found.repartition(target).sortWithinPartitions("anchor", "bytes", "doc_id", "start").mapInArrow(by_anchor, JUDGED)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows (doc_id, start, windows) whose 100 bytes also start
    earlier: in a text with a smaller doc_id or before them in their own."""
    judged = checkpointed(judged_stretches(docs))
    places = judged.where("around > 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "around")).alias("places"))
    around = named_texts(docs).repartition("doc_id").join(places, "doc_id").select(F.struct("doc_id", "text", "places").alias("row")).mapInArrow(cut_out, OPEN)
    target = F.when(F.col("windows") < 0, F.xxhash64("doc_id", "start")).when(F.col("window") != 0, F.xxhash64("anchor", "window")).otherwise(F.col("anchor"))
    edges = around.repartition(target).sortWithinPartitions("anchor", "window", "doc_id", "start").mapInArrow(compared, RUNS)
    return judged.where("around = 0").select("doc_id", "start", "windows").union(edges)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (of the text in UTF-8),
    n_removed, n_spans (runs of removed bytes) and ``kept``, the bytes left.

    A byte goes if a window of 100 bytes around it also starts earlier. Null
    texts are empty. doc_id is to be unique; rows without one stay whole.
    """
    runs = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    whole = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = named_texts(docs).repartition("doc_id").join(runs, "doc_id", "left").unionByName(whole, allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("row")):
                out = []
                for text, places in zip(part.field("text").to_pylist(), part.field("runs").to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    edges = np.zeros(len(data) + 1, np.int64)
                    for p in places or ():
                        edges[min(p["start"], len(data))] += 1
                        edges[min(p["start"] + p["windows"] + WINDOW - 1, len(data))] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.field("doc_id"), *(pa.array(c) for c in zip(*out))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select(F.struct("doc_id", "text", "runs").alias("row")).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
