"""Packing documents into token sequences of one length by sums of squares."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bracketeer.llm.chunks import look_up, worker_table
from bracketeer.llm.merging import merges
from bracketeer.llm.texts import map_texts
from bracketeer.session import checkpointed

#: Pieces that one task packs together, on average. Each group leaves a few
#: sequences part empty, so larger groups waste less.
GROUP_PIECES = 20_000


def pieces(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Token pieces of whole texts: doc_id, piece (from 0), start (tokens of
    the document before it), length, ids_crc32 and, ``with_ids``, the ids as
    little-endian 32-bit integers.

    A document's tokens are followed by ``end_id``; only longer documents are
    cut, every ``length`` tokens. A null text has the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * length
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(texts: list[str]) -> dict[str, list]:
        out = []
        for found in look_up(texts, worker_table("ids", vocabulary), merges(vocabulary).encode):
            ids = b"".join([*found, end])
            parts = [ids[i:i + step] for i in range(0, len(ids), step)]
            out.append([{"piece": i, "start": i * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                        | ({"ids": p} if with_ids else {}) for i, p in enumerate(parts)])
        return {"pieces": out}

    return map_texts(docs, f"pieces array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>", cut).select(
        "doc_id", F.inline("pieces"))


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, longest first.

    Each one goes where the sum, over all residual gaps, of the squared
    number of open bins with that gap grows least, be it an open bin or a new
    one; this keeps bins of every gap in stock, so that later lengths find an
    exact fit. Among equal places the smallest gap wins, and an open bin wins
    over a new one.
    """
    open_bins = np.zeros(capacity + 1, np.int64)
    stock: dict[int, list[int]] = defaultdict(list)
    bins, offsets, made = [0] * len(lengths), [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        # Growth of the sum by gap; a bin that becomes full leaves the sum.
        growth = 2 * (open_bins[:capacity - n + 1] - open_bins[n:] + 1)
        growth[0] -= 1
        growth[open_bins[n:] == 0] = 2 * capacity * capacity
        in_new = 2 * open_bins[capacity - n] + 1 if n < capacity else 0
        gap = n + int(growth.argmin())
        if open_bins[gap] and growth[gap - n] <= in_new:
            b = stock[gap].pop()
            open_bins[gap] -= 1
        else:
            b, gap = made, capacity
            made += 1
        bins[i], offsets[i] = b, capacity - gap
        if gap > n:
            open_bins[gap - n] += 1
            stock[gap - n].append(b)
    return bins, offsets


def group_count(docs: DataFrame, length: int = 4096) -> int:
    """Groups of about ``GROUP_PIECES`` pieces for the texts of ``docs``. A
    text has at most one token a byte, which bounds its pieces."""
    most = docs.agg(F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / length).first()[0]
    return max(1, round(most / GROUP_PIECES))


def pack(parts: DataFrame, groups: int = 1, length: int = 4096) -> DataFrame:
    """Give each piece its sequence_id and offset.

    Pieces are dealt by a hash of their other columns into ``groups``, each
    packed by one task; every sequence is filled from offset 0 without gaps.
    Columns of ``parts`` stay; they all pass through that task.
    """
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(rows["length"].tolist(), length)
        return rows.assign(sequence_id=np.array(bins, np.int64) * groups + rows["group_"], offset=offsets)

    dealt = parts.withColumn("group_", F.pmod(F.xxhash64(*parts.columns), F.lit(groups)))
    schema = StructType([*dealt.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])
    return dealt.groupBy("group_").applyInPandas(fill, schema).drop("group_")


def packed(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pieces of all ``docs`` (see ``pieces``) with their place in sequences
    of ``length`` tokens. Ids are stored first: only a key and the length of
    each piece are packed, and its place is joined to the stored ids."""
    found, groups = pieces(docs, vocabulary, length, end_id, with_ids), group_count(docs, length)
    if not with_ids:
        return pack(found, groups, length)
    stored = checkpointed(found).withColumn("key_", F.monotonically_increasing_id())
    return stored.join(pack(stored.select("key_", "length"), groups, length).drop("length"), "key_").drop("key_")
