"""Token counts: a small table of the corpus's frequent chunks is broadcast,
rarer ones are encoded once per worker; no chunk is ever shuffled by key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.chunks import LONG, look_up, worker_table
from bracketeer.llm.merging import merges
from bracketeer.llm.texts import map_texts, slices

#: Frequent chunks that each task reports, and those that are broadcast: at
#: most FREQUENT strings of LONG characters, whatever the corpus.
REPORTED = 2_000
FREQUENT = 20_000


def frequent_chunks(docs: DataFrame) -> dict[str, int]:
    """The corpus's most frequent chunks and how often their tasks saw them.

    Nearly all frequent chunks are a blank and a word, so words are counted.
    Each task counts its whole texts and reports its ``REPORTED`` most
    frequent ones; a task that meets very many drops the rarest from its
    count. Only speed depends on this table, never a result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for rows in slices(batch.column("row")):
                for text in rows.field("text").to_pylist():
                    seen.update((text or "").split())
                if len(seen) > 100 * REPORTED:
                    seen = Counter(dict(seen.most_common(10 * REPORTED)))
        top = [(" " + w, n) for w, n in seen.most_common(REPORTED) if len(w) < LONG]
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], names=["chunk", "n"])

    reports = docs.select(F.struct("text").alias("row")).mapInArrow(run, "chunk string, n long")
    top = reports.groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(FREQUENT)
    return {r["chunk"]: r["n"] for r in top.collect()}


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (of the text in UTF-8) and
    n_tokens, as the tokenizer in the file ``vocabulary`` gives them for the
    whole text. A null text counts as empty."""
    def lengths(parts: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in merges(vocabulary).encode(parts)]

    frequent = list(frequent_chunks(docs))
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent, lengths(frequent) if frequent else ())))

    def count(texts: list[str]) -> dict[str, list[int]]:
        # What a worker met in an earlier job still holds: lengths depend on
        # the vocabulary alone.
        known = worker_table("lengths", vocabulary)
        known.update(table.value)
        found = look_up(texts, known, lengths, table.value)
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": list(map(sum, found))}

    return map_texts(docs, "n_bytes long, n_tokens long", count)
