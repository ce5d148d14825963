"""Helpers shared by the corpus operators: Arrow passes over document texts,
gapless numbering, joins on hot keys and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from bracketeer.session import checkpointed

#: Texts are handed to Python code in slices of about this many characters,
#: so that the word lists of one slice stay small whatever the batch holds.
SLICE_CHARS = 1_000_000
#: Parts into which a join splits every key (see ``join_hot``).
SALTS = 16
#: The white space that separates words, as a regular expression class.
SPACES = r"[\x20\x09-\x0D]"


def map_texts(docs: DataFrame, columns: str, work: Callable[[list[str]], dict[str, list]],
              whole_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: its doc_id and the columns that ``work``
    returns for a list of texts. A null text is passed as an empty one.

    ``columns`` is the DDL of the columns; ``work`` runs in Python workers.
    With ``whole_rows``, a struct ``row`` with all columns of ``docs`` stands
    in place of doc_id, so that their names cannot clash with new ones.
    """
    added = StructType.fromDDL(columns)
    kept = StructField("row", docs.schema) if whole_rows else StructField("doc_id", docs.schema["doc_id"].dataType)
    fields = [F.col(f"`{c}`") for c in docs.columns] if whole_rows else ["doc_id", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column("row")):
                found = work([t or "" for t in rows.field("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows if whole_rows else rows.field("doc_id"),
                     *(pa.array(found[f.name], to_arrow_type(f.dataType)) for f in added.fields)],
                    names=[kept.name, *added.fieldNames()])

    return docs.select(F.struct(*fields).alias("row")).mapInArrow(run, StructType([kept, *added.fields]))


def slices(rows: pa.StructArray) -> Iterator[pa.StructArray]:
    """Cut rows into runs of about ``SLICE_CHARS`` bytes of text."""
    start = size = 0
    for at, n in enumerate(pc.binary_length(rows.field("text")).to_pylist(), 1):
        size += n or 0
        if size >= SLICE_CHARS:
            yield rows.slice(start, at - start)
            start, size = at, 0
    if start < len(rows):
        yield rows.slice(start)


def join_hot(rows: DataFrame, groups: DataFrame, keys: list[str], spread: str = "doc_id",
             how: str = "left") -> DataFrame:
    """Join ``rows`` with ``groups`` (one row per key) where one key may hold
    a large part of all rows: rows of a key are dealt over ``SALTS`` parts
    by a hash of the column ``spread``, and each group is copied to all."""
    salted = rows.withColumn("salt_", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("salt_", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "salt_"], how).drop("salt_")


def numbered(rows: DataFrame, group: list[str], parts: list[Column], order: list[Column], name: str,
             weight: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in no single task.
    With ``weight``, a row's number is the sum of that column before it.

    ``parts`` cut a group into parts of bounded size, whose order comes first;
    rows are numbered inside each part and moved on by the sizes of the parts
    before it. Only those sizes, one row per part, meet in one place.
    ``rows`` is read twice, so it must be stored.
    """
    keys = [f"part{i}_" for i in range(len(parts))]
    dealt = rows.withColumns(dict(zip(keys, parts)))
    sizes = dealt.groupBy(*group, *keys).agg((F.sum(weight) if weight else F.count("*")).alias("n_"))
    before = Window.partitionBy(*group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, *keys, F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("start_"))
    inside = Window.partitionBy(*group, *keys).orderBy(*order)
    row = F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(weight) if weight else (
        F.row_number().over(inside) - 1)
    return (dealt.withColumn("row_", row)
            .join(starts, [*group, *keys])
            .withColumn(name, (F.col("start_") + F.col("row_")).cast("long"))
            .drop(*keys, "row_", "start_"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between long integers.

    Returns (node, root): each node of a link with the smallest node of its
    component. Every round points each node at the smallest neighbour of its
    neighbourhood and links the others to it, so the number of rounds grows
    with the logarithm of a component's diameter. Rounds are stored in the
    checkpoint folder.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    while True:
        # Larger neighbours of each node move to the smallest node next to it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = join_hot(both.where("b > a"), least, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (join_hot(large, low, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        after = checkpointed(small)
        if after.count() == edges.count() and after.subtract(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = after
