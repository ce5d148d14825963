"""Mixing sources to target weights: how much of each source a training mix
takes, and which documents, by thresholds on a hash of doc_id.

A document's hash is its place in its source. Words are summed by source and
bucket of places; the bucket in which a source's budget runs out is cut into
finer ones until one place is left. A larger budget therefore keeps all that a
smaller one takes, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.llm.texts import SPACES, join_hot
from bracketeer.session import checkpointed

#: Bits of a place that one round of buckets looks at, and rounds at most.
BUCKET_BITS = 12
ROUNDS = 5


def source_key() -> Column:
    """The source as a text that sorts by code point, with null last."""
    source = F.col("source").cast("string")
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def place() -> Column:
    """Place of a document in its source, from its doc_id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - BUCKET_BITS * ROUNDS)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, key of the source, place and size (words; null text: 0)."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(SPACES.replace("[", "[^") + "++"))
    return docs.select("doc_id", source_key().alias("key"), place().alias("place"), F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, for one row per source (key, size).

    Sources in the order of their keys have ``weights``, again and again, and
    divide ``share`` times all words by them. None takes more than ``most``
    times its own words; what it leaves is divided among the others.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy("key")) - 1
    full = F.col("cap") / F.col("weight")  # the rate at which a source takes all it may
    before = Window.orderBy("full", "key").rowsBetween(Window.unboundedPreceding, -1)
    # The rate if just the sources before this one take all they may.
    left = [share * F.sum("size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))]
    return (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), number % len(weights) + 1))
            .withColumn("cap", most * F.col("size")).withColumn("full", full)
            .withColumn("rate", left[0] / left[1])
            .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("full"), F.col("rate"))).over(everything))
            .select("key", F.col("size").alias("source_size"),
                    F.coalesce(F.least(F.col("cap"), F.col("weight") * F.col("rate")), F.col("cap")).alias("target")))


def budgets(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: key, source_size, target, ``whole`` (how often all
    of it is taken) and ``below`` (documents at lower places are taken once
    more). ``rows`` come from ``sized`` and are stored."""
    def buckets(some: DataFrame, round_: int) -> DataFrame:
        bucket = F.shiftright("place", BUCKET_BITS * (ROUNDS - 1 - round_))
        return some.groupBy("key", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"))

    first = checkpointed(buckets(rows, 0))
    wanted = targets(first.groupBy("key").agg(F.sum("size").alias("size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = checkpointed(wanted.withColumn("whole", whole))
    rest = wanted.select("key", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    found, settled = first, []
    for round_ in range(ROUNDS):
        before = F.sum("size").over(Window.partitionBy("key").orderBy("bucket")) - F.col("size")
        over = (found.join(rest, "key").withColumn("rest", F.col("rest") - before).where("rest < size")
                .groupBy("key").agg(F.min_by(F.struct("bucket", "rest", "size", "low", "high"), "bucket").alias("at")).select("key", "at.*"))
        edge = checkpointed(over)
        # The last document goes in if that brings the source nearer to its target.
        settled.append(edge.where("low = high").select("key", (F.col("low") + (2 * F.col("rest") >= F.col("size")).cast("int")).alias("below")))
        edge = edge.where("low < high")
        if edge.isEmpty():
            break
        inside = rows.withColumn("bucket", F.shiftright("place", BUCKET_BITS * (ROUNDS - 1 - round_)))
        found, rest = buckets(inside.join(edge.select("key", "bucket"), ["key", "bucket"], "left_semi"), round_ + 1), edge.select("key", "rest")
    below = settled[0]
    for more in settled[1:]:
        below = below.union(more)
    return wanted.join(below, "key", "left").fillna(0, ["below"])


def copies() -> Column:
    return (F.col("whole") + (F.col("place") < F.col("below")).cast("int")).cast("int")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target and
    ``copies``, how often the mix takes the document.

    See ``targets`` for the parameters. Each source comes as near to its
    target as its documents in the order of their places allow. Null texts
    have size 0; rows with equal doc_id, or none, share a place.
    """
    rows = checkpointed(sized(docs))
    found = budgets(rows, weights, share, most)
    return join_hot(rows, found, ["key"]).select("doc_id", "size", "source_size", "target", copies().alias("copies"))


def mixture(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The mix itself: rows of ``docs`` with their columns, each as often as
    ``mixed`` says."""
    found = budgets(checkpointed(sized(docs)), weights, share, most)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", source_key().alias("key"), place().alias("place"))
    return (join_hot(rows, found, ["key"]).select("row", F.explode(F.array_repeat(F.lit(0), copies())).alias("copy_"))
            .select("row.*"))
