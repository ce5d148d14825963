"""Exact duplicates by naming blocks: equal blocks get equal integers, pairs of
neighbouring names are named again, until each text has one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.llm.texts import SPACES, join_hot
from bracketeer.session import checkpointed

#: Characters of a block. Most texts are one block; a text of n blocks has
#: its name after about log2(n) rounds.
BLOCK = 16_384
#: Bits of the integers that blocks are first named by.
NAME_BITS = 63
#: What tells a row's text from others until names are known.
ROW = ["doc_id", "text_sha256"]


def hashed(columns: list[str | Column], bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def ranks(contents: DataFrame, content: list[str]) -> DataFrame:
    """Sorted ranks (``rank``, from 0) of different contents that share a
    first name. Each distinct content is compared once; where first names
    differ, nothing is left to sort and there is no row."""
    distinct = contents.select("name", *content).distinct()
    shared = distinct.groupBy("name").count().where("count > 1").select("name")
    return distinct.join(shared, "name").withColumn(
        "rank", F.row_number().over(Window.partitionBy("name").orderBy(*content)) - 1)


def named(docs: DataFrame, block: int = BLOCK, bits: int = NAME_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_sha256 (of the text without
    ASCII white space), chars_ (code points of the original text), n_blocks,
    name and rank. The last three are equal for texts that are equal without
    white space, and for no others; null counts as empty.

    A block's name is a 63-bit hash and, should different blocks meet in one
    hash, their rank in sorted order, so names never collide.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = docs.select("doc_id", F.char_length(text).alias("chars_"),
                       F.regexp_replace(text, f"{SPACES}+", "").alias("bare"))
    places = F.sequence(F.lit(0), F.floor((F.char_length("bare") - 1) / block).cast("int"))
    blocks = F.when(F.char_length("bare") <= block, F.array("bare")).otherwise(
        F.transform(places, lambda i: F.substring(F.col("bare"), i * block + 1, F.lit(block))))
    rows = checkpointed(bare.select("doc_id", F.sha2("bare", 256).alias("text_sha256"), "chars_",
                                    F.transform(blocks, lambda b: hashed([b], bits)).alias("names")))
    level = (rows.select(*ROW, F.size("names").alias("n_blocks"), F.posexplode("names").alias("place", "name"))
             .distinct())
    whole = bare.select("doc_id", F.sha2("bare", 256).alias("text_sha256"), F.posexplode(blocks).alias("place", "block"))
    contents = bare.select(F.explode(blocks).alias("block")).select(hashed(["block"], bits).alias("name"), "block")
    clashes = checkpointed(ranks(contents, ["block"]))
    if clashes.isEmpty():
        level = level.withColumn("rank", F.lit(0))
    else:
        ranked = (whole.withColumn("name", hashed(["block"], bits)).join(clashes, ["name", "block"])
                  .select(*ROW, "place", "rank").distinct())
        level = level.join(ranked, [*ROW, "place"], "left").fillna(0, ["rank"])
    # Each round turns two neighbouring names into one; an odd one at the end
    # is paired with nothing. Texts of one block are done.
    level = checkpointed(level)
    done = level.where("n_blocks = 1").drop("place")
    level, left = level.where("n_blocks > 1"), rows.agg(F.max(F.size("names"))).first()[0] or 1
    while left > 1:
        pair = [F.max(F.when(F.col("place") % 2 == side, F.col(c))).alias(f"{c}{side}") for side in (0, 1) for c in ("name", "rank")]
        content = ["name0", "rank0", "name1", "rank1"]
        pairs = checkpointed(level.groupBy(*ROW, "n_blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(*pair)
                             .withColumn("name", hashed(content, bits)))
        clashes = ranks(pairs, content).select(*(F.col(c).alias(f"{c}_") for c in ("name", *content)), "rank")
        same = [pairs[c].eqNullSafe(clashes[f"{c}_"]) for c in content]
        level = pairs.join(clashes, [pairs["name"] == clashes["name_"], *same], "left").select(
            *ROW, "n_blocks", "place", "name", F.coalesce("rank", F.lit(0)).alias("rank"))
        left = (left + 1) // 2
    names = done.union(level.select(done.columns))
    return rows.drop("names").join(names, [rows[c].eqNullSafe(names[c]) for c in ROW]).select(
        rows["doc_id"], rows["text_sha256"], "chars_", "n_blocks", "name", "rank")


def exact_duplicates(docs: DataFrame, block: int = BLOCK, bits: int = NAME_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256. Of texts equal without white space, the row with the most
    code points stays, then the one with the smallest doc_id (a null doc_id
    comes last); a row that repeats the doc_id of the one that stays counts
    as that one."""
    rows = checkpointed(named(docs, block, bits))
    identity = ["n_blocks", "name", "rank"]
    best = F.min(F.struct(-F.col("chars_"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    groups = rows.groupBy(*identity).agg(F.count("*").alias("group_size"), best.alias("best"))
    return join_hot(rows, groups, identity).select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.keep_id")).alias("kept"), "text_sha256")


def keep_one(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without later copies, with their columns; rows
    without doc_id stay."""
    dropped = exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
