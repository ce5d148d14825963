"""Documents dealt to shards of equal row counts, with equal and similar texts
together, by balanced label propagation."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import join_hot, numbered
from bracketeer.session import checkpointed

#: Rounds in which linked texts may move.
ROUNDS = 6
#: Sentences by which a text is linked to others: those with the least hashes.
SKETCH = 4
#: Groups of at least a shard's size divided by this are placed one by one.
LARGE = 4
#: Rows that one task numbers, about, and parts that a large group falls into.
PART_ROWS = 50_000
SPLIT = 16


def by_shard(shard: str, values: list[int]) -> Column:
    """The value of a row's shard."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def sketch(text: Column) -> Column:
    """The least hashes of a text's sentences. Texts that differ in few
    sentences share most of them."""
    parts = F.filter(F.split(text, r"[.!?\n]+"), lambda s: F.trim(s) != "")
    return F.slice(F.array_sort(F.array_distinct(F.transform(parts, lambda s: F.xxhash64(F.trim(s))))), 1, SKETCH)


class Group(NamedTuple):
    """Rows of equal text from place ``start`` on."""

    link: bytes
    n: int
    start: int = 0


class Plan:
    """Places for large groups: the free rows of each shard, and for each group
    the shards it goes to, with the place in the group from which each counts."""

    def __init__(self, room: list[int]) -> None:
        self.room = room
        self.homes: dict[bytes, list[tuple[int, int]]] = {}

    def put(self, group: Group) -> None:
        """Fill the emptiest shards, until one has room for the rest."""
        while group.n:
            shard = self.room.index(max(self.room))
            n = min(group.n, self.room[shard])
            self.room[shard] -= n
            self.homes.setdefault(group.link, []).append((group.start, shard))
            group = group._replace(n=group.n - n, start=group.start + n)


def linked_texts(rows: DataFrame) -> DataFrame:
    """Texts that stand in several rows or share a sentence of their sketch
    with another text: link, n (rows) and keys (the shared sentences)."""
    texts = checkpointed(rows.groupBy("link").agg(F.count("*").alias("n"), F.any_value("sketch").alias("sketch")))
    said = texts.select("link", F.explode("sketch").alias("key"))
    shared = said.groupBy("key").count().where("count > 1").select("key")
    keys = join_hot(said, shared, ["key"], "link", "inner").groupBy("link").agg(F.collect_list("key").alias("keys"))
    return texts.join(keys, "link", "left").where("n > 1 or keys is not null").select("link", "n", "keys")


def wishes(nodes: DataFrame) -> DataFrame:
    """Nodes that have more neighbours in another shard than in their own,
    with that shard as ``to``. Each shared sentence has one vote, which it
    divides by where the other rows with that sentence are."""
    said = nodes.select("link", "n", "shard", F.explode("keys").alias("key"))
    held = (said.groupBy("key", "shard").agg(F.sum("n").alias("rows"))
            .groupBy("key").agg(F.collect_list(F.struct(F.col("shard").alias("to"), "rows")).alias("held"), F.sum("rows").alias("all")))
    others = F.col("rows") - F.when(F.col("to") == F.col("shard"), F.col("n")).otherwise(0)
    votes = (join_hot(said, held, ["key"], "link", "inner").select("link", "n", "shard", "all", F.inline("held"))
             .where(others > 0).groupBy("link", "n", "shard", "to").agg(F.sum(others / (F.col("all") - F.col("n"))).alias("votes")))
    # Sums of fractions can differ in their last digits with the order of rows.
    best = F.max_by("to", F.struct(F.round("votes", 6), F.col("to") == F.col("shard"), F.xxhash64("link", "to")))
    return votes.groupBy("link", "n", "shard").agg(best.alias("to")).where("to != shard")


def moved(nodes: DataFrame, quotas: list[int], parts: int, turn: int) -> DataFrame:
    """One round of propagation. Half of the nodes may move, so that two
    neighbours seldom change places. Between two shards as many rows go one
    way as the other, and more where the target has room."""
    wanted = checkpointed(wishes(nodes).join(nodes.where("free").select("link"), "link", "left_semi")
                          .where(F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(2)) == 0))
    flow = {(r["shard"], r["to"]): r["n"] for r in wanted.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
    if not flow:
        return nodes
    room = list(quotas)
    for r in nodes.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        room[r["shard"]] -= r["n"]
    limits = []
    for (a, b), n in flow.items():
        back = min(n, flow.get((b, a), 0))
        entering = sum(m for (_, to), m in flow.items() if to == b)
        limits.append((a, b, back + max(0, room[b]) * n // entering))
    order = F.xxhash64("link")
    placed = numbered(wanted, ["shard", "to"], [F.pmod(order, F.lit(parts))], [order, F.col("link")], "place", "n")
    limit = nodes.sparkSession.createDataFrame(limits, "shard int, to int, most long")
    goes = placed.join(F.broadcast(limit), ["shard", "to"]).where("place + n <= most").select("link", "to")
    return checkpointed(nodes.join(goes, "link", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to"))


def propagate(texts: DataFrame, quotas: list[int], parts: int, rounds: int) -> tuple[DataFrame, list[list[tuple[int, int]]]]:
    """Shards of linked texts, as (link, n, shard).

    Groups of at least a quarter of a shard are placed first, one by one:
    there are at most four times as many as shards. The others start spread
    over what room is left, in the order of a hash, and then move in rounds.
    Groups larger than the room of any shard are split and have -1, -2, ...
    for a shard; the list has their places.
    """
    total, shards, plan = sum(quotas), len(quotas), Plan(list(quotas))
    large = F.col("n") * (LARGE * shards) >= total
    for r in sorted(texts.where(large).select("link", "n").collect(), key=lambda r: (-r["n"], r["link"])):
        plan.put(Group(*r))
    split = [places for places in plan.homes.values() if len(places) > 1]
    codes = iter(range(-1, -len(split) - 1, -1))
    homes = texts.sparkSession.createDataFrame(pa.table({
        "link": pa.array(map(bytes, plan.homes), pa.binary()),
        "shard": pa.array([p[0][1] if len(p) == 1 else next(codes) for p in plan.homes.values()], pa.int32())}))
    fixed = texts.where(large).join(homes, "link").withColumn("free", F.lit(False))
    rest = texts.where(~large)
    weight = rest.agg(F.sum("n")).first()[0] or 1
    order = F.xxhash64("link")
    spread = numbered(rest, [], [F.pmod(order, F.lit(parts))], [order, F.col("link")], "place", "n")
    at = F.col("place") * F.lit(sum(plan.room) / weight)
    shard = sum((F.when(at >= end, 1).otherwise(0) for end in list(accumulate(plan.room))[:-1]), F.lit(0))
    start = checkpointed(spread.select("link", "n", "keys", shard.cast("int").alias("shard"), F.lit(True).alias("free"))
                         .unionByName(fixed))
    nodes = start.where("shard >= 0")
    # Split groups are no nodes: the places they take are left out of the quotas.
    whole = {r["shard"]: r["n"] for r in nodes.where("not free").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    quotas = [r + whole.get(s, 0) for s, r in enumerate(plan.room)]
    for turn in range(rounds):
        nodes = moved(nodes, quotas, parts, turn)
    return nodes.unionByName(start.where("shard < 0")).select("link", "n", "shard"), split


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, size (bytes of the text in UTF-8
    and one more), text_crc32, shard (from 0) and slot (place in the shard,
    from 0 without a gap). Row counts of shards differ by at most one.

    Equal texts are one node; null counts as empty. Nodes are linked by the
    sentences they share (see ``sketch``) and move towards their neighbours in
    ``rounds`` rounds. At the end, rows beyond a shard's quota fill the free
    places of others: first documents without links, then other single ones,
    then small groups. So equal texts stay together unless they are too many
    for a shard, or single documents are too few to even the counts out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("link"), sketch(text).alias("sketch")))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    parts = total // PART_ROWS + 1
    homes, split = propagate(checkpointed(linked_texts(rows)), quotas, parts, rounds)
    first = F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")
    # Order in a shard: groups by size, linked single documents, others.
    leaves = F.when(F.col("n").isNull(), 2).when(F.col("n") == 1, 1).otherwise(-F.floor(F.log2("n"))).cast("int")
    dealt = checkpointed(join_hot(rows.drop("sketch"), homes, ["link"]).select(
        "doc_id", "size", "text_crc32", "link", F.coalesce("shard", first).alias("shard"), leaves.alias("leaves")))
    order = [F.xxhash64("link"), F.xxhash64("doc_id"), F.col("doc_id")]
    cut = [F.pmod(order[0], F.lit(parts)), F.pmod(order[1], F.lit(SPLIT))]
    placed = dealt
    if split:
        places = F.array(*(F.array(*(F.struct(F.lit(a).cast("long").alias("start"), F.lit(s).alias("shard")) for a, s in p)) for p in split))
        own = F.filter(F.get(places, -F.col("shard") - 1), lambda p: p["start"] <= F.col("place"))
        parted = numbered(dealt.where("shard < 0"), ["shard"], cut, order, "place")
        placed = checkpointed(dealt.where("shard >= 0").union(
            parted.withColumn("shard", F.array_max(own)["shard"]).select(*dealt.columns)))
    # Sizes become exact: rows that lie beyond a shard's quota fill the free
    # places of the others in order.
    slotted = numbered(placed, ["shard"], [F.col("leaves"), *cut], order, "slot")
    found = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    held = [found.get(s, 0) for s in range(shards)]
    over = [0, *accumulate(max(0, h - q) for h, q in zip(held, quotas))]
    free = [0, *accumulate(max(0, q - h) for h, q in zip(held, quotas))]
    spare = F.col("slot") - by_shard("shard", quotas) + by_shard("shard", over)
    to = sum((F.when(F.col("spare") >= f, 1).otherwise(0) for f in free[1:]), F.lit(0))
    moves = F.col("spare").isNotNull()
    return (slotted.withColumn("spare", F.when(F.col("slot") >= by_shard("shard", quotas), spare))
            .withColumn("to", to)
            .select("doc_id", "size", "text_crc32",
                    F.when(moves, F.col("to")).otherwise(F.col("shard")).cast("int").alias("shard"),
                    F.when(moves, F.col("spare") - by_shard("to", free) + by_shard("to", held)).otherwise(F.col("slot"))
                    .cast("long").alias("slot")))
