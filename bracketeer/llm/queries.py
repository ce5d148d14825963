"""The corpus queries: each runs one operator with production settings over
the whole ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.llm import bpe, counts, exact, language, mixing, packing, passages, personal, rules, search, sharding, simhash
from bracketeer.llm.chunks import vocabulary_path
from bracketeer.session import table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return language.languages(documents(spark, base_dir), vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.find_personal(documents(spark, base_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE))
    kinds = F.transform("spans", lambda s: s["kind"])
    number = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.BASE]
    return found.select("doc_id", *number, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents that are equal but for white space stays."""
    return exact.exact_duplicates(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 4096 tokens."""
    return packing.packed(documents(spark, base_dir), vocabulary_path("word_bpe_49k.json"), with_ids=False)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(documents(spark, base_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of equal row counts that keep equal texts together."""
    found = sharding.shard_documents(documents(spark, base_dir), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def encoding_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and their way back, as digests."""
    return bpe.round_trip(documents(spark, base_dir), vocabulary_path("byte_bpe_50k.json"))


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    failed = F.col("failed")
    return rules.ledger(documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.rejects(failed, "base").alias("base_failed"), (~rules.rejects(failed)).alias("kept"), "failed")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 1024."""
    found = counts.token_counts(documents(spark, base_dir), vocabulary_path("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    found = passages.without_repeats(documents(spark, base_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document: sources
    weigh 3, 1, 2 in turn and share 150 % of all words, none over twice."""
    found = mixing.mixed(documents(spark, base_dir), weights=(3, 1, 2), share=1.5, most=2)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search.search(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")), k=10)
