"""From raw documents to packed training sequences, in stages that each work on what the last one kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.llm import packing, passages, quality, similar
from ephyslake.llm.tables import read_table, read_vocabulary, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule of the current policy.

    The ledger is written first: Spark would otherwise move the filter down and measure texts anew for every rule.
    """
    whole = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    ledger = stored(quality.rule_ledger(whole).select("document", "failure_bits"))
    return ledger.filter(quality.passes("v1")).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents (80 % of five-word n-grams in common) the one with the smallest doc_id."""
    groups = similar.similar_documents(docs, width=5, percent=80)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words and more that an earlier document has; n_chars follows the text."""
    shorter = passages.without_passages(docs, passages.repeated_passages(docs))
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every tokenized document in sequences of at most 2048 tokens."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, read_vocabulary("byte_bpe_50k.tiktoken"), room=2048), room=2048)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("packed_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written to shared storage before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
