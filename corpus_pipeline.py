"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns the columns of ``documents``; the last one
returns token sequences. Between stages the documents are written as Parquet, so a lost executor
costs at most part of one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runeframe.llm.exact_dedup import drop_exact_duplicates
from runeframe.llm.jobs import tokenizer_path
from runeframe.llm.mixing import mix_sources
from runeframe.llm.near_dedup import drop_near_duplicates
from runeframe.llm.packing import pack_sequences, token_pieces
from runeframe.llm.quality import drop_low_quality, train_quality_model
from runeframe.session import fresh_path
from runeframe.sources.tables import read_table


def in_files_of(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept`` in no more files than ``docs``, a stored table, is read in partitions."""
    return kept.coalesce(max(1, docs.rdd.getNumPartitions()))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the stored labels."""
    return drop_low_quality(docs, train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return in_files_of(drop_exact_duplicates(docs), docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return in_files_of(drop_near_duplicates(docs), docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that all sources reach their target weights."""
    return in_files_of(mix_sources(docs), docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    return pack_sequences(token_pieces(docs, tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mixture", balance_sources),
    ("sequence packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    folder = fresh_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
