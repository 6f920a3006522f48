"""Corpus jobs over the stored tables of one folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin
from ..sources.tables import read_table
from . import exact_dedup, filter_audit, mixing, near_dedup, packing, phrases, pii, piece_encoding, quality, substrings, warc
from .storage import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of texts that differ in white space at most."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(), cached_words=1_000_000)
    placed = packing.pack_sequences(pin(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    wide = F.filter("spans", lambda x: x["wide"])
    kinds = F.transform("wide", lambda x: x["kind"])
    counts = [(F.size("wide") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.WIDE]
    return found.select("doc_id", "spans", wide.alias("wide")).select(
        "doc_id", *counts, F.sha2(listed(F.col("wide")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and report how each page is stored."""
    with scratch_folder(spark, "archives") as folder:
        warc.write_archives(read_table(spark, data_dir, "pages"), folder, datetime(2026, 1, 1, tzinfo=timezone.utc))
        page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
        records = warc.read_archives(spark, folder).filter("record_type IS NOT NULL")
        return pin(records.select(
            page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
            F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"), "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to repeated passages, and a digest of what is left."""
    cut = substrings.cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents of all sources are read in training, mixed to target weights."""
    return mixing.mixture_plan(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never sees a third of the labels (``held_out``)."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.train_quality_model(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than apart."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they give back."""
    coded = piece_encoding.encode_and_decode(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order, by language."""
    return filter_audit.filter_interactions(*(read_table(spark, data_dir, name) for name in ("documents", "labels")))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
