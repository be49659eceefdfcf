"""Corpus jobs over a folder that holds the Parquet tables documents, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapestry.llm import fingerprints, html_text, line_dedup, mixing, near_duplicates, packing, personal_data, preference_ranking, quality_rules, sharding, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file(), 1024)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix with source weights 1, 2, 3 in turn."""
    return mixing.mix_sizes(documents(spark, folder))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the rules' verdict for every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality_rules.verdicts(documents(spark, folder)).select(*columns)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited text and its likeness to both neighbours."""
    return fingerprints.edit_likeness(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by sets of two-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, folder), width=2)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the quality labels."""
    return preference_ranking.score_quality(documents(spark, folder), labels(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from the toxicity labels."""
    return toxicity.score_toxicity(documents(spark, folder), labels(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    return line_dedup.without_repeated_lines(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a checksum of the fixed-format spans, and all spans of every document."""
    found = personal_data.find(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(number, personal_data.BASE)
    digest = F.sha2(personal_data.listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 40 with equal row counts, and the slot in it of every document."""
    return sharding.shard_places(documents(spark, folder), 40)
