"""The corpus operators applied to a folder of Parquet tables: ``query(spark, folder)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import (decontaminate, filter_audit, language_id, line_dedup, packing, quality_model, quality_rules,
                          secret_scan, simhash, surrogates, token_counts, vector_codes)
from clinlake.llm.common import documents, held_out

#: Rank file of the tokenizer that packing counts with, in the folder ``TOKENIZER_DIR``.
RANKS = "byte_bpe_50k.tiktoken"
#: Rank file for many languages beside it. Both tell the secret scan about 32,000 ordinary words.
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"
#: The tokenizer whose tokens are counted, in the same folder.
TOKENIZER = "byte_bpe_50k.json"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that the labels table calls good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likeness to trusted text and verdict of every document."""
    return quality_rules.quality_rules(documents(spark, folder), trusted_documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document holds already."""
    return line_dedup.drop_repeated_runs(documents(spark, folder)).select("doc_id", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.simhash_classes(documents(spark, folder), width=3, budget=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a text of the benchmark, with the passages found."""
    return decontaminate.benchmark_matches(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(documents(spark, folder), ranks_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles of those that aren't held out."""
    docs, out = documents(spark, folder), held_out(F.col("doc_id"))
    found = language_id.identify(docs, language_id.learn_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up values in place of personal data, under this job's key."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(documents(spark, folder), key.encode()).select("doc_id", "text")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by a model of those that aren't held out."""
    labels, out = spark.read.parquet(f"{folder}/labels.parquet"), held_out(F.col("doc_id"))
    found = quality_model.score_quality(documents(spark, folder), trusted_documents(spark, folder), labels, ~out)
    return found.select("doc_id", out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    words = secret_scan.ordinary_words(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (RANKS, MANY_LANGUAGES)))
    return secret_scan.scan_secrets(documents(spark, folder), words=words)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), limit=1024)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, with their errors."""
    return vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
