"""The document jobs over a folder of tables, each over whole tables and texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.contamination import find_contamination
from gridcast.llm.filter_audit import audit_filters
from gridcast.llm.hard_negatives import mine_hard_negatives
from gridcast.llm.language_id import identify_languages, train_languages
from gridcast.llm.license_scan import scan_licenses
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.odd_sketches import sketched_duplicates
from gridcast.llm.personal_data import find_personal_data
from gridcast.llm.quality_classifier import score_quality, train_quality, word_vectors
from gridcast.llm.quality_rules import apply_quality_rules, train_rules
from gridcast.llm.repeated_passages import repeated_passages
from gridcast.llm.secret_scan import failing_bins, scan_secrets
from gridcast.llm.source_mix import mix_sources

ID = ["doc_id"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """Fold of a document, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents"), ID).select("document.*", "*").drop("document")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the keep decision of every document."""
    docs = table(spark, data_dir, "documents")
    model = train_rules(docs, table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, model, ID).select("document.*", "*").drop("document")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weight."""
    return mix_sources(table(spark, data_dir, "documents"), ID).select("document.*", "*").drop("document")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in passages found elsewhere too."""
    return repeated_passages(table(spark, data_dir, "documents"), ID).select("document.*", "*").drop("document")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ID)
    return found.select("document.*", "*").drop("document")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under near-duplicate links."""
    found = near_duplicates(table(spark, data_dir, "documents"), keep=ID)
    return found.select("document.*", "*").drop("document", "row", "group")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = train_languages(docs.where(fold(5) != 0))
    return identify_languages(docs, model, ID).select(
        "document.doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    network = train_quality(docs, table(spark, data_dir, "labels").where(fold(4) != 2), word_vectors(docs))
    return score_quality(docs, network, ID).select(
        "document.doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(table(spark, data_dir, "documents"), ID).select("document.*", "*").drop("document")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = table(spark, data_dir, "documents")
    return scan_secrets(docs, failing_bins(docs), ID).select("document.*", "*").drop("document")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near misses of other labels for every hundredth vector.

    Every seventh row first takes the label after its own, as wrong labels do
    in practice.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def sketched_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of 85 % common shingles, and which document stays."""
    return sketched_duplicates(table(spark, data_dir, "documents"), keep=ID).select("document.*", "*").drop("document")
