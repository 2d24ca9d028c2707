"""Turn a table of raw documents into a training mix, stage by stage.

Each stage takes the documents that its predecessor kept, as a stored
table, and returns those that it keeps.  The last one returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.contamination import find_contamination
from gridcast.llm.language_id import identify_languages, train_languages
from gridcast.llm.near_duplicates import drop_near_duplicates
from gridcast.llm.secret_scan import failing_bins, scan_secrets
from gridcast.llm.source_mix import write_out_mix
from gridcast.session import scratch_path, scratch_tables


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; those without text or letters are among them."""
    return identify_languages(docs, train_languages(docs)).where("not rejected").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles, copies with some text added included."""
    return drop_near_duplicates(docs, percent=80, words_each=5)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; those without words stay."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("not contaminated").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows where a text changes."""
    found = scan_secrets(docs, failing_bins(docs), with_text=True)
    new = {"text": F.col("redacted"),
           "n_chars": F.when(F.col("spans") != "", F.length("redacted")).otherwise(F.col("document.n_chars"))
           if "n_chars" in docs.columns else None}
    return found.select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; documents without words have no part in the mix."""
    return write_out_mix(docs)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Each stage's result is stored; what it stored on the way is deleted.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        with scratch_tables():
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
