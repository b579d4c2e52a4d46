"""Prepare a training corpus: from raw documents to a mix of clean ones.

``run`` applies the stages in order. Each one's result is written as Parquet under the
shared folder of ``spark.checkpoint.dir`` and read again, so a lost executor never repeats
an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.llm import decontamination, language_id, mixing, personal_data, simhash
from cauce.session import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the model rejects: texts without letters, and those that
    resemble none of the languages."""
    return language_id.identify(docs).filter("NOT rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each_group(docs).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.without_passages(docs, benchmark).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace e-mail addresses, IPs, card and phone numbers by their kind."""
    return personal_data.redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
