"""From raw documents to packed training windows, one stage after the other.

Each stage is a function of (spark, docs, store folder). Its result is written as Parquet and
read again as the next stage's documents, so a lost executor costs one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.llm import language, lines, packing, pii, simhash
from vintager.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Drop documents that have no language: without text, without a letter, or torn between languages."""
    found = language.with_language(docs, language.learn_languages(docs))
    return found.filter(~F.col("ambiguous")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of nothing else keep an empty text."""
    cut = lines.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.near_duplicate_texts(docs, shingle=3, distance=3)
    others = stored(groups.filter("doc_id <> component_id").select("doc_id"), "near_duplicates")
    return docs.join(others, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    covered = pii.redacted(docs, pii.learn_spans(docs))
    return covered.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of up to 1,024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a store folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
