"""The corpus operators applied to the stored tables, with the settings they are run with."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.llm import (
    embedding_dedup, language, lines, neighbours, packing, phrases, pieces, pii, quality, rules, simhash, toxicity, whitening,
)


def _table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """Which of some equal parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_pieces(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document packed into windows of up to 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, store_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def near_duplicate_texts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, up to three differing bits."""
    found = simhash.near_duplicate_texts(_table(spark, store_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return lines.without_repeated_lines(_table(spark, store_dir, "documents"))


def predicted_languages(spark: SparkSession, store_dir: str) -> DataFrame:
    """The language of every document; one document in five is held out of training."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _remainder(5) == 0)
    model = language.learn_languages(docs.filter("not held_out"))
    return language.with_language(docs.drop("lang"), model).drop("text")


def scored_toxicity(spark: SparkSession, store_dir: str) -> DataFrame:
    """How likely every document is toxic; one labelled document in three is held out of training."""
    docs, labels = (_table(spark, store_dir, name) for name in ("documents", "labels"))
    machine = toxicity.learn_toxicity(docs, labels.filter(_remainder(3) != 1))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text", (_remainder(3) == 1).alias("held_out")), machine)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, store_dir: str) -> DataFrame:
    """Where personal data stands in every document, and how much of each kind.

    ``base_sha256`` is a checksum of the fixed-format spans alone.
    """
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs, pii.learn_spans(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(personal, s -> s.kind = '{k}')) as long) AS n_{k}") for k in pii.KINDS]
    fixed = F.filter("personal", lambda s: s["kind"].isin(*pii.KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )


def scored_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """How likely every document is worth training on, and whether it is kept."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, quality.learn_quality(docs)).drop("text")


def nearest_embeddings(spark: SparkSession, store_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    rows = _table(spark, store_dir, "embeddings")
    return neighbours.nearest_vectors(rows, rows.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, store_dir, "embeddings"), least=0.98)


def encoded_pieces(spark: SparkSession, store_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    encoded = pieces.with_pieces(docs, _vocabulary("piece_bpe_32k.model")).drop("text")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")


def whitened_embeddings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which the table varies most.

    ``deviation`` is null where it passes 64 bits; ``exact_deviation`` has it in any case.
    """
    found = whitening.whiten_vectors(_table(spark, store_dir, "embeddings"), components=16)
    return found.select(
        "vec_id", "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("exact_deviation"),
    )


def documents_by_rules(spark: SparkSession, store_dir: str) -> DataFrame:
    """Measures of every document, the rules that it breaks, and whether it is kept."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    found = rules.with_quality_rules(docs).select("doc_id", "rules.measures.*", "rules.failed")
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", F.array(F.lit("few_words"), F.lit("repeated_words"))).alias("base_failed"),
        (F.size("failed") == 0).alias("kept"), "failed",
    )


def common_phrases(spark: SparkSession, store_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return phrases.collocations(_table(spark, store_dir, "documents"), longest=3, least=10, covered=50, top=2000)
