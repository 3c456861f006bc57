"""The operators applied to whole tables of a folder, one function of (spark, tables folder) for each.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names; every
executor must reach it under the same path.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from encore.llm import (
    byte_bpe, credentials, line_spread, metric_tree, packing, pii, pivot_clusters, simhash, source_divergence,
    token_counts, toxicity, vector_links, whole_packing,
)

BYTE_LEVEL = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "word_bpe_49k.json"


#: The folder from which this package is imported.
HOME = str(Path(__file__).resolve().parents[2])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Tasks can then import this package from where the driver has it."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if HOME not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([HOME, *filter(None, paths)])
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return pii.personal_data_report(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings that are nearly the same."""
    return vector_links.vector_link_report(table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by a model trained on the labels."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets and linked credentials in every document."""
    return credentials.secrets_report(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are nearly the same."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level tokens and back."""
    return byte_bpe.round_trip_report(table(spark, folder, "documents"), vocabulary(BYTE_RANKS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(table(spark, folder, "documents"), vocabulary(WORD_PIECES))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary(WORD_PIECES))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that many sites share from every document."""
    return line_spread.strip_boilerplate(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the closest embeddings of every fiftieth one."""
    return metric_tree.nearest_report(table(spark, folder, "embeddings"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of forty clusters."""
    return pivot_clusters.cluster_vectors(table(spark, folder, "embeddings"))


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into few training sequences, cutting only those longer than one."""
    return whole_packing.pack_whole(table(spark, folder, "documents"), vocabulary(BYTE_LEVEL))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the words of every source with those of the others in its language."""
    return source_divergence.divergences(table(spark, folder, "documents"))
