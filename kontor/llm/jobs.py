"""The operators bound to a snapshot folder: each job takes (spark, folder) and
reads the folder's tables whole."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from kontor.llm import (fingerprints, lattice_dedup, mixing, quality, repeated_bytes, repeated_passages,
                        retrieval_packing, secret_scan, simhash_dedup, token_planes, toxicity)
from kontor.llm.tables import shared_folder


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.fingerprint_groups(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_report(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_report(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new token file and read it back."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_planes.write_tokens(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"))
    return token_planes.token_report(token_planes.read_tokens(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that small sources are read up to twice."""
    return mixing.mix(documents(spark, folder), most_passes=2.0).drop("text_hash")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return lattice_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows."""
    return retrieval_packing.packing_report(
        retrieval_packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json")))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages of earlier documents."""
    return repeated_passages.passage_report(repeated_passages.remove_repeated_passages(documents(spark, folder)))


def bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that stand earlier."""
    return repeated_bytes.byte_report(repeated_bytes.remove_repeated_bytes(documents(spark, folder)))
