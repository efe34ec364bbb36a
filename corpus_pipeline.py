"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder), where folder
holds the tables that a step needs besides the documents, and returns the
documents that go on, with their columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.llm import mixing, retrieval_packing, secret_scan, simhash_dedup, toxicity
from kontor.llm.jobs import documents, tokenizer_file
from kontor.llm.tables import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labels doesn't call toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice: the same limit as in
    jobs.source_mix, so that the training text has the mix which that job reports."""
    return mixing.mixed_documents(docs, most_passes=2.0)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in windows of 4096 tokens."""
    return retrieval_packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a snapshot folder, each stored before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
