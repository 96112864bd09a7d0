"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again, so
a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from factorflow.llm import exact_dedup, packing, secrets, simhash, text_quality
from factorflow.llm.tables import read_documents, release, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality model, learnt from the labelled ones, rejects."""
    model = text_quality.train(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return text_quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; all documents stay."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage_{name}")
        release(spark)
    return docs
