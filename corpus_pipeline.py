"""Prepare a corpus of documents for training: filter, deduplicate, mask, mix and pack.

Each stage takes what the one before it kept and returns the columns of the
documents; the last one returns the packed pieces.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm import credentials, mixing, near_duplicates, packing, quality
from dialtone.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Credentials are replaced in the texts; ``n_chars`` follows."""
    masked = credentials.mask_credentials(docs, credentials.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeat as often as their sources' weights ask for."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with a place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("credentials", mask_credentials),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
