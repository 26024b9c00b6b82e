"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. They are written as
Parquet in between, so a lost executor costs at most the stage that it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.llm import mixing, near_duplicates, packing, personal_data, quality
from storeledger.session import scratch_path
from storeledger.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in the texts."""
    return personal_data.without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources to reach the sources' target weights.

    The order of the mixture isn't kept, as packing places documents by their length.
    """
    mixed = mixing.mix_sources(docs)
    return mixed.drop(mixed.columns[-1])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into pieces and place those in training sequences."""
    return packing.packed_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the packed pieces with their token ids and places."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
