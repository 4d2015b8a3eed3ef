"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as a table and read
again as the next stage's documents. All but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spark_cohorts.llm.packing import pack_documents
from spark_cohorts.llm.quality_rules import keep_good_documents
from spark_cohorts.llm.repeated_passages import drop_repeated_passages
from spark_cohorts.llm.simhash import keep_one_per_group
from spark_cohorts.llm.staging import stage
from spark_cohorts.llm.toxicity import is_held_out, keep_nontoxic, learn_toxicity

END_ID = 2


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return keep_good_documents(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from this stage's documents, doesn't call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out("doc_id"))
    return keep_nontoxic(docs, learn_toxicity(docs, labels))


def one_per_near_duplicate_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_one_per_group(docs, shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the passages of 100 bytes or more that earlier text holds; some may end up empty."""
    return drop_repeated_passages(docs, length=100)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality_rules", good_quality),
    ("toxicity", not_toxic),
    ("simhash_dedup", one_per_near_duplicate_group),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus_{name}")
    return docs
