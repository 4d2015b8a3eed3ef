"""Jobs over a folder of text tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.llm.byte_bpe import digest_encodings
from spark_cohorts.llm.embedding_links import link_embeddings
from spark_cohorts.llm.language_model import model_folder, score_documents, train_language_model
from spark_cohorts.llm.lexical_search import build_index, search
from spark_cohorts.llm.packing import pack_documents
from spark_cohorts.llm.quality_rules import judge_quality
from spark_cohorts.llm.repeated_passages import remove_repeated_passages
from spark_cohorts.llm.sharding import assign_shards
from spark_cohorts.llm.simhash import group_near_duplicates
from spark_cohorts.llm.toxicity import is_held_out, learn_toxicity, score_toxicity
from spark_cohorts.llm.url_rules import judge_urls
from spark_cohorts.llm.vector_search import nearest_neighbours

SHARDS = 40
END_ID = 2
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document and whether it passes the rules of its language and source."""
    return judge_quality(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 equal shards, and its shard once there are 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, "doc_id", [1.0] * SHARDS)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, winning rule and verdict of every page under the host rules above."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of the text decoded from them."""
    return digest_encodings(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group it belongs to, over four-word shingles and up to 4 bits."""
    return group_near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned without the labels of held-out documents."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(documents, labels.where(~is_held_out("doc_id")))
    return score_toxicity(documents, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a digest of what is left."""
    shortened = remove_repeated_passages(_table(spark, folder, "documents"), length=100)
    return shortened.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """The number of links and the group of every embedding, at a cosine of 0.9 or more."""
    return link_embeddings(_table(spark, folder, "embeddings"), cosine=0.9)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's score of every document, learned from all but a held-out tenth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = _table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out), model_folder(spark))
    return score_documents(documents, model).withColumn("held_out", held_out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), n=20)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for every benchmark item, which shows where items leaked into the corpus."""
    documents = _table(spark, folder, "documents")
    return search(documents, build_index(documents), _table(spark, folder, "benchmark"), n=10)
