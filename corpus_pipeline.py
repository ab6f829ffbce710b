"""Prepares landed documents for language-model training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that contain benchmark items go, personal data is masked, and what is
left is encoded.  Every stage is written as Parquet in the session's shared
folder and read again, so a lost executor or a failed stage costs one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import bpe, decontamination, ngram_join, pii, toxicity
from postmood.llm.common import read_landed
from postmood.llm.queries import TOXIC_FROM, tokenizer_path
from postmood.operators.lookup import bounded_broadcast
from postmood.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = toxicity.learn_toxicity(docs, read_landed(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word runs (0.8 or more)."""
    groups = ngram_join.near_duplicates(docs, n=5, percent=80)
    extra = groups.where("component_id != doc_id").select("doc_id").checkpoint()
    return docs.join(bounded_broadcast(extra), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, read_landed(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; keep every document."""
    masked = docs.withColumn("text", pii.masked(pii.learn_field(docs), F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs, tokenizer_path()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_benchmark_leaks), ("personal_data", mask_personal_data), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents; returns the encoded documents."""
    docs, folder = read_landed(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
