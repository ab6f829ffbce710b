"""Ready-made jobs over landed tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import (bpe, decontamination, language_model, ngram_join, pii, ranked_search, repeats, spotsigs, toxicity,
                          url_filter, vector_search, warc, whitening)
from postmood.llm.common import read_landed

#: Hosts and paths whose verdict is known.
URL_RULES = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"),
             url_filter.Rule("example.org", "/en/1", "block"), url_filter.Rule("com", "/fr/", "allow"),
             url_filter.Rule("com", "/de/", "block")]
TOXIC_FROM = 0.7


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold_of(key: str, folds: int):
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items, to keep them out of training."""
    return decontamination.contaminated(read_landed(spark, data_dir, "documents"),
                                        read_landed(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read_landed(spark, data_dir, "documents")
    labels = read_landed(spark, data_dir, "labels").where(fold_of("doc_id", 3) != 1)
    model = toxicity.learn_toxicity(docs, labels)
    return (docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"),
                        toxicity.toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, from rules where one fits and from the model elsewhere."""
    return url_filter.judge_urls(read_landed(spark, data_dir, "pages"), URL_RULES)


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encoding_digests(read_landed(spark, data_dir, "documents"), tokenizer_path())


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    return warc.round_trip(read_landed(spark, data_dir, "pages"), keep_payload=False).drop("payload")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document beside those of an edited copy and of its neighbour."""
    return spotsigs.compare_with_edits(read_landed(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_landed(spark, data_dir, "documents")
    return pii.personal_data(docs, pii.learn_field(docs))


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return ngram_join.near_duplicates(read_landed(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    cut = repeats.remove_repeats(read_landed(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents is held out from learning."""
    docs = read_landed(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    scored = language_model.score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def find_like_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products among all embeddings for every hundredth one."""
    return vector_search.highest_scores(read_landed(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted terms."""
    return ranked_search.rank_documents(read_landed(spark, data_dir, "documents"), read_landed(spark, data_dir, "benchmark"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place on the eight widest axes of all embeddings, in standard deviations."""
    return whitening.whiten(read_landed(spark, data_dir, "embeddings"))
