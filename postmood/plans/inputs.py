"""Inputs shared by the jobs: landed tables and the enriched rows derived from them.

Jobs define days and hours in UTC, so reading an input sets the session
time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import clean_text
from postmood.operators.enrich import (decode_messages, distinct_messages, enrich_messages,
                                      enriched_counts, store_id)
from postmood.operators.reports import WEIGHT
from postmood.session import ensure_utc
from postmood.sources.tables import WordLists, read_table, word_lists


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "feed_posts")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "topic_messages")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "rated_posts")


def lists(spark: SparkSession, data_dir: str) -> WordLists:
    return word_lists(spark, data_dir)


def stored_posts(spark: SparkSession, data_dir: str, keep_id: bool = True) -> DataFrame:
    """The enriched rows of the post topic, computed in batch.

    Equal to what the continuous enrich job stores after reading the whole
    topic, whatever its batching; reports read this instead of re-reading a
    store so they can run directly over the landed topic.
    """
    return enrich_messages(messages(spark, data_dir), lists(spark, data_dir), keep_id=keep_id)


def stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's decoded rows with their ids, before cleaning and scoring."""
    decoded = decode_messages(distinct_messages(messages(spark, data_dir)))
    return decoded.select("id", "created_at", "text", store_id().alias("_id"))


def stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's text columns only (id, created_at, text, processed_text, _id).

    Reports that never look at scores read this: it is the enriched rows
    without the scoring work, which depends on nothing but the text.
    """
    decoded = decode_messages(distinct_messages(messages(spark, data_dir)))
    return decoded.select("id", "created_at", "text",
                          clean_text(F.col("text")).alias("processed_text"),
                          store_id().alias("_id"))


def stored_counts(spark: SparkSession, data_dir: str, by: dict) -> DataFrame:
    """The store's rows counted per (by..., text), each with cleaned text, score and label.

    Aggregate-only reports read this instead of one enriched row per
    message: the weight column ``reports.WEIGHT`` says how many rows a
    record stands for.
    """
    decoded = decode_messages(distinct_messages(messages(spark, data_dir)))
    counts = enriched_counts(decoded, lists(spark, data_dir), by)
    return counts.withColumnRenamed("n", WEIGHT)
