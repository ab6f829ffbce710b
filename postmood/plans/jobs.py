"""Batch jobs that write: the store backfill and the malformed-message quarantine.

Outputs go under the session's working folder in the replay-safe batch
layout of ``sources.store``: a rerun writes a newer attempt that supersedes
the previous one, and nothing is deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.operators.store_jobs import LOAD_LOG, erase_author, load_dates
from postmood.operators.posts import store_rows_from_feed
from postmood.operators.topic_reports import malformed_messages
from postmood.plans.inputs import feed, lists, messages
from postmood.session import new_run_dir, work_dir
from postmood.sources.store import read_batches, read_store, write_batch

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("raw", T.StringType()),
])


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder per (job, input folder) under the working folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/{name}-{digest}"


def backfill(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Select, shape, clean, score and label all landed feed posts into the store."""
    rows = store_rows_from_feed(feed(spark, data_dir), lists(spark, data_dir))
    write_batch(rows.withColumn("_id", F.lit(None).cast("string")), target, 0,
                writer="backfill")
    return read_store(spark, target)


def backfill_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, data_dir, output_path(spark, data_dir, "store-backfill"))


def quarantine_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed subscribed messages to their own table and return it."""
    target = output_path(spark, data_dir, "quarantine")
    write_batch(malformed_messages(messages(spark, data_dir)), target, 0)
    return read_batches(spark, target, QUARANTINE)


def nightly_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date of the topic that the kept store lacks, and return the log of loads.

    The store and its log stay under the working folder, one pair per input folder.
    """
    store, log = (output_path(spark, data_dir, name) for name in ("store-nightly", "load-log"))
    load_dates(messages(spark, data_dir), lists(spark, data_dir), store, log)
    return read_batches(spark, log, LOAD_LOG).drop("digest")


def erase_author_from_store(spark: SparkSession, data_dir: str, author: str = "1000000000000000007") -> DataFrame:
    """Load a store, erase one author from it and return what is left."""
    run = new_run_dir(spark, "erasure")
    load_dates(messages(spark, data_dir), lists(spark, data_dir), f"{run}/store", f"{run}/log")
    erase_author(messages(spark, data_dir), f"{run}/store", author)
    return read_store(spark, f"{run}/store")
