"""Readers that merge what the continuous jobs wrote into their final tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.operators.reports import merge_daily_partials
from postmood.schemas import RATING
from postmood.sources.store import read_batches
from postmood.streaming.continuous import DAILY_PARTIALS, HOURLY_PARTIALS, RATED_DELIVERIES

FIRST_MESSAGES = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("created_at", T.StringType()), T.StructField("text", T.StringType()),
])
AUTHOR_COUNTS = T.StructType([
    T.StructField("author_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("last_created_at", T.TimestampType()),
])
AUTHOR_POSTS = T.StructType([
    T.StructField("author_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])
PARTITION_PROGRESS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("messages", T.LongType()), T.StructField("max_offset", T.LongType()),
    T.StructField("latest", T.TimestampType()),
])
# Gap that ends a posting session; a difference of exactly this much stays inside.
SESSION_GAP = timedelta(minutes=30)


def live_summary(spark: SparkSession, target: str) -> DataFrame:
    """Daily statistics (count, share, mean, exact median) from the merged partials."""
    return merge_daily_partials(read_batches(spark, target, DAILY_PARTIALS))


def hourly_windows(spark: SparkSession, target: str) -> DataFrame:
    return (read_batches(spark, target, HOURLY_PARTIALS).groupBy("window_start", "sentiment")
            .agg(F.sum("n").cast("long").alias("n")))


def scorer_accuracy(spark: SparkSession, ratings: str, deliveries: str) -> DataFrame:
    """Per rating date: valid ratings, those whose post has arrived, and how many of these agree with the scorer.

    Equal rows of ratings count once.  A post's label is that of its earliest
    delivery (ties: smallest text) among all that have arrived.
    """
    rated_on = F.to_date("rated_at").alias("rated_on")
    counted = read_batches(spark, ratings, RATING).distinct().groupBy(rated_on).agg(F.count(F.lit(1)).alias("ratings"))
    judged = read_batches(spark, deliveries, RATED_DELIVERIES).groupBy(*RATING.names).agg(
        F.min_by("agrees", F.struct("received_at", "text")).alias("agrees"))
    matched = judged.groupBy(rated_on).agg(F.count(F.lit(1)).alias("matched"),
                                           F.avg(F.col("agrees").cast("double")).alias("agree_share"))
    return counted.join(matched, "rated_on", "left").select(
        "rated_on", "ratings", F.coalesce("matched", F.lit(0)).alias("matched"), "agree_share")


def first_messages(spark: SparkSession, target: str) -> DataFrame:
    """Per post id, its earliest message over every update written."""
    rows = read_batches(spark, target, FIRST_MESSAGES)
    best = rows.groupBy("id").agg(F.min_by(
        F.struct("partition", "offset", "created_at", "text"),
        F.struct("timestamp", "partition", "offset")).alias("m"))
    return best.select("id", "m.partition", "m.offset", "m.created_at", "m.text")


def author_running_counts(spark: SparkSession, target: str) -> DataFrame:
    """Per author: rows, distinct posts and latest creation time."""
    latest = (read_batches(spark, target, AUTHOR_COUNTS).groupBy("author_id", "id")
              .agg(F.max("rows").alias("rows"), F.max("last_created_at").alias("last")))
    return latest.groupBy("author_id").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("id").alias("posts"),
        F.max("last").alias("last_created_at"))


def sessions(posts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of (author_id, created_at) posts: runs with no gap over ``gap``.

    A prolific author can hold a large share of all posts, so nothing here
    orders one author's posts in a single task:

    1. Distinct creation times are bucketed by ``gap``.  The time before a
       post is either earlier in its bucket (a window over one bucket) or
       the latest time of the previous bucket (a join), because anything
       older is more than ``gap`` away.  A post more than ``gap`` after
       its predecessor starts a session.
    2. A post's session is the latest start at or before it: the running
       maximum of starts within its bucket, or else the latest start of an
       earlier bucket (a window over per-bucket maxima, one row per bucket).
    3. Sessions are aggregated by (author, start) with partial aggregation.
    """
    g = int(gap.total_seconds() * 1_000_000)
    t = F.col("t")
    times = (posts.select("author_id", F.unix_micros("created_at").alias("t"))
             .groupBy("author_id", "t").agg(F.count(F.lit(1)).alias("c"))
             .withColumn("b", F.floor(t / F.lit(g))))
    in_bucket = Window.partitionBy("author_id", "b").orderBy("t")
    times = times.withColumn("prev", F.lag("t").over(in_bucket))
    bucket_max = times.groupBy("author_id", "b").agg(F.max("t").alias("_bmax"))
    previous = bucket_max.select("author_id", (F.col("b") + 1).alias("b"),
                                 F.col("_bmax").alias("_pmax"))
    times = times.join(previous, ["author_id", "b"], "left")
    prev = F.coalesce(F.col("prev"), F.col("_pmax"))
    times = times.withColumn("start", F.when(prev.isNull() | (t - prev > F.lit(g)), t))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("_start_in", F.max("start").over(running))
    last = times.groupBy("author_id", "b").agg(F.max("start").alias("_last"))
    earlier = Window.partitionBy("author_id").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = last.select("author_id", "b", F.max("_last").over(earlier).alias("_carry"))
    times = times.join(carry, ["author_id", "b"], "left")
    session = F.coalesce(F.col("_start_in"), F.col("_carry"))
    grouped = times.groupBy("author_id", session.alias("_s")).agg(
        F.min("t").alias("_first"), F.max("t").alias("_last_t"), F.sum("c").alias("posts"))
    return grouped.select("author_id", F.timestamp_micros("_first").alias("session_start"),
                          F.timestamp_micros("_last_t").alias("session_end"),
                          F.col("posts").cast("long").alias("posts"))


def author_sessions(spark: SparkSession, target: str, gap: timedelta = SESSION_GAP) -> DataFrame:
    firsts = (read_batches(spark, target, AUTHOR_POSTS).groupBy("author_id", "id")
              .agg(F.min("created_at").alias("created_at")))
    return sessions(firsts, gap)


def partition_progress(spark: SparkSession, target: str) -> DataFrame:
    latest = (read_batches(spark, target, PARTITION_PROGRESS).groupBy("topic", "partition")
              .agg(F.max("messages").alias("messages"), F.max("max_offset").alias("max_offset"),
                   F.max("latest").alias("latest")))
    return latest.select("topic", "partition", "messages", "max_offset",
                         (F.col("max_offset") + 1 - F.col("messages")).alias("missing"), "latest")
