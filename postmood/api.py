"""The public operators in one place, one name per operation.

Everything here is a Spark ``Column`` or ``DataFrame`` function (or starts a
Structured Streaming query); batch jobs and streams share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions.dates import format_created_at, month_day, parse_created_at
from postmood.functions.labels import format_percent, label_sentiment
from postmood.functions.payload import decode_payload, encode_payload, shape_payload
from postmood.functions.text import (blank_punctuation, clean_text, strip_digits, strip_hashtags,
                                     strip_mentions, strip_retweet_tags, strip_short_links,
                                     strip_urls, trim_link_chars)
from postmood.operators.enrich import POST_TOPIC, enrich
from postmood.operators.reports import (daily_counts, daily_mean_polarity, daily_median_polarity,
                                        daily_shares, label_counts_wide, label_histogram,
                                        label_shares, preview_posts, sample_texts, texts_with_label,
                                        total_posts)
from postmood.operators.rules import DEFAULT_KEYWORDS, DEFAULT_LANGUAGE, drop_retweets, match_rule
from postmood.operators.scoring import score_texts
from postmood.operators.terms import collocations, top_terms, word_counts
from postmood.schemas import ENRICHED_COLUMNS
from postmood.sources.store import read_store, write_batch
from postmood.sources.streams import read_feed_stream, read_topic_stream, write_topic_stream
from postmood.sources.tables import WordLists
from postmood.streaming.continuous import enrich_stream, ingest_stream, live_summary_stream


def read_feed(spark: SparkSession, path: str, file_name: str | None = None,
              fmt: str = "parquet") -> DataFrame:
    """The landed feed as a stream (use ``spark.read`` with the same schema for backfills)."""
    return read_feed_stream(spark, path, file_name, fmt)


def read_topic(spark: SparkSession, servers: str | None = None, topic: str = POST_TOPIC,
               offsets: str = "latest", path: str | None = None) -> DataFrame:
    """Subscribe to the post topic (a broker when ``servers`` is given, else landed files)."""
    return read_topic_stream(spark, path=path, servers=servers, topic=topic,
                             starting_offsets=offsets)


def write_topic(messages: DataFrame, checkpoint: str, servers: str | None = None,
                topic: str = POST_TOPIC, path: str | None = None) -> StreamingQuery:
    """Publish keyless messages (columns key, value, ...) to the topic."""
    return write_topic_stream(messages, checkpoint, path=path, servers=servers, topic=topic)


def write_store(df: DataFrame, target: str, batch_id: int = 0, fmt: str = "parquet") -> str:
    """Write enriched rows as one replay-safe batch of the store."""
    return write_batch(df, target, batch_id, fmt)


def flatten_post(df: DataFrame, struct_col: str = "post") -> DataFrame:
    """Turn a decoded payload struct into its three columns."""
    return df.select(f"{struct_col}.*")


def drop_store_id(df: DataFrame) -> DataFrame:
    """Keep only the enriched columns: the store's own ids are dropped."""
    return df.select(*ENRICHED_COLUMNS)


def score_polarity(df: DataFrame, lists: WordLists, column: str = "processed_text") -> DataFrame:
    """Compound score of each distinct value of ``column``."""
    return score_texts(df, lists, column)


def month_day_of(df: DataFrame, column: str = "created_at") -> DataFrame:
    return df.withColumn("month_day", month_day(F.col(column)))


__all__ = [
    "read_feed", "write_topic", "read_topic", "write_store", "read_store",
    "match_rule", "drop_retweets", "shape_payload", "flatten_post", "enrich", "drop_store_id",
    "texts_with_label", "encode_payload", "decode_payload", "format_created_at", "month_day",
    "parse_created_at", "month_day_of",
    "strip_urls", "strip_short_links", "trim_link_chars", "strip_retweet_tags", "strip_mentions",
    "blank_punctuation", "strip_digits", "strip_hashtags", "clean_text",
    "score_polarity", "label_sentiment", "format_percent",
    "total_posts", "label_counts_wide", "label_shares", "daily_counts", "daily_mean_polarity",
    "daily_median_polarity", "word_counts", "collocations", "daily_shares",
    "preview_posts", "sample_texts", "label_histogram", "top_terms",
    "ingest_stream", "enrich_stream", "live_summary_stream",
    "DEFAULT_KEYWORDS", "DEFAULT_LANGUAGE", "POST_TOPIC",
]
