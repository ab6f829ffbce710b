"""Streaming jobs run over a data folder until all landed input is processed.

Each job starts its stream with its production trigger in a fresh run
folder under the working folder (checkpoint plus outputs), processes all
available input, stops, and returns the table the stream keeps current.
Restarting a job on the same run folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.operators import reports as R
from postmood.operators.materialize import checkpointed
from postmood.operators.terms import top_terms
from postmood.plans.inputs import lists
from postmood.session import ensure_utc, new_run_dir
from postmood.sources.store import read_store as _read_store
from postmood.sources.streams import read_feed_stream, read_rating_stream, read_topic_stream
from postmood.sources.tables import read_table
from postmood.streaming import continuous as S
from postmood.streaming import results

FEED_FILE = "feed_posts.parquet"
TOPIC_FILE = "topic_messages.parquet"
RATING_FILE = "rated_posts.parquet"
PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("author_id", T.StringType()),
])


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed_stream(spark, data_dir, FEED_FILE)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic_stream(spark, data_dir, TOPIC_FILE)


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The published fields of every message in a file-landed topic."""
    msgs = spark.read.parquet(topic_path)
    return (msgs.select(F.from_json(F.col("value").cast("string"), PAYLOAD).alias("p"))
            .select("p.id", "p.created_at", "p.text", "p.author_id"))


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish selected feed posts to a topic folder; return the published fields."""
    run = new_run_dir(spark, "ingest")
    S.run_to_end(S.ingest_stream(_feed(spark, data_dir), f"{run}/checkpoint",
                                 topic_path=f"{run}/topic"))
    return read_published(spark, f"{run}/topic")


def enrich_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every subscribed message into a store; return the stored rows."""
    run = new_run_dir(spark, "enrich")
    S.run_to_end(S.enrich_stream(_topic(spark, data_dir), lists(spark, data_dir),
                                 f"{run}/store", f"{run}/checkpoint"))
    return _read_store(spark, f"{run}/store")


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the store the enrich stream wrote, six enriched columns only."""
    return enrich_message_stream(spark, data_dir)


def ingest_and_enrich_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed posts into a topic folder, then enrich that topic into a store."""
    run = new_run_dir(spark, "chain")
    S.run_to_end(S.ingest_stream(_feed(spark, data_dir), f"{run}/ingest-checkpoint",
                                 topic_path=f"{run}/topic"))
    topic = read_topic_stream(spark, f"{run}/topic")
    S.run_to_end(S.enrich_stream(topic, lists(spark, data_dir), f"{run}/store",
                                 f"{run}/enrich-checkpoint"))
    return _read_store(spark, f"{run}/store")


def live_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "summary")
    S.run_to_end(S.live_summary_stream(_topic(spark, data_dir), lists(spark, data_dir),
                                       f"{run}/partials", f"{run}/checkpoint"))
    return results.live_summary(spark, f"{run}/partials")


def stream_hourly_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly")
    S.run_to_end(S.hourly_window_stream(_topic(spark, data_dir), lists(spark, data_dir),
                                        f"{run}/windows", f"{run}/checkpoint"))
    return results.hourly_windows(spark, f"{run}/windows")


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dedup")
    S.run_to_end(S.first_message_stream(_topic(spark, data_dir), f"{run}/first",
                                        f"{run}/checkpoint"))
    return results.first_messages(spark, f"{run}/first")


def stream_author_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "authors")
    S.run_to_end(S.author_counts_stream(_feed(spark, data_dir), f"{run}/counts",
                                        f"{run}/checkpoint"))
    return results.author_running_counts(spark, f"{run}/counts")


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "sessions")
    S.run_to_end(S.author_posts_stream(_feed(spark, data_dir), f"{run}/posts",
                                       f"{run}/checkpoint"))
    return results.author_sessions(spark, f"{run}/posts")


def live_scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often raters agree with the scorer, per rating date, kept by streams of ratings and posts."""
    ensure_utc(spark)
    run, ratings = new_run_dir(spark, "accuracy"), read_rating_stream(spark, data_dir, RATING_FILE)
    S.run_to_end(S.rating_stream(ratings, f"{run}/ratings", f"{run}/ratings-checkpoint"))
    S.run_to_end(S.rated_posts_stream(ratings, _feed(spark, data_dir), lists(spark, data_dir), f"{run}/matched",
                                      f"{run}/matched-checkpoint"))
    return results.scorer_accuracy(spark, f"{run}/ratings", f"{run}/matched")


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "progress")
    S.run_to_end(S.partition_progress_stream(_topic(spark, data_dir), f"{run}/progress",
                                             f"{run}/checkpoint"))
    return results.partition_progress(spark, f"{run}/progress")


def dashboard_panels(spark: SparkSession, store: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every dashboard panel from one materialised read of the store.

    One row per panel: ``panel`` and ``rows``, the panel's rows as a JSON
    array.  Every panel is bounded (50 preview rows, 5 examples, 3 labels,
    at most 366 days x 3 labels, 200 terms), so each fits in one row.
    """
    e = checkpointed(store)
    panels = {
        "preview": R.preview_posts(e),
        "examples": R.sample_texts(e),
        "label_counts": R.label_counts_wide(e),
        "label_shares": R.label_shares(e),
        "histogram": R.label_histogram(e),
        "daily": R.daily_sentiment_summary(e),
        "word_cloud": top_terms(e, stopwords),
    }
    out = None
    for name, df in panels.items():
        row = df.agg(F.to_json(F.sort_array(F.collect_list(F.struct(*df.columns)))).alias("rows")).select(
            F.lit(name).alias("panel"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard refresh over the store kept by the enrich stream."""
    run = new_run_dir(spark, "dashboard")
    S.run_to_end(S.enrich_stream(_topic(spark, data_dir), lists(spark, data_dir),
                                 f"{run}/store", f"{run}/checkpoint"))
    store = _read_store(spark, f"{run}/store", keep_id=True)
    return dashboard_panels(spark, store, read_table(spark, data_dir, "stopwords"))


# Reference SQL (DuckDB dialect) for the stream results; the tests compare against it.
STREAM_AUTHOR_RUNNING_COUNTS_SQL = """
SELECT author_id, count(*) AS rows, count(DISTINCT id) AS posts, max(created_at) AS last_created_at
FROM feed_posts GROUP BY author_id
"""

STREAM_AUTHOR_SESSIONS_SQL = """
WITH p AS (
  SELECT author_id, id, min(created_at) AS t FROM feed_posts
  WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY author_id, id),
g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY author_id ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY author_id ORDER BY t) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS start
  FROM p),
s AS (SELECT *, sum(start) OVER (PARTITION BY author_id ORDER BY t
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT author_id, min(t) AS session_start, max(t) AS session_end, count(*) AS posts
FROM s GROUP BY author_id, sid
"""
