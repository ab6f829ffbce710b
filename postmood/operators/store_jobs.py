"""Jobs on a post store that is kept between runs: daily loads, deletion requests, new word lists.

The store keeps one batch per date of the message broker.  A load scores only the
dates it adds; an erasure or a new word list rewrites only the batches it affects.
All batches of one job change at the same moment (``sources.store``), so a run that
stops half-way leaves the store as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.functions.labels import NEGATIVE
from postmood.functions.payload import author_of, is_json_object
from postmood.operators.enrich import decode_messages, distinct_messages, enrich, store_id
from postmood.operators.materialize import checkpointed
from postmood.schemas import ENRICHED_COLUMNS, STORED
from postmood.sources.store import read_batches, remove_replaced, rewrite_batches, write_batches
from postmood.sources.tables import WordLists

WRITER = "nightly"
STORED_COLUMNS = [*ENRICHED_COLUMNS, "_id"]
LOAD_LOG = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("messages", T.LongType()),
    T.StructField("malformed", T.LongType()), T.StructField("new_posts", T.LongType()),
    T.StructField("stored", T.LongType()), T.StructField("negative_share", T.DoubleType()),
    T.StructField("mean_polarity", T.DoubleType()), T.StructField("digest", T.LongType()),
])


def _batch_number(date: str = "load_date"):
    """A date's batch: days since 1970."""
    return F.datediff(date, F.lit("1970-01-01"))


def load_dates(messages: DataFrame, lists: WordLists, store: str, log: str, dates: Iterable[dt.date] | None = None,
               fmt: str = "parquet") -> list[dt.date]:
    """Bring the store up to date with the topic's messages, date by date of the broker; returns the dates loaded.

    By default these are the dates whose messages differ from those logged: the new
    ones and any that got late messages.  ``dates`` names them instead.  A
    date loaded again replaces its own rows.  Only the loaded dates are decoded and
    scored; the log's figures come from the store.  Messages without a broker time
    belong to 1970-01-01.  If a run stops between store and log, the next one repeats it.
    """
    spark = messages.sparkSession
    arrived = distinct_messages(messages).withColumn(
        "load_date", F.coalesce(F.to_date("timestamp"), F.lit("1970-01-01").cast("date")))
    digests = arrived.groupBy("load_date").agg(
        F.bit_xor(F.xxhash64("partition", "offset", "key", "value")).alias("digest"),
        F.count_if(~is_json_object("value")).alias("malformed"))
    known = {row.load_date: row.digest for row in read_batches(spark, log, LOAD_LOG).collect()}
    found = {row.load_date: row for row in digests.collect()}
    wanted = {date for date, row in found.items() if known.get(date) != row.digest}
    wanted = sorted(wanted if dates is None else found.keys() & set(dates))
    if not wanted:
        return []
    rows = enrich(decode_messages(arrived.where(F.col("load_date").isin(wanted))), lists)
    write_batches(rows.withColumn("_id", store_id()).select(*STORED_COLUMNS, _batch_number().alias("batch_id")),
                  store, fmt, WRITER)
    counted = spark.createDataFrame([(date, row.malformed, row.digest) for date, row in found.items()],
                                    "load_date date, malformed long, digest long")
    # A date that changes also changes the running figures of those after it.
    figures = load_figures(read_batches(spark, store, STORED, fmt, locate=True), wanted[0]).join(F.broadcast(counted), "load_date")
    write_batches(figures.select(*LOAD_LOG.names, _batch_number().alias("batch_id")), log, writer=WRITER)
    return wanted


def load_figures(stored: DataFrame, since: dt.date) -> DataFrame:
    """Per date from ``since`` on: rows, posts that no earlier date holds, and the mood of the store so far."""
    stored = stored.where(F.col("writer") == WRITER)
    first = (since - dt.date(1970, 1, 1)).days
    later = stored.where(F.col("id").isNotNull() & (F.col("batch_id") >= first)).select("id").distinct()
    # Only ids that occur from that date on are followed back through the store.
    new = (stored.join(later, "id", "left_semi").groupBy("id").agg(F.min("batch_id").alias("batch_id"))
           .groupBy("batch_id").agg(F.count("id").alias("new_posts")))
    days = stored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("sentiment") == NEGATIVE).alias("_negative"),
        F.sum(F.col("polarity").cast("double")).alias("_polarity")).join(new, "batch_id", "left")
    so_far = Window.orderBy("batch_id")  # one row per date
    total = F.sum("messages").over(so_far)
    return days.select(
        F.date_add(F.lit("1970-01-01"), F.col("batch_id").cast("int")).alias("load_date"), "messages",
        F.coalesce("new_posts", F.lit(0)).alias("new_posts"), total.alias("stored"),
        (F.sum("_negative").over(so_far) / total).alias("negative_share"),
        (F.sum("_polarity").over(so_far) / total).alias("mean_polarity")).where(F.col("load_date") >= F.lit(since))


def erase_author(messages: DataFrame, store: str, author: str, fmt: str = "parquet") -> list[str]:
    """Remove everything one author wrote from the store, and the files that held it.

    A row goes if it comes from one of the author's messages, or if its id is that of
    one.  Batches without such rows are not touched.  New files are complete before
    old ones are deleted, so a run that stops loses no other row and can be repeated.

    Returns the folders of replaced batches that earlier runs of the program wrote.
    They are no longer part of the store, but the owner of the storage must delete them.
    """
    theirs = decode_messages(distinct_messages(messages).where(author_of("value") == F.lit(author)))
    theirs = checkpointed(theirs.select("id", store_id().alias("_id")))
    rows = read_batches(messages.sparkSession, store, STORED, fmt, locate=True)
    keys = [theirs.select(key).where(F.col(key).isNotNull()).distinct() for key in ("_id", "id")]
    touched = checkpointed(rows.join(keys[0], "_id", "left_semi").select("writer", "batch_id")
                           .unionByName(rows.join(keys[1], "id", "left_semi").select("writer", "batch_id")).distinct())
    if touched.isEmpty():
        return remove_replaced(messages.sparkSession, store)
    kept = rows.join(F.broadcast(touched), ["writer", "batch_id"], "left_semi")
    for key, gone in zip(("_id", "id"), keys):
        kept = kept.join(gone, key, "left_anti")
    return rewrite_batches(kept, touched, store, fmt)
