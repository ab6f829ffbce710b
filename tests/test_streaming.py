"""Streams equal their batch counterparts across batching, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from postmood.plans.streams import ingest_feed_stream
from postmood.schemas import ENRICHED_COLUMNS, FEED, MESSAGE
from postmood.sources.store import read_batches, read_store, write_batch
from postmood.sources.tables import read_table
from postmood.streaming.offsets import remember, unseen_messages


def _split(df, folder, parts=3, order="offset"):
    """Write a table as ``parts`` files, one per write, in order of ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def _rows(df):
    return sorted(df.select(*ENRICHED_COLUMNS).collect(), key=repr)


@pytest.fixture()
def topic_files(spark, sf_small, tmp_path):
    msgs = read_table(spark, sf_small, "topic_messages")
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _split(msgs, str(tmp_path / "staged"))
    return msgs, str(landing), staged


def _land(spark, staged_path, landing, name):
    spark.read.schema(MESSAGE).parquet(staged_path).coalesce(1).write.parquet(
        os.path.join(landing, name))


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    df = spark.createDataFrame([("1", "None", "a", "a", 0.0, "Neutral", "t/0/1")],
                               "id string, created_at string, text string, processed_text string, "
                               "polarity float, sentiment string, _id string")
    store = str(tmp_path / "store")
    write_batch(df, store, 3)
    write_batch(df, store, 3)
    assert read_store(spark, store).count() == 1
    write_batch(df, store, 4)
    assert read_store(spark, store).count() == 2


def test_empty_store_reads_as_empty(spark, tmp_path):
    assert read_store(spark, str(tmp_path / "missing")).count() == 0


def test_replayed_batch_sees_the_state_before_it(spark, tmp_path):
    folder = str(tmp_path / "seen")
    batch = spark.createDataFrame([(None, None, "t", 0, offset, None, 0) for offset in (1, 2, 2)], MESSAGE)
    for _ in range(2):
        assert unseen_messages(batch, 0, folder).count() == 2
        remember(batch, 0, folder)
    assert unseen_messages(batch, 1, folder).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_landed_as_folders(spark, tmp_path, files):
    """The posts are made up for the test; a table may be a folder of files."""
    rows = [(i, None, f"news {i} #Ukraine #UkraineWar", "a", "en", dt.datetime(2025, 1, 1)) for i in range(6)]
    spark.createDataFrame(rows, FEED).repartition(files).write.parquet(str(tmp_path / "feed_posts.parquet"))
    spark.createDataFrame([(0,)], "id long").write.parquet(str(tmp_path / "other.parquet"))
    assert sorted(row.id for row in ingest_feed_stream(spark, str(tmp_path)).collect()) == list(range(6))
