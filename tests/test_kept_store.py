"""The kept post store: daily loads, their log, and deletion requests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from postmood.operators.enrich import enrich_messages
from postmood.operators.store_jobs import LOAD_LOG, erase_author, load_dates
from postmood.plans.inputs import lists, messages
from postmood.schemas import ENRICHED_COLUMNS, MESSAGE
from postmood.sources import store as S

AUTHOR = "1000000000000000007"


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(*ENRICHED_COLUMNS).collect()), key=repr)


def log_of(spark, path) -> dict:
    return {row.load_date: tuple(row)[1:] for row in S.read_batches(spark, path, LOAD_LOG).collect()}


def expected_log(topic) -> dict:
    """The log computed row by row from the enriched messages with their broker dates."""
    seen, out, stored, negative, polarity = set(), {}, 0, 0, 0.0
    days: dict = {}
    for row in topic.collect():
        days.setdefault(row.timestamp.date(), []).append(row)
    for day, rows in sorted(days.items()):
        new = {row.id for row in rows if row.id is not None} - seen
        seen |= new
        stored += len(rows)
        negative += sum(row.sentiment == "Negative" for row in rows)
        polarity += sum(row.polarity for row in rows)
        bad = 0
        for row in rows:
            try:
                bad += not isinstance(json.loads(bytes(row.value or b"")), dict)
            except ValueError:
                bad += 1
        out[day] = (len(rows), bad, len(new), stored, pytest.approx(negative / stored), pytest.approx(polarity / stored))
    return out


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_loads_add_up_and_repeat_without_change(spark, odd_dir, tmp_path, fmt):
    topic, words = messages(spark, odd_dir).where("timestamp < '2025-12-01'"), lists(spark, odd_dir)
    store, log = str(tmp_path / "store"), str(tmp_path / "log")
    late = F.pmod(F.xxhash64("partition", "offset"), F.lit(40)) == 0
    first = load_dates(topic.where("timestamp < '2025-11-27'").where(~late), words, store, log, fmt=fmt)
    assert first and max(first) < dt.date(2025, 11, 27)
    second = load_dates(topic, words, store, log, fmt=fmt)
    assert set(second) & set(first), "dates that got late messages are loaded again"
    assert set(first) - set(second), "dates without new messages are left alone"

    enriched = enrich_messages(topic, words)
    stored, logged = rows_of(S.read_store(spark, store, fmt=fmt)), log_of(spark, log)
    assert stored == rows_of(enriched)
    keyed = topic.where("topic = 'social_posts'").distinct().withColumn(
        "_id", F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")))
    assert {day: row[:-1] for day, row in logged.items()} == expected_log(keyed.join(enriched, "_id"))

    assert load_dates(topic, words, store, log, fmt=fmt) == []
    assert load_dates(topic, words, store, log, dates=first[:2], fmt=fmt) == first[:2]
    assert rows_of(S.read_store(spark, store, fmt=fmt)) == stored
    assert {day: row[:4] for day, row in log_of(spark, log).items()} == {day: row[:4] for day, row in logged.items()}


def all_stored(spark, store) -> set:
    """Every row in any file below the store's folder, read or not."""
    files = [os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")]
    return {row._id for row in spark.read.parquet(*files).select("_id").collect()}


def test_erased_author_is_gone_from_every_file(spark, odd_dir, tmp_path, monkeypatch):
    topic, words = messages(spark, odd_dir).where("timestamp < '2025-12-01'"), lists(spark, odd_dir)
    store = str(tmp_path / "store")
    load_dates(topic, words, store, str(tmp_path / "log"))
    theirs, their_ids = set(), set()
    for row in topic.where("topic = 'social_posts'").distinct().collect():
        try:
            post = json.loads(bytes(row.value or b""))
        except ValueError:
            continue
        if isinstance(post, dict) and str(post.get("author_id")) == AUTHOR:
            theirs.add(f"{row.topic}/{row.partition}/{row.offset}")
            their_ids |= {str(post["id"])} if post.get("id") is not None else set()
    whole = S.read_store(spark, store, keep_id=True).collect()
    expected = sorted(row._id for row in whole if row._id not in theirs and row.id not in their_ids)
    assert 0 < len(expected) < len(whole)

    assert erase_author(topic, store, "nobody") == []
    assert len(S.read_store(spark, store).collect()) == len(whole)

    def stop(*_):  # an invented failure after the new files are written
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(S, "remove_replaced", stop)
        erase_author(topic, store, AUTHOR)
    assert sorted(row._id for row in S.read_store(spark, store, keep_id=True).collect()) == expected
    assert all_stored(spark, store) & theirs, "the stopped run left the old files"

    for _ in range(2):
        assert erase_author(topic, store, AUTHOR) == []
        assert sorted(row._id for row in S.read_store(spark, store, keep_id=True).collect()) == expected
        assert all_stored(spark, store) == set(expected)


def test_files_of_earlier_runs_are_named_not_deleted(spark, tmp_path, monkeypatch):
    store, schema = str(tmp_path / "store"), S.STORED
    # Made-up posts: the only row of batch 1 and one of two in batch 2 belong to the author.
    message = lambda offset, author: (None, json.dumps({"id": offset, "text": "x", "author_id": author}).encode(),
                                      "social_posts", 0, offset, dt.datetime(2026, 1, 1), 0)
    topic = spark.createDataFrame([message(1, AUTHOR), message(2, int(AUTHOR)), message(3, "5")], MESSAGE)
    post = lambda offset: (str(offset), None, "x", "x", 0.0, "Neutral", f"social_posts/0/{offset}")
    S.write_batch(spark.createDataFrame([post(1)], schema), store, 1)
    S.write_batch(spark.createDataFrame([post(2), post(3)], schema), store, 2)
    monkeypatch.setattr(S, "_WRITTEN", set())
    left = erase_author(topic, store, AUTHOR)
    assert len(left) == 2 and all(os.path.isdir(path.removeprefix("file:")) for path in left)
    assert [row.id for row in S.read_store(spark, store).collect()] == ["3"]
