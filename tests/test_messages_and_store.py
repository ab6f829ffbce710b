"""Payload decoding, message identity, the store's batches and long tokens, on made-up rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from postmood import api
from postmood.functions.dates import parse_created_at
from postmood.functions.payload import decode_payload
from postmood.operators import terms
from postmood.operators.ratings import normalise_label
from postmood.operators.scoring import count_all_caps_tokens
from postmood.schemas import ENRICHED_COLUMNS, STORED
from postmood.sources.store import read_store, write_batch


@pytest.mark.parametrize("payload, expected", [
    ('{"id": 1} x', (None, None, None)),
    ('{"id": 1}{"id": 2}', (None, None, None)),
    ('{"id": 1},{"id": 2}', (None, None, None)),
    ('{"id": 1}]', (None, None, None)),
    ('[{"id": 1}]', (None, None, None)),
    ('{"id": 1.10, "text": "a \\"1.50\\" b"}', ("1.10", None, 'a "1.50" b')),
    ('{"id": 1e5, "text": {"a": 2.5}}', ("1e5", None, '{"a":2.5}')),
    (' {"id": 1234567890123456789, "text": "t", "x": 1, "x": 2} ', ("1234567890123456789", None, "t")),
])
def test_payloads_decode_exactly(spark, payload, expected):
    row = spark.createDataFrame([(payload,)], "value string").select(decode_payload("value").alias("p")).first().p
    got = (row.id, row.created_at, row.text)
    assert tuple(x.replace(" ", "") if x and x[0] == "{" else x for x in got) == expected


def stored(spark, *ids):
    return spark.createDataFrame([(i, None, "t", "t", 0.0, "Neutral", i) for i in ids], STORED)


def test_an_empty_rerun_leaves_an_empty_store_and_writers_keep_apart(spark, tmp_path):
    target = str(tmp_path / "store")
    write_batch(stored(spark, "a"), target, 0, writer="backfill")
    write_batch(stored(spark, "b"), target, 0)
    assert {row.id for row in read_store(spark, target).collect()} == {"a", "b"}
    write_batch(stored(spark), target, 0, writer="backfill")
    store = read_store(spark, target)
    assert [row.id for row in store.collect()] == ["b"]
    assert len({path.rpartition("/")[0] for path in store.inputFiles()}) == 2, "replaced attempts are not read"
    assert store.columns == ENRICHED_COLUMNS


def test_long_tokens_cost_no_more_than_their_length(spark):
    text = "A" * 100_000 + "b OK"
    began = time.time()
    assert spark.range(1).select(count_all_caps_tokens(F.lit(text)).alias("n")).first().n == 1
    assert time.time() - began < 5


def test_creation_times_and_labels(spark):
    rows = spark.createDataFrame([("2022-09-14 23:30:00Z", "Neg\t"), ("2022-09-14 23:30:00+00:00", "\n positive ")],
                                 "t string, label string")
    got = rows.select(parse_created_at("t").isNull().alias("bad"), normalise_label(F.col("label")).alias("label"))
    assert [tuple(row) for row in got.collect()] == [(True, "Negative"), (False, "Positive")]


def test_a_phrase_of_one_repeated_word_is_taken_off_once(spark):
    texts = spark.createDataFrame([("war war",)] * 20 + [(f"war {w}",) for w in "abcdefghij"]
                                  + [(f"{w} x{w} y{w}",) for w in "klmnopqrst"] * 20, "processed_text string")
    stop = spark.createDataFrame([("the",)], "token string")
    counts = {row.term: row.n for row in terms.top_terms(texts, stop).collect()}
    assert counts["war war"] == 20 and counts["war"] == 30


def test_public_names_exist():
    assert all(callable(getattr(api, name)) or name.isupper() for name in api.__all__)
