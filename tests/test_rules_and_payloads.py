"""Selection rules, payload encoding and decoding on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postmood.functions.dates import format_created_at, month_day
from postmood.functions.payload import decode_payload, encode_payload, is_json_object, shape_payload


def test_decoder_cases(spark):
    # Made-up payloads for the test, including malformed ones.
    values = [
        (b'{"id":1570000000000000001,"created_at":"x","text":"a","author_id":"7"}',
         ("1570000000000000001", "x", "a")),
        (b'{"id":"2"}', ("2", None, None)),
        (b'{"id":3,"text":{"a":1}}', ("3", None, '{"a":1}')),
        ('{"ID":4,"text":"\U0001F603"}'.encode(), (None, None, "\U0001F603")),
        (b"{oops", (None, None, None)),
        (b'[{"id":5}]', (None, None, None)),
        (b"", (None, None, None)),
        (b"null", (None, None, None)),
        (None, (None, None, None)),
        (b'{"id": 1, "text": ', (None, None, None)),
        (b"{'id': 1, 'text': 'x'}", (None, None, None)),
        (b'{"id": 1, "text": "two\nlines"}', (None, None, None)),
        (b'{"id": 1, "other": NaN}', (None, None, None)),
        (b'{"id": 1} {}', (None, None, None)),
        (b'{"id": -0, "text": "-0"}', ("-0", None, "-0")),
        (b'{"id": 1.50, "text": "two\\nlines"}', ("1.50", None, "two\nlines")),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(values)], "i int, value binary")
    out = df.select("i", decode_payload("value").alias("p"), is_json_object("value").alias("o"))
    got = {r.i: ((r.p.id, r.p.created_at, r.p.text), r.o) for r in out.collect()}
    for i, (_, expected) in enumerate(values):
        decoded, is_object = got[i]
        if expected[2] is not None and expected[2].startswith("{"):
            assert json.loads(decoded[2]) == json.loads(expected[2])
            decoded = decoded[:2] + (expected[2],)
        assert decoded == expected, i
    assert [got[i][1] for i in range(len(values))] == [True] * 4 + [False] * 10 + [True] * 2


def test_encode_round_trip_keeps_every_digit(spark):
    ts = dt.datetime(2025, 12, 1, 10, 0, 0, 999999)
    df = spark.createDataFrame([(1839678212653711886, ts, "a é \"q\"", "7"),
                                (1570000000000000001, None, None, None)],
                               "id bigint, created_at timestamp, text string, author_id string")
    encoded = df.select(encode_payload(shape_payload()).alias("value"))
    values = [json.loads(r.value) for r in encoded.collect()]
    assert values[0] == {"id": 1839678212653711886, "created_at": "2025-12-01 10:00:00+00:00",
                         "text": "a é \"q\"", "author_id": "7"}
    assert values[1] == {"id": 1570000000000000001, "created_at": "None", "text": None,
                         "author_id": None}
    decoded = encoded.select(decode_payload(F.col("value").cast("binary")).alias("p")).collect()
    assert [r.p.id for r in decoded] == ["1839678212653711886", "1570000000000000001"]


def test_time_text_and_month_day(spark):
    df = spark.createDataFrame([("2022-09-14 23:59:59+00:00",), ("2023-09-14 08:00:00+00:00",),
                                ("None",), ("2025-12-01T10:00:00.000Z",), (None,)], "c string")
    assert [r.md for r in df.select(month_day("c").alias("md")).collect()] == [
        "09-14", "09-14", None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2022, 9, 14, 23, 30, 0, 700000),), (None,)], "t timestamp")
    assert [r.s for r in ts.select(format_created_at("t").alias("s")).collect()] == [
        "2022-09-14 23:30:00+00:00", "None"]
