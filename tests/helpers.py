"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_posts", "topic_messages", "rated_posts", "lexicon", "word_roles",
          "emoji_names", "idioms", "stopwords"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        if isinstance(value, decimal.Decimal) and value != value.to_integral_value():
            return ("f", float(f"{float(value):.9g}"))
        return ("i", int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if value == int(value) and abs(value) < 2 ** 53:
            return ("i", int(value))
        return ("f", float(f"{value:.9g}"))
    if value is None:
        return ("null",)
    return ("s", str(value))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    for x, y in zip(a, b):
        assert x == y, f"{label}: {x} != {y}"
