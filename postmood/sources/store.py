"""The post store: a table of batches that tolerates replays and rewrites.

Layout: ``<target>/writer=<w>/batch_id=<n>/attempt=<t>/`` for one batch, or
``<target>/attempt=<t>/writer=<w>/batch_id=<n>/`` for many batches written by one job.
Every write goes to a new ``attempt`` folder and readers load only the latest
attempt of each writer's batches.  A micro-batch that is replayed after a failure
therefore replaces its own earlier output instead of adding rows.  A batch job
writes batch 0, so running it again supersedes the previous run.

Spark's file commit protocol makes an attempt visible only once its job has
committed, so a writer that dies half-way leaves nothing readers can see, and all
batches of one job change at the same moment.

Replaced attempts stay on disk until ``remove_replaced`` deletes them.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.schemas import ENRICHED_COLUMNS, STORED

# Batch id of the empty marker written when a store is created.
CREATION_BATCH = -1

# Ids of the attempts that this process has written: the only ones it may delete.
_WRITTEN: set[str] = set()


def _attempt_id() -> str:
    """Increasing attempt id: wall-clock nanoseconds plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet",
                writer: str = "stream") -> str:
    """Write one batch as a new attempt; returns the attempt folder.

    Jobs that share a store use different ``writer`` names, so that one never
    replaces another's batch of the same number.
    """
    return _write(df, f"{target}/writer={writer}/batch_id={int(batch_id)}", fmt)


def write_batches(df: DataFrame, target: str, fmt: str = "parquet", writer: Column | str = "stream") -> str:
    """Write the batches that the column ``batch_id`` names, all in one job.

    They replace their earlier attempts together.  A batch without rows has no
    folder here, so one that becomes empty needs ``write_batch``.
    """
    writer = F.lit(writer) if isinstance(writer, str) else writer
    return _write(df.withColumn("writer", writer), target, fmt, "writer", "batch_id")


def _write(df: DataFrame, folder: str, fmt: str, *parts: str) -> str:
    attempt = _attempt_id()
    if parts:  # few files per batch, and several tasks for a large one
        df = df.hint("rebalance", *parts)
    df.write.mode("errorifexists").format(fmt).partitionBy(*parts).save(f"{folder}/attempt={attempt}")
    _WRITTEN.add(attempt)
    return f"{folder}/attempt={attempt}"


def _attempt_of(path: str) -> str:
    return re.search("attempt=([^/]*)", path)[1]


def _find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def _attempts(spark: SparkSession, target: str, batch_id: int | str = "*") -> dict[str, list[str]]:
    """Folders of the committed attempts of every batch ('writer=w/batch_id=n'), oldest first.

    Attempts are found by their commit markers, not by their rows, so an empty
    attempt replaces an earlier one like any other.
    """
    single = [path.rpartition("/")[0] for path in _find(spark, f"{target}/writer=*/batch_id={batch_id}/attempt=*/_SUCCESS")]
    joint = {path.rpartition("/")[0] for path in _find(spark, f"{target}/attempt=*/_SUCCESS")}
    parts = [path for path in _find(spark, f"{target}/attempt=*/writer=*/batch_id={batch_id}") if path.rsplit("/", 2)[0] in joint]
    out: dict[str, list[str]] = {}
    for path in sorted(single + parts, key=_attempt_of):
        out.setdefault(batch_key(path), []).append(path)
    return out


def batch_key(path: str) -> str:
    """'writer=w/batch_id=n' of a batch's folder."""
    return "/".join(re.search(f"{name}=[^/]*", path)[0] for name in ("writer", "batch_id"))


def latest_attempts(spark: SparkSession, target: str, batch_id: int | str = "*") -> list[str]:
    """Folders of the latest committed attempt of every batch, or of one."""
    return [paths[-1] for _, paths in sorted(_attempts(spark, target, batch_id).items())]


def _delete_own(spark: SparkSession, paths: list[str]) -> list[str]:
    """Delete the attempts among ``paths`` that this process wrote; returns the others."""
    for path in paths:
        if _attempt_of(path) in _WRITTEN:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return [path for path in paths if _attempt_of(path) not in _WRITTEN]


def remove_batch(spark: SparkSession, target: str, batch_id: int) -> list[str]:
    """Delete a batch that is no longer needed, as far as this process wrote it; returns what is left of it."""
    return _delete_own(spark, [path for paths in _attempts(spark, target, batch_id).values() for path in paths])


def remove_replaced(spark: SparkSession, target: str) -> list[str]:
    """Delete replaced attempts that this process wrote; returns the others.

    What an earlier run replaced or left unfinished is for the owner of the storage to
    remove: the store doesn't read it, but its rows are still in its files.
    """
    done = {path.rpartition("/")[0] for pattern in ("", "writer=*/batch_id=*/")
            for path in _find(spark, f"{target}/{pattern}attempt=*/_SUCCESS")}
    left = [path for pattern in ("", "writer=*/batch_id=*/")
            for path in _find(spark, f"{target}/{pattern}attempt=*") if path not in done]
    return left + _delete_own(spark, [path for paths in _attempts(spark, target).values() for path in paths[:-1]])


def create_store(spark: SparkSession, target: str, schema: T.StructType = STORED, fmt: str = "parquet") -> None:
    """Make sure the store exists, so a report run before any data sees no rows."""
    write_batch(spark.createDataFrame([], schema), target, CREATION_BATCH, fmt)


def read_batches(spark: SparkSession, target: str, schema: T.StructType = STORED,
                 fmt: str = "parquet", locate: bool = False, batch_id: int | str = "*") -> DataFrame:
    """All rows of the latest attempt of every batch (or of one), with the given schema.

    Only those attempts are listed and read.  A store that does not exist yet
    reads as empty.  With ``locate``, ``writer`` and ``batch_id`` say where each row is kept.
    """
    folders = latest_attempts(spark, target, batch_id)
    rows = spark.read.schema(schema).format(fmt).load(folders) if folders else spark.createDataFrame([], schema)
    if not locate:
        return rows
    path = F.col("_metadata.file_path") if folders else F.lit("")
    return rows.select(*schema.names, F.regexp_extract(path, "writer=([^/]*)", 1).alias("writer"),
                       F.regexp_extract(path, "batch_id=([^/]*)", 1).try_cast("long").alias("batch_id"))


def rewrite_batches(rows: DataFrame, touched: DataFrame, target: str, fmt: str = "parquet") -> list[str]:
    """Replace the batches in ``touched`` (``writer``, ``batch_id``) by ``rows``, which name theirs likewise.

    New files are complete before old ones are deleted.  Returns the folders that
    ``remove_replaced`` had to leave.
    """
    spark = rows.sparkSession
    written = _write(rows, target, fmt, "writer", "batch_id")
    kept = {batch_key(path) for path in _find(spark, f"{written}/writer=*/batch_id=*")}
    for row in touched.collect():  # one row per batch
        if f"writer={row.writer}/batch_id={row.batch_id}" not in kept:
            write_batch(spark.createDataFrame([], rows.drop("writer", "batch_id").schema), target, row.batch_id, fmt, row.writer)
    return remove_replaced(spark, target)


def read_store(spark: SparkSession, target: str, keep_id: bool = False, fmt: str = "parquet") -> DataFrame:
    """Scan every stored post with the enriched schema.

    No filter, order or deduplication is applied.  The store's own document
    id ``_id`` is dropped unless ``keep_id`` is set.
    """
    df = read_batches(spark, target, STORED, fmt)
    return df.select(*(ENRICHED_COLUMNS + (["_id"] if keep_id else [])))
