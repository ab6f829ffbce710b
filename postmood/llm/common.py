"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.session import table_path

#: Characters of text a task works on at a time, so that lists of Python words stay small.
CHUNK_CHARS = 2_000_000


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of an Arrow column; a null text counts as an empty one."""
    return [text or "" for text in column.to_pylist()]


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts with about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def append_columns(df: DataFrame, fields: list[T.StructField],
                   compute: Callable[[list[str]], list[pa.Array]],
                   text: str = "text") -> DataFrame:
    """Add columns computed from the text column, one Arrow batch at a time.

    ``compute`` gets the texts of a run of rows and returns one array per new
    field.  Columns of ``df`` that bear the name of a new field are replaced;
    all others pass through unchanged.
    """
    names = {field.name for field in fields}
    kept = [i for i, field in enumerate(df.schema) if field.name not in names]
    at = df.columns.index(text)
    schema = T.StructType([df.schema[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(at))
            for start, end in chunks(texts):
                part = batch.slice(start, end - start)
                arrays = [part.column(i) for i in kept] + compute(texts[start:end])
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


#: Distinct words a task counts before it hands them on.
COUNTER_WORDS = 200_000


def count_words(df: DataFrame, split: Callable[[str], list], text: str = "text") -> DataFrame:
    """How often ``split`` yields each word over all rows: ``word``, ``n``.

    Tasks count first and hand on one row per distinct word, so a very common
    word costs one row per task.
    """
    def emit(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(split(value or ""))
                if len(counts) > COUNTER_WORDS:
                    yield emit(counts)
                    counts.clear()
        yield emit(counts)

    return (df.select(text).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words of ``count_words``, at most ``limit``, for use on the driver.

    A histogram of the counts gives the cut-off first, so tasks hand on no word
    that is not wanted.  Words beyond the limit are left out with all that are about
    as frequent, within a twentieth.
    """
    level = F.floor(F.log2("n") * 16)
    room, lowest = limit, None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        room -= row.words
        if room < 0:
            break
        lowest = row.level
    return counts.where(level >= lowest) if lowest is not None else counts.limit(0)


def chosen_by_hash(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """About ``size`` rows, the same ones on every run, or all if there are fewer; distinct in some columns."""
    share = size / max(1, df.count())
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) < int(share * (1 << 40)))
