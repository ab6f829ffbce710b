"""Batch reads of the landed tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postmood.schemas import TABLE_SCHEMAS
from postmood.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class WordLists:
    """The fixed-size word lists used by the scorer and the word reports."""

    lexicon: DataFrame
    word_roles: DataFrame
    emoji_names: DataFrame
    stopwords: DataFrame | None = None


def word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Load the scorer's word lists (and the stop words) from a data folder."""
    return WordLists(
        lexicon=read_table(spark, data_dir, "lexicon"),
        word_roles=read_table(spark, data_dir, "word_roles"),
        emoji_names=read_table(spark, data_dir, "emoji_names"),
        stopwords=read_table(spark, data_dir, "stopwords"),
    )
