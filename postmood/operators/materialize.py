"""Cutting long lineage with reliable checkpoints.

Jobs that reuse an expensive intermediate result several times (word
groups, training features) write it once to the session's checkpoint folder
and read it back, instead of recomputing the whole upstream plan per use.
Reliable checkpoints survive the loss of executors, unlike cached blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postmood.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the truncated-lineage frame."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
