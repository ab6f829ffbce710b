"""Top-k rows per group without funnelling a hot group through one task.

A plain ``row_number()`` window over the group sorts every row of a group
in a single task, so one group holding a third of the data stalls the job.
Here rows are first ranked within (group, salt) sub-groups spread over many
tasks; only the best k of each sub-group survive, and the final ranking per
group sorts at most ``k * salt_buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order on the rows (add tie-breakers) for the
    result to be deterministic.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
