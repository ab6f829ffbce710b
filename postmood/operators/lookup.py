"""Size-checked broadcasting of small lookup tables.

Word lists are broadcast to every task so that joins against them need no
shuffle.  Broadcasting is only safe for tables of bounded size, so the size
is checked first; a table over the bound is joined by a regular shuffle join
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a lookup table that may be broadcast.  The word
# lists hold a few thousand entries; one million short rows is still a few
# tens of megabytes per executor.
MAX_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows (reads at most bound + 1)."""
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, bound: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` if its row count is within ``bound``."""
    if row_count_at_most(df, bound):
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, bound: int) -> list:
    """Collect a small fixed-size table, failing loudly if it exceeds ``bound``."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"lookup table exceeds {bound} rows; refusing to inline it")
    return rows
