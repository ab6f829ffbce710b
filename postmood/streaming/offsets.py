"""Which broker messages a stream has seen, as ranges of offsets per partition.

A broker numbers a partition's messages without repeats, so everything seen so far is
a few ranges: their number follows the gaps, not the messages.  Each micro-batch
reads the ranges that the one before it left and writes its own, so a batch
that is replayed after a failure finds the same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.operators.enrich import MESSAGE_IDENTITY, message_origin
from postmood.operators.lookup import bounded_broadcast
from postmood.sources.store import read_batches, remove_batch, write_batch

RANGES = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
])
#: Offsets that are put in order together.
STRETCH = 100_000


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The messages' offsets as ranges without gaps, cut at every ``STRETCH`` offsets."""
    offsets = messages.where("offset IS NOT NULL").select("topic", "partition", "offset").distinct()
    stretch = F.floor(F.col("offset") / STRETCH).alias("stretch")
    order = Window.partitionBy("topic", "partition", "stretch").orderBy("offset")
    return (offsets.select("*", stretch).withColumn("run", F.col("offset") - F.row_number().over(order))
            .groupBy("topic", "partition", "stretch", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .select(*RANGES.names))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap made one."""
    order = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
            .groupBy("topic", "partition", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*RANGES.names))


def unseen_messages(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The micro-batch's messages that no earlier one held, each once; ``remember`` must follow.

    Messages without an offset come from files that a stream reads once, so only
    copies within the batch are dropped.
    """
    seen = bounded_broadcast(read_batches(batch.sparkSession, folder, RANGES, batch_id=batch_id - 1)).alias("seen")
    once = batch.withColumn("origin", message_origin()).dropDuplicates(MESSAGE_IDENTITY).drop("origin").alias("new")
    same = ((F.col("new.topic") == F.col("seen.topic")) & (F.col("new.partition") == F.col("seen.partition"))
            & F.col("new.offset").between(F.col("seen.first"), F.col("seen.last")))
    return once.join(seen, same, "left_anti")


def remember(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add the micro-batch's offsets to what is seen, once its output is written."""
    spark = batch.sparkSession
    seen = read_batches(spark, folder, RANGES, batch_id=batch_id - 1)
    write_batch(joined_ranges(seen.unionByName(offset_ranges(batch))).coalesce(1), folder, batch_id)
    # The batch before stays for a replay of this one.
    remove_batch(spark, folder, batch_id - 2)
