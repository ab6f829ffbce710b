"""The daily sentiment summary of selected feed posts (the flagship job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators import reports
from postmood.operators.enrich import enriched_counts
from postmood.operators.rules import select_posts
from postmood.plans.inputs import feed, lists


def daily_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 'MM-dd' and label: rows, share of the day, mean and exact median score.

    Selected rows are counted per (day, text) before any scoring, the
    distinct texts are scored once, and the statistics are computed from
    the weighted counts (the exact median as a frequency-weighted
    percentile), so no per-row enriched table is materialised.
    """
    selected = select_posts(feed(spark, data_dir))
    day = F.date_format(F.col("created_at"), "MM-dd")
    counts = enriched_counts(selected, lists(spark, data_dir), {"month_day": day})
    partials = (counts.groupBy("month_day", "sentiment",
                               F.col("polarity").cast("double").alias("polarity"))
                .agg(F.sum("n").alias("n")))
    return reports.merge_daily_partials(partials)
