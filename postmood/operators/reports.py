"""Dashboard reports over enriched posts (the post store).

Every report is a distributed aggregate over the enriched rows: nothing is
collected to the driver.  Day buckets use 'MM-dd' of the creation time in
UTC and ignore the year; unparseable times form a null bucket of their own.
The exact median relies on scores having four decimals (at most 20,001
distinct values), which keeps Spark's exact percentile state small per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.dates import month_day, parse_created_at
from postmood.functions.labels import LABELS, POSITIVE, format_percent
from postmood.operators.topk import top_k_per_group
from postmood.schemas import ENRICHED_COLUMNS

PREVIEW_ROWS = 50
SAMPLE_DRAWS = 5
SAMPLE_FRACTION = 0.01
EXTREME_POSTS_PER_DAY = 3
ROLLING_DAYS = 7


# Reports accept either enriched rows or pre-counted rows: a frame with a
# weight column WEIGHT (rows it stands for) is aggregated with those weights.
# Counting rows per (group, text) before scoring keeps the per-row join out
# of aggregate-only reports; see ``operators.enrich.enriched_counts``.
WEIGHT = "_w"


def _widened(col: str = "polarity"):
    return F.col(col).cast("double")


def _weight(e: DataFrame):
    return F.col(WEIGHT) if WEIGHT in e.columns else F.lit(1)


def _rows(e: DataFrame):
    return F.sum(_weight(e)).cast("long")


def _mean(e: DataFrame):
    return F.sum(_widened() * _weight(e)) / F.sum(_weight(e))


def _median(e: DataFrame):
    if WEIGHT in e.columns:
        return F.percentile(_widened(), F.lit(0.5), F.col(WEIGHT))
    return F.median(_widened())


def _label_rows(e: DataFrame, label: str):
    return F.coalesce(F.sum(F.when(F.col("sentiment") == F.lit(label), _weight(e))).cast("long"),
                      F.lit(0).cast("long"))


def total_posts(e: DataFrame) -> DataFrame:
    """One row: every stored row, malformed ones included."""
    return e.agg(F.coalesce(_rows(e), F.lit(0).cast("long")).alias("total"))


def label_counts_wide(e: DataFrame) -> DataFrame:
    """One row with a count column per label (0 when absent)."""
    return e.agg(*[_label_rows(e, lab).alias(lab) for lab in LABELS])


def label_shares(e: DataFrame) -> DataFrame:
    """Three rows: each label's count, share of all rows and whole-percent text."""
    wide = e.agg(*[_label_rows(e, lab).alias(lab) for lab in LABELS],
                 F.coalesce(_rows(e), F.lit(0).cast("long")).alias("_total"))
    stacked = wide.select(F.col("_total"), F.explode(F.array(*[
        F.struct(F.lit(lab).alias("sentiment"), F.col(lab).alias("n")) for lab in LABELS
    ])).alias("_s")).select("_s.sentiment", "_s.n", "_total")
    share = F.try_divide(F.col("n").cast("double"), F.col("_total").cast("double"))
    return (stacked.withColumn("share", F.when(F.col("_total") > 0, share))
            .withColumn("percent", format_percent(F.col("share")))
            .select("sentiment", "n", "share", "percent"))


def label_histogram(e: DataFrame) -> DataFrame:
    """Counts of labels that occur, largest first, ties by label."""
    return (e.groupBy(F.col("sentiment").alias("Sentiment"))
            .agg(_rows(e).alias("Tweets"))
            .orderBy(F.desc("Tweets"), F.asc_nulls_last("Sentiment")))


def with_month_day(e: DataFrame) -> DataFrame:
    if "month_day" in e.columns:
        return e
    return e.withColumn("month_day", month_day(F.col("created_at")))


def month_day_buckets(e: DataFrame) -> DataFrame:
    """Rows per 'MM-dd' bucket, null bucket included."""
    return with_month_day(e).groupBy("month_day").agg(_rows(e).alias("n"))


def daily_counts(e: DataFrame) -> DataFrame:
    return with_month_day(e).groupBy("month_day", "sentiment").agg(_rows(e).alias("n"))


def daily_mean_polarity(e: DataFrame) -> DataFrame:
    return with_month_day(e).groupBy("month_day", "sentiment").agg(_mean(e).alias("mean"))


def daily_median_polarity(e: DataFrame) -> DataFrame:
    return with_month_day(e).groupBy("month_day", "sentiment").agg(_median(e).alias("median"))


def _share_of_day(df: DataFrame) -> DataFrame:
    # The aggregated table has at most a few hundred days x three labels.
    day = Window.partitionBy("month_day")
    return df.withColumn("share", F.col("n") / F.sum("n").over(day))


def daily_shares(e: DataFrame) -> DataFrame:
    return _share_of_day(daily_counts(e)).select("month_day", "sentiment", "share")


def daily_sentiment_summary(e: DataFrame) -> DataFrame:
    """Count, share of the day, mean and exact median per (month_day, label), in one pass."""
    stats = (with_month_day(e).groupBy("month_day", "sentiment")
             .agg(_rows(e).alias("n"), _mean(e).alias("mean"), _median(e).alias("median")))
    return _share_of_day(stats).select("month_day", "sentiment", "n", "share", "mean", "median")


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Daily summary from mergeable partials (month_day, sentiment, polarity, n).

    Partials hold counts per distinct score, so summing them and taking the
    weighted exact percentile gives the same result as the raw rows.
    """
    merged = partials.groupBy("month_day", "sentiment", "polarity").agg(
        F.sum("n").alias(WEIGHT))
    return daily_sentiment_summary(merged)


def daily_partials(e: DataFrame) -> DataFrame:
    """Mergeable daily partials: rows per (month_day, label, score)."""
    return (with_month_day(e).groupBy("month_day", "sentiment", _widened().alias("polarity"))
            .agg(F.count(F.lit(1)).alias("n")))


def preview_posts(e: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows by created_at, then id (code-point order, nulls last)."""
    return preview_order(e.select(*ENRICHED_COLUMNS)).limit(n)


def preview_order(e: DataFrame) -> DataFrame:
    return e.orderBy(F.asc_nulls_last("created_at"), F.asc_nulls_last("id"))


def texts_with_label(e: DataFrame, label: str = POSITIVE) -> DataFrame:
    """Original text of every row with the label, repeats kept."""
    return e.where(F.col("sentiment") == F.lit(label)).select("text")


def _unit_hash(*cols) -> F.Column:
    """A pseudo-random number in [0, 1) derived from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_texts(e: DataFrame, label: str = POSITIVE, n: int = SAMPLE_DRAWS,
                 seed: int = 0) -> DataFrame:
    """n independent uniform draws (with replacement) from the label's texts.

    Each draw takes the row with the smallest seeded hash of (draw, _id);
    ``e`` must carry the store id ``_id``.  All draws come from one
    aggregation pass with map-side partial aggregation.
    """
    pool = e.where(F.col("sentiment") == F.lit(label))
    picks = [F.min_by(F.col("text"), F.xxhash64(F.lit(seed), F.lit(d), F.col("_id"))).alias(f"d{d}")
             for d in range(1, n + 1)]
    agg = pool.agg(F.count(F.lit(1)).alias("_rows"), *picks)
    draws = F.explode(F.array(*[F.struct(F.lit(d).alias("draw"), F.col(f"d{d}").alias("text"))
                                for d in range(1, n + 1)]))
    return (agg.where(F.col("_rows") > 0).select(draws.alias("_d"))
            .select(F.col("_d.draw").cast("int").alias("draw"), F.col("_d.text").alias("text")))


def sample_stored_posts(e: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded, reproducible)."""
    return sampled(e, fraction, seed).select(*ENRICHED_COLUMNS)


def sampled(rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0) -> DataFrame:
    """Rows drawn by a seeded hash of their store id ``_id``, with all their columns."""
    return rows.where(_unit_hash(F.lit(seed), F.col("_id")) < F.lit(fraction))


def approx_daily_median_polarity(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return (with_month_day(e).groupBy("month_day", "sentiment")
            .agg(F.percentile_approx(_widened(), 0.5, accuracy).alias("median")))


def approx_polarity_deciles_by_label(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_label = e.groupBy("sentiment").agg(
        F.percentile_approx(_widened(), qs, accuracy).alias("_v"))
    return per_label.select("sentiment", F.posexplode("_v").alias("_i", "value")).select(
        "sentiment", ((F.col("_i") + 1) / 10.0).alias("q"), "value")


def approx_distinct_texts(e: DataFrame, rsd: float = 0.005) -> DataFrame:
    return e.groupBy("sentiment").agg(
        _rows(e).alias("rows"),
        F.approx_count_distinct("processed_text", rsd).alias("distinct_texts"))


def _parsed(e: DataFrame) -> DataFrame:
    return e.withColumn("_ts", parse_created_at(F.col("created_at")))


def creation_hour(created_at):
    """UTC hour of a wire-format creation time (null if unparseable)."""
    return F.date_trunc("hour", parse_created_at(created_at))


def creation_day(created_at):
    """UTC date of a wire-format creation time (null if unparseable)."""
    return F.to_date(parse_created_at(created_at))


def hourly_sentiment_volume(e: DataFrame) -> DataFrame:
    """Rows and mean score per (UTC hour of creation, label); null hour included."""
    hour = F.col("hour") if "hour" in e.columns else creation_hour(F.col("created_at"))
    return (e.groupBy(hour.alias("hour"), "sentiment")
            .agg(_rows(e).alias("n"), _mean(e).alias("mean_polarity")))


def _daily(e: DataFrame) -> DataFrame:
    """Per (UTC date, label): rows and score sum, rows with parseable times only."""
    day = F.col("day") if "day" in e.columns else creation_day(F.col("created_at"))
    return (e.withColumn("_day", day).where(F.col("_day").isNotNull())
            .groupBy(F.col("_day").alias("day"), "sentiment")
            .agg(_rows(e).alias("n"), F.sum(_widened() * _weight(e)).alias("s")))


def rolling_7day_polarity(e: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Count and mean score over each date and the days - 1 dates before it.

    Each day's totals are sent to the days it contributes to and summed
    there, which needs no global ordering (no single-partition window).
    """
    per_day = _daily(e).groupBy("day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    spread = per_day.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "day",
                            "n", "s").select(F.date_add("day", F.col("_k")).alias("day"), "n", "s")
    windows = spread.groupBy("day").agg(F.sum("n").alias("n_7d"), F.sum("s").alias("_s"))
    return (windows.join(per_day.select("day"), "day", "left_semi")
            .select("day", "n_7d", (F.col("_s") / F.col("n_7d")).alias("mean_7d")))


def day_over_day_share_change(e: DataFrame) -> DataFrame:
    """Each label's share of a date and its change from the previous calendar date.

    Each date's shares are sent to that date and to the next one and meet there, so
    the posts are labelled and counted once.
    """
    counts = [F.coalesce(F.sum(F.when(F.col("sentiment") == label, F.col("n"))), F.lit(0)) for label in LABELS]
    shares = _daily(e).groupBy("day").agg(F.array(*[n / F.sum("n") for n in counts]).alias("_shares"))
    none = F.lit(None).cast("array<double>")
    sent = shares.select(F.inline(F.array(
        F.struct("day", F.col("_shares").alias("_now"), none.alias("_before")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("_now"), F.col("_shares").alias("_before")))))
    met = sent.groupBy("day").agg(F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    rows = F.array(*[F.struct(F.lit(label).alias("sentiment"), F.get("_now", F.lit(i)).alias("share"),
                              (F.get("_now", F.lit(i)) - F.get("_before", F.lit(i))).alias("change"))
                     for i, label in enumerate(LABELS)])
    return met.where(F.col("_now").isNotNull()).select("day", F.inline(rows))


def most_extreme_posts_daily(e: DataFrame, k: int = EXTREME_POSTS_PER_DAY) -> DataFrame:
    """The k highest and k lowest scored posts of each date (ties: id, then text)."""
    rows = (_parsed(e).where(F.col("_ts").isNotNull() & F.col("id").isNotNull())
            .select(F.to_date("_ts").alias("day"), "id", "polarity", "text"))
    tie = [F.asc("id"), F.asc_nulls_last("text")]
    top = top_k_per_group(rows, ["day"], [F.desc("polarity")] + tie, k).withColumn("side", F.lit("top"))
    bottom = top_k_per_group(rows, ["day"], [F.asc("polarity")] + tie, k).withColumn(
        "side", F.lit("bottom"))
    cols = ["day", "side", "rank", "id", "polarity", "text"]
    return top.select(*cols).unionByName(bottom.select(*cols))

