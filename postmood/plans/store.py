"""Dashboard reports over the enriched rows of the post topic (the store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators import lexicon_reports as L
from postmood.operators import reports as R
from postmood.operators import terms as T
from postmood.operators.enrich import enrich
from postmood.operators.trends import trending_terms as rising_terms
from postmood.functions.dates import month_day
from postmood.plans.inputs import lists, stored_counts, stored_messages, stored_posts, stored_texts
from postmood.schemas import ENRICHED_COLUMNS
from postmood.sources.tables import read_table


def _by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_counts(spark, data_dir, {})


def _by_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_counts(spark, data_dir, {"month_day": month_day(F.col("created_at"))})


def _by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_counts(spark, data_dir, {"hour": R.creation_hour(F.col("created_at"))})


def _by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_counts(spark, data_dir, {"day": R.creation_day(F.col("created_at"))})


def total_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_posts(stored_texts(spark, data_dir))


def label_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_counts_wide(_by_label(spark, data_dir))


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_shares(_by_label(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_histogram(_by_label(spark, data_dir))


def month_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_day_buckets(stored_texts(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_counts(_by_month_day(spark, data_dir))


def daily_mean_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_mean_polarity(_by_month_day(spark, data_dir))


def daily_median_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_median_polarity(_by_month_day(spark, data_dir))


def daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_shares(_by_month_day(spark, data_dir))


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chooses the rows by time and id first, then scores only those."""
    chosen = R.preview_order(stored_messages(spark, data_dir)).limit(R.PREVIEW_ROWS)
    return R.preview_posts(enrich(chosen, lists(spark, data_dir)))


def texts_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.texts_with_label(stored_posts(spark, data_dir))


def sample_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sample_texts(stored_posts(spark, data_dir))


def sample_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws the rows first, then scores only those."""
    drawn = R.sampled(stored_messages(spark, data_dir))
    return enrich(drawn, lists(spark, data_dir)).select(*ENRICHED_COLUMNS)


def approx_daily_median_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_median_polarity(stored_posts(spark, data_dir))


def approx_polarity_deciles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_polarity_deciles_by_label(stored_posts(spark, data_dir))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_texts(_by_label(spark, data_dir))


def hourly_sentiment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_sentiment_volume(_by_hour(spark, data_dir))


def rolling_7day_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_7day_polarity(_by_day(spark, data_dir))


def day_over_day_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.day_over_day_share_change(_by_day(spark, data_dir))


def most_extreme_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_extreme_posts_daily(stored_posts(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_counts(stored_texts(spark, data_dir), read_table(spark, data_dir, "stopwords"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.collocations(stored_texts(spark, data_dir),
                          read_table(spark, data_dir, "stopwords")).select("term", "n", "score")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_terms(stored_texts(spark, data_dir), read_table(spark, data_dir, "stopwords"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_top_terms(stored_texts(spark, data_dir), read_table(spark, data_dir, "stopwords"))


def term_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_counts_by_label(_by_label(spark, data_dir),
                                  read_table(spark, data_dir, "stopwords"))


def lexicon_hits_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lexicon_hits_by_label(_by_label(spark, data_dir),
                                   read_table(spark, data_dir, "lexicon"))


def emoji_sentiment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.emoji_sentiment_usage(_by_label(spark, data_dir),
                                   read_table(spark, data_dir, "emoji_names"))


def explain_post_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.explain_post_score(stored_posts(spark, data_dir), lists(spark, data_dir))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hashtags carry which mood: posts, mean score and label shares per tag."""
    return L.hashtag_sentiment(stored_posts(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of each day that rose most against the week before."""
    return rising_terms(stored_texts(spark, data_dir), read_table(spark, data_dir, "stopwords"))
