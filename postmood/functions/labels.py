"""Sentiment labels and percentage formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)
# Inclusive bounds of the compound score for the Positive and Negative labels.
DEFAULT_THRESHOLD = 0.05


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_sentiment(polarity: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """'Positive' at or above the threshold, 'Negative' at or below its negative.

    Null and NaN scores are 'Neutral'.  A 32-bit score is widened before the
    comparison, so both bounds stay inclusive after narrowing.
    """
    p = _col(polarity)
    bad = p.isNull() | F.isnan(p)
    return (F.when(bad, F.lit(NEUTRAL))
            .when(p >= F.lit(threshold), F.lit(POSITIVE))
            .when(p <= F.lit(-threshold), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def format_percent(share: Column | str) -> Column:
    """Whole percent with halves to the even neighbour: 1/8 gives '12%'."""
    s = _col(share)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.bround(s * 100, 0).cast("long").cast("string"), F.lit("%")))
