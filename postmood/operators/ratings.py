"""Human ratings: agreed labels, rater agreement and the scorer's accuracy.

Each rater's latest valid rating of a post is kept; the majority of those is
the post's agreed label (none on a tie).  The lexicon scorer is then
measured against the agreed labels.  Threshold tuning first collapses posts
to counts per (label, score): scores have four decimals, so that table has
at most about 60,000 rows however many posts were rated, and the grid of
thresholds is evaluated on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from postmood.operators.enrich import text_enrichment, text_key
from postmood.operators.feed_reports import earliest_texts
from postmood.sources.tables import WordLists

# Accepted spellings after trimming and lower-casing, and the label each maps to.
LABEL_SPELLINGS = {
    "positive": POSITIVE, "pos": POSITIVE,
    "negative": NEGATIVE, "neg": NEGATIVE,
    "neutral": NEUTRAL, "neu": NEUTRAL,
}
THRESHOLD_STEPS = 50
THRESHOLD_STEP = 0.01
HOLDOUT_MODULUS = 5


def normalise_label(label: Column) -> Column:
    """Map a raw rating label to 'Positive', 'Negative' or 'Neutral' (null if invalid)."""
    key = F.lower(F.btrim(label, F.lit(" \t\n\r\f\v\u00a0")))
    out = F.lit(None).cast("string")
    for spelling, mapped in LABEL_SPELLINGS.items():
        out = F.when(key == F.lit(spelling), F.lit(mapped)).otherwise(out)
    return out


# Labels in code-point order, so a label's index orders like the label itself.
ORDERED_LABELS = sorted(set(LABEL_SPELLINGS.values()))


def kept_ratings(ratings: DataFrame) -> DataFrame:
    """Each rater's latest valid label per post (ties at that time: smallest label).

    The choice is packed into one long, -time * 4 + label index, so the
    minimum per (post, rater) is a fixed-width hash aggregation.
    """
    label = normalise_label(F.col("label"))
    code = F.array_position(F.array(*[F.lit(x) for x in ORDERED_LABELS]), label) - 1
    packed = -F.unix_micros("rated_at") * 4 + code
    valid = ratings.where(label.isNotNull()).select("post_id", "annotator_id",
                                                    packed.alias("_packed"))
    best = valid.groupBy("post_id", "annotator_id").agg(F.min("_packed").alias("_packed"))
    names = F.array(*[F.lit(x) for x in ORDERED_LABELS])
    return best.select("post_id", "annotator_id",
                       F.get(names, F.pmod(F.col("_packed"), F.lit(4)).cast("int")).alias("label"),
                       F.timestamp_micros(-F.shiftright("_packed", 2)).alias("rated_at"))


def majority_labels(kept: DataFrame) -> DataFrame:
    """Per post: raters, the label most raters hold (null on a tie) and agreement."""
    counts = kept.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    # At most three labels per post, so the per-post array is bounded.
    ranked = counts.groupBy("post_id").agg(
        F.sum("c").alias("raters"),
        F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("neg"), "label"))).alias("_r"))
    top, second = F.get(F.col("_r"), 0), F.get(F.col("_r"), 1)
    unique_top = second.isNull() | (second["neg"] != top["neg"])
    return ranked.select(
        "post_id", F.when(unique_top, top["label"]).alias("label"), "raters",
        ((-top["neg"]) / F.col("raters")).alias("agreement"))


def rating_majority_labels(ratings: DataFrame) -> DataFrame:
    return majority_labels(kept_ratings(ratings))


def annotator_agreement(ratings: DataFrame) -> DataFrame:
    """Per rater: posts rated, posts with an agreed label, share agreeing with it."""
    kept = kept_ratings(ratings)
    majority = majority_labels(kept).select("post_id", F.col("label").alias("_majority"))
    joined = kept.join(majority, "post_id", "left")
    scored = F.col("_majority").isNotNull()
    stats = joined.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("rated"), F.count_if(scored).alias("scored"),
        F.count_if(scored & (F.col("label") == F.col("_majority"))).alias("_agree"))
    return stats.select("annotator_id", "rated", "scored",
                        F.when(F.col("scored") > 0, F.col("_agree") / F.col("scored"))
                        .alias("agree_share"))


def rater_drift(ratings: DataFrame) -> DataFrame:
    """Per rater and week (its Monday): agreement with the agreed labels, and its change.

    The change is against the rater's latest earlier week with any agreement to
    measure; agreed labels are formed over all weeks.
    """
    kept = kept_ratings(ratings)
    majority = majority_labels(kept).select("post_id", F.col("label").alias("_majority"))
    weeks = kept.join(majority, "post_id").groupBy(
        "annotator_id", F.date_trunc("week", "rated_at").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("rated"), F.count("_majority").alias("scored"),
        (F.count_if(F.col("label") == F.col("_majority")) / F.nullif(F.count("_majority"), F.lit(0))).alias("agree_share"))
    earlier = Window.partitionBy("annotator_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return weeks.withColumn("change", F.col("agree_share") - F.last("agree_share", ignorenulls=True).over(earlier))


def labelled_posts(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Posts with an agreed label that occur in the feed, with their earliest text."""
    agreed = rating_majority_labels(ratings).where(F.col("label").isNotNull()).select(
        "post_id", "label")
    texts = earliest_texts(feed, agreed.select(F.col("post_id").alias("id")))
    return agreed.join(texts.withColumnRenamed("id", "post_id"), "post_id", "inner")


def scored_labelled_posts(ratings: DataFrame, feed: DataFrame, lists: WordLists) -> DataFrame:
    """Agreed-label posts with the scorer's 32-bit score and label for their text."""
    posts = labelled_posts(ratings, feed).withColumn("_key", text_key(F.col("text")))
    labels = text_enrichment(posts, lists).select(
        "_key", "polarity", F.col("sentiment").alias("predicted"))
    return posts.join(labels, "_key", "left").drop("_key")


def lexicon_vs_ratings_confusion(ratings: DataFrame, feed: DataFrame, lists: WordLists) -> DataFrame:
    scored = scored_labelled_posts(ratings, feed, lists)
    return scored.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def tune_label_threshold(ratings: DataFrame, feed: DataFrame, lists: WordLists,
                         steps: int = THRESHOLD_STEPS, step: float = THRESHOLD_STEP) -> DataFrame:
    """Accuracy of symmetric thresholds 0, step, ..., steps * step against agreed labels."""
    scored = scored_labelled_posts(ratings, feed, lists)
    compact = scored.groupBy("label", F.col("polarity").cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = compact.select("label", "p", "n", F.explode(F.sequence(F.lit(0), F.lit(steps)))
                          .alias("_k"))
    t = F.round(F.col("_k") * F.lit(step), 2)
    predicted = (F.when(F.col("p") >= t, F.lit(POSITIVE))
                 .when(F.col("p") <= -t, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL)))
    graded = grid.select(t.alias("threshold"), "n",
                         F.when(predicted == F.col("label"), F.col("n")).otherwise(0).alias("_hit"))
    return (graded.groupBy("threshold")
            .agg(F.sum("n").alias("posts"), (F.sum("_hit") / F.sum("n")).alias("accuracy"))
            .select("threshold", F.col("posts").cast("long").alias("posts"), "accuracy"))
