"""Jobs over human ratings, and the learned classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators import classifier as C
from postmood.operators import ratings as R
from postmood.operators.feed_reports import earliest_texts
from postmood.operators.rater_trust import reliability_weighted_labels as weighted_labels
from postmood.plans.inputs import feed, lists, ratings
from postmood.session import new_run_dir
from postmood.sources.store import write_batch


def rating_majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_majority_labels(ratings(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.annotator_agreement(ratings(spark, data_dir))


def rater_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's agreement with the majority by week, to catch raters whose care changes."""
    return R.rater_drift(ratings(spark, data_dir))


def reliability_weighted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreed labels that trust careful raters more; each rater's chances go to a table of their own."""
    labels, chances = weighted_labels(ratings(spark, data_dir))
    write_batch(chances, new_run_dir(spark, "rater-chances"), 0)
    return labels


def lexicon_vs_ratings_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lexicon_vs_ratings_confusion(ratings(spark, data_dir), feed(spark, data_dir),
                                          lists(spark, data_dir))


def tune_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tune_label_threshold(ratings(spark, data_dir), feed(spark, data_dir),
                                  lists(spark, data_dir))


def _is_held_out(post_id: str = "post_id"):
    return F.pmod(F.col(post_id), F.lit(R.HOLDOUT_MODULUS)) == 0


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on posts with post_id % 5 != 0, save the model, predict the held-out posts."""
    posts = R.labelled_posts(ratings(spark, data_dir), feed(spark, data_dir))
    path = C.save(C.train(posts.where(~_is_held_out())), new_run_dir(spark, "sentiment-model"))
    return C.predict(C.load(path), posts.where(_is_held_out())).select("post_id", "predicted")


def classify_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every agreed-label post, save the model and label each feed post."""
    posts = R.labelled_posts(ratings(spark, data_dir), feed(spark, data_dir))
    path = C.save(C.train(posts), new_run_dir(spark, "sentiment-model"))
    texts = earliest_texts(feed(spark, data_dir), non_null_text=True)
    return C.predict(C.load(path), texts).select("id", "predicted")


# Reference SQL (DuckDB dialect) for the rating jobs; the tests compare against it.
_KEPT = """
WITH v AS (
  SELECT post_id, annotator_id, rated_at,
         CASE lower(trim(label))
           WHEN 'positive' THEN 'Positive' WHEN 'pos' THEN 'Positive'
           WHEN 'negative' THEN 'Negative' WHEN 'neg' THEN 'Negative'
           WHEN 'neutral' THEN 'Neutral' WHEN 'neu' THEN 'Neutral' END AS label
  FROM rated_posts),
k AS (
  SELECT post_id, annotator_id, arg_min(label, (-epoch_us(rated_at), label)) AS label
  FROM v WHERE label IS NOT NULL GROUP BY post_id, annotator_id),
c AS (SELECT post_id, label, count(*) AS n FROM k GROUP BY post_id, label),
t AS (
  SELECT post_id, sum(n) AS raters, max(n) AS top,
         count(*) FILTER (WHERE n = (SELECT max(n) FROM c c2 WHERE c2.post_id = c.post_id)) AS ties,
         arg_max(label, n) AS best
  FROM c GROUP BY post_id),
maj AS (
  SELECT post_id, CASE WHEN ties = 1 THEN best END AS label, raters, top / raters AS agreement
  FROM t)
"""

RATING_MAJORITY_LABELS_SQL = _KEPT + """
SELECT post_id, label, CAST(raters AS BIGINT) AS raters, agreement FROM maj
"""

ANNOTATOR_AGREEMENT_SQL = _KEPT + """
SELECT k.annotator_id, count(*) AS rated, count(maj.label) AS scored,
       CASE WHEN count(maj.label) > 0
            THEN count(*) FILTER (WHERE k.label = maj.label) / count(maj.label) END AS agree_share
FROM k JOIN maj USING (post_id) GROUP BY k.annotator_id
"""

RATER_DRIFT_SQL = _KEPT + """,
w AS (
  SELECT post_id, annotator_id, CAST(date_trunc('week', timezone('UTC', max(rated_at))) AS DATE) AS week
  FROM v WHERE label IS NOT NULL GROUP BY post_id, annotator_id),
a AS (
  SELECT k.annotator_id, w.week, count(*) AS rated, count(maj.label) AS scored,
         CASE WHEN count(maj.label) > 0
              THEN count(*) FILTER (WHERE k.label = maj.label) / count(maj.label) END AS agree_share
  FROM k JOIN w USING (post_id, annotator_id) JOIN maj USING (post_id) GROUP BY k.annotator_id, w.week)
SELECT *, agree_share - last_value(agree_share IGNORE NULLS) OVER (
  PARTITION BY annotator_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM a
"""
