"""Whole jobs: the ingest-enrich chain, the backfill, hourly windows and the classifier."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postmood.operators import ratings as R
from postmood.operators import reports
from postmood.operators.enrich import enriched_counts
from postmood.plans import jobs, ratings, streams
from postmood.plans.inputs import feed, lists, stored_posts
from postmood.schemas import ENRICHED_COLUMNS
from postmood.sources.tables import WordLists


def _sorted(df):
    return sorted(df.select(*ENRICHED_COLUMNS).collect(), key=repr)


def test_chain_equals_backfill_and_backfill_rerun_is_stable(spark, sf_small):
    chain = _sorted(streams.ingest_and_enrich_chain(spark, sf_small))
    backfill = _sorted(jobs.backfill_feed_to_store(spark, sf_small))
    assert chain == backfill
    assert _sorted(jobs.backfill_feed_to_store(spark, sf_small)) == backfill


def test_hourly_window_stream_equals_batch(spark, sf_small):
    got = {(r.window_start, r.sentiment): r.n
           for r in streams.stream_hourly_window_counts(spark, sf_small).collect()}
    batch = reports.hourly_sentiment_volume(stored_posts(spark, sf_small))
    expected = {(r.hour, r.sentiment): r.n for r in batch.where(F.col("hour").isNotNull()).collect()}
    assert got == expected


def test_live_summary_job_equals_batch_summary(spark, sf_small):
    got = sorted(streams.live_summary_stream(spark, sf_small).collect(), key=repr)
    expected = sorted(reports.daily_sentiment_summary(stored_posts(spark, sf_small)).collect(),
                      key=repr)
    assert [(r.month_day, r.sentiment, r.n) for r in got] == [
        (r.month_day, r.sentiment, r.n) for r in expected]


def test_classifier_beats_bar_on_held_out_posts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(data_dir):
        pytest.skip("needs the sf0.1 folder")
    predicted = ratings.train_sentiment_classifier(spark, data_dir).withColumnRenamed(
        "predicted", "model")
    posts = R.scored_labelled_posts(ratings.ratings(spark, data_dir), feed(spark, data_dir),
                                    lists(spark, data_dir))
    joined = predicted.join(posts, "post_id")
    row = joined.agg(F.avg((F.col("model") == F.col("label")).cast("double")).alias("model"),
                     F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("lexicon"),
                     F.count(F.lit(1)).alias("n")).first()
    assert row.n == posts.where(F.pmod("post_id", F.lit(5)) == 0).count()
    assert row.model >= 0.6
    assert row.model >= row.lexicon - 0.05


@pytest.mark.parametrize("name", ["label_counts_wide", "label_shares", "label_histogram",
                                  "daily_counts", "daily_mean_polarity", "daily_median_polarity",
                                  "daily_shares", "hourly_sentiment_volume",
                                  "rolling_7day_polarity", "day_over_day_share_change"])
def test_counted_reports_equal_row_reports(spark, sf_medium, name):
    from postmood.plans import store
    got = getattr(store, name)(spark, sf_medium).collect()
    expected = getattr(reports, name)(stored_posts(spark, sf_medium)).collect()

    def norm(rows):
        return sorted((tuple(round(v, 12) if isinstance(v, float) else v for v in r)
                       for r in rows), key=repr)
    assert norm(got) == norm(expected)


def test_dashboard_refresh_builds_every_panel(spark, sf_small):
    import json
    panels = {r.panel: json.loads(r.rows) for r in streams.refresh_dashboard(spark, sf_small).collect()}
    assert set(panels) == {"preview", "examples", "label_counts", "label_shares", "histogram",
                           "daily", "word_cloud"}
    assert len(panels["preview"]) == 50 and len(panels["examples"]) == 5
    assert len(panels["label_shares"]) == 3 and 0 < len(panels["word_cloud"]) <= 200


def test_counted_feed_profiles_equal_row_based(spark, sf_medium):
    from postmood.operators.feed_reports import label_rows, select_posts
    from postmood.plans import feed as feed_jobs
    f, words = feed(spark, sf_medium), lists(spark, sf_medium)
    labelled = label_rows(f.where("text is not null").select("lang", "text"), words)
    expected = {r.lang: (r.n, r.p, round(r.m, 12)) for r in labelled.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == "Positive").alias("p"),
        F.avg(F.col("polarity").cast("double")).alias("m")).collect()}
    got = {r.lang: (r.n, r.positive, round(r.mean_polarity, 12))
           for r in feed_jobs.sentiment_by_language(spark, sf_medium).collect()}
    assert got == expected
    rows = label_rows(select_posts(f).select("author_id", "id", "text"), words)
    expected = {r.author_id: (r.rows, round(r.m, 12)) for r in rows.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("polarity").cast("double")).alias("m"))
        .collect()}
    got = {r.author_id: (r.rows, round(r.mean_polarity, 12))
           for r in feed_jobs.author_sentiment_profile(spark, sf_medium).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["approx_distinct_texts", "term_counts_by_label",
                                  "lexicon_hits_by_label", "emoji_sentiment_usage"])
def test_counted_text_reports_equal_row_reports(spark, sf_medium, name):
    from postmood.operators import lexicon_reports, terms
    from postmood.plans import store
    from postmood.sources.tables import read_table
    e = stored_posts(spark, sf_medium)
    extra = {"term_counts_by_label": (terms.term_counts_by_label, "stopwords"),
             "lexicon_hits_by_label": (lexicon_reports.lexicon_hits_by_label, "lexicon"),
             "emoji_sentiment_usage": (lexicon_reports.emoji_sentiment_usage, "emoji_names")}
    if name in extra:
        fn, table = extra[name]
        expected = fn(e, read_table(spark, sf_medium, table)).collect()
    else:
        expected = reports.approx_distinct_texts(e).collect()
    got = getattr(store, name)(spark, sf_medium).collect()

    def norm(rows):
        return sorted((tuple(round(v, 12) if isinstance(v, float) else v for v in r)
                       for r in rows), key=repr)
    if name == "approx_distinct_texts":
        assert {r.sentiment: r.rows for r in got} == {r.sentiment: r.rows for r in expected}
    else:
        assert norm(got) == norm(expected)


def test_explained_contributions_add_up_to_scores(spark, sf_small):
    import math
    from postmood.operators.lexicon_reports import explain_post_score
    e = stored_posts(spark, sf_small)
    parts = explain_post_score(e, lists(spark, sf_small))
    sums = {r._id: r.s for r in parts.groupBy("_id").agg(F.sum("contribution").alias("s")).collect()}
    for r in e.select("_id", "processed_text", "polarity").collect():
        s = sums.get(r._id, 0.0)
        if s == 0:
            assert r.polarity == 0.0
            continue
        bangs = min(r.processed_text.count("!"), 4) * 0.292
        s = s + bangs if s > 0 else s - bangs
        assert r.polarity == pytest.approx(round(s / math.sqrt(s * s + 15), 4), abs=1e-4)


def test_counts_by_text_alone_are_scored_without_a_join(spark):
    """Texts and word lists are made up for the test."""
    rows = spark.createDataFrame([("good day",), ("good day",), ("None",), (None,), ("",)], "text string")
    words = WordLists(lexicon=spark.createDataFrame([("good", 2.0)], "token string, valence double"),
                      word_roles=spark.createDataFrame([], "token string, role string, weight double"),
                      emoji_names=spark.createDataFrame([], "symbol string, description string"))
    counts = enriched_counts(rows, words, {})
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_key") == 1 and "SortMergeJoin" not in plan
    assert counts.columns == ["n", "processed_text", "polarity", "sentiment"]
    assert {(r.n, r.processed_text, r.sentiment) for r in counts.collect()} == {
        (2, "good day", "Positive"), (2, "None", "Neutral"), (1, "", "Neutral")}
