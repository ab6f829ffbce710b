"""Phrase statistics against plain Python, and approximate reports against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postmood.functions.dates import month_day
from postmood.operators import feed_reports, reports, terms
from postmood.plans.inputs import stored_posts, stored_texts
from postmood.sources.tables import read_table
from tests import brute_force


@pytest.fixture(scope="module")
def e(spark, sf_medium):
    return stored_posts(spark, sf_medium)


def test_collocations_match_plain_python(spark, sf_medium):
    texts = stored_texts(spark, sf_medium)
    stop_df = read_table(spark, sf_medium, "stopwords")
    stop = {r.token.lower() for r in stop_df.collect()}
    expected = brute_force.collocations([r.processed_text for r in texts.collect()], stop)
    got = {r.term: (r.n, r.score) for r in terms.collocations(texts, stop_df).collect()}
    assert set(got) == set(expected)
    for term, (n, score) in got.items():
        assert n == expected[term][0]
        assert score == pytest.approx(expected[term][1], rel=1e-9)


def test_top_terms_weights(spark, sf_medium):
    top = terms.top_terms(stored_texts(spark, sf_medium), read_table(spark, sf_medium, "stopwords"))
    rows = top.collect()
    assert len(rows) == 200
    assert max(r.weight for r in rows) == 1.0
    ordered = sorted(rows, key=lambda r: (-r.n, r.term))
    assert all(r.weight == pytest.approx(r.n / ordered[0].n) for r in rows)


def _rank_ok(values, v, q, n):
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_median_and_deciles_within_rank_bounds(e):
    rows = e.select(month_day(F.col("created_at")).alias("md"), "sentiment",
                    F.col("polarity").cast("double").alias("p")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.md, r.sentiment), []).append(r.p)
    for r in reports.approx_daily_median_polarity(e).collect():
        values = groups[(r.month_day, r.sentiment)]
        assert r.median in values and _rank_ok(values, r.median, 0.5, len(values))
    per_label = {}
    for r in rows:
        per_label.setdefault(r.sentiment, []).append(r.p)
    deciles = {}
    for r in reports.approx_polarity_deciles_by_label(e).collect():
        values = per_label[r.sentiment]
        assert r.value in values and _rank_ok(values, r.value, r.q, len(values))
        deciles.setdefault(r.sentiment, []).append((r.q, r.value))
    for points in deciles.values():
        vals = [v for _, v in sorted(points)]
        assert vals == sorted(vals) and len(vals) == 9


def test_approx_distinct_counts_within_bounds(spark, sf_medium, e):
    exact = Counter()
    seen = set()
    for r in e.select("sentiment", "processed_text").collect():
        if (r.sentiment, r.processed_text) not in seen:
            seen.add((r.sentiment, r.processed_text))
            exact[r.sentiment] += 1
    for r in reports.approx_distinct_texts(e).collect():
        assert abs(r.distinct_texts - exact[r.sentiment]) <= 0.05 * exact[r.sentiment]
    feed = read_table(spark, sf_medium, "feed_posts")
    truth = {(r.day, r.n) for r in feed.where("created_at is not null and author_id is not null")
             .groupBy(F.to_date("created_at").alias("day"))
             .agg(F.countDistinct("author_id").alias("n")).collect()}
    truth = dict(truth)
    for r in feed_reports.approx_distinct_authors_daily(feed).collect():
        n = truth[r.day]
        assert abs(r.authors - n) <= (1 if n < 100 else math.ceil(0.05 * n))


def test_approx_top_terms_within_bounds(spark, sf_medium):
    texts = stored_texts(spark, sf_medium)
    stop = read_table(spark, sf_medium, "stopwords")
    exact = {r.term: r.n for r in terms.word_counts(texts, stop).collect()}
    w = sum(exact.values())
    got = {r.term: r.n for r in terms.approx_top_terms(texts, stop).collect()}
    kth = sorted(exact.values(), reverse=True)[199]
    for term, n in got.items():
        assert abs(n - exact[term]) <= 0.001 * w
    for term, n in exact.items():
        if n > kth + 0.002 * w:
            assert term in got


def test_hashtag_sentiment_matches_plain_python(e):
    import re
    from postmood.operators.lexicon_reports import hashtag_sentiment
    per_tag = {}
    for r in e.select("text", "polarity", "sentiment").collect():
        if r.text is None:
            continue
        tags = {m.lower() for m in re.findall(r"(?<![^\W])#(\w+)", r.text)}
        for tag in tags:
            per_tag.setdefault(tag, []).append((r.polarity, r.sentiment))
    got = {r.tag: r for r in hashtag_sentiment(e).collect()}
    assert set(got) == set(per_tag)
    for tag, uses in per_tag.items():
        row = got[tag]
        assert row.posts == len(uses)
        assert row.mean_polarity == pytest.approx(sum(p for p, _ in uses) / len(uses))
        assert row.positive_share == pytest.approx(
            sum(1 for _, s in uses if s == "Positive") / len(uses))
