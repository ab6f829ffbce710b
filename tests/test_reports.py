"""Dashboard reports on hand-made enriched rows, empty input and missing labels."""

from __future__ import annotations

import pytest

from postmood.operators import reports as R
from postmood.schemas import STORED

# Eight enriched rows with hand-computed expectations.
ROWS = [
    ("1", "2022-09-14 00:00:00+00:00", 0.25, "Positive"),
    ("2", "2022-09-14 12:00:00+00:00", 0.25, "Positive"),
    ("2", "2022-09-14 23:59:59+00:00", 0.5, "Positive"),
    ("4", "2023-09-14 08:00:00+00:00", 1.0, "Positive"),
    ("5", "2022-09-14 09:00:00+00:00", -0.5, "Negative"),
    ("6", "2022-09-15 00:00:00+00:00", -0.25, "Negative"),
    ("7", "2022-09-15 10:00:00+00:00", -0.75, "Negative"),
    (None, "None", 0.0, "Neutral"),
]


def _stored(spark, rows):
    data = [(i, c, f"t{n}", f"p{n}", p, s, f"m/0/{n}") for n, (i, c, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, STORED)


@pytest.fixture()
def e(spark):
    return _stored(spark, ROWS)


def test_daily_summary(e):
    got = {(r.month_day, r.sentiment): (r.n, r.share, r.mean, r.median)
           for r in R.daily_sentiment_summary(e).collect()}
    assert got == {
        ("09-14", "Positive"): (4, 0.8, 0.5, 0.375),
        ("09-14", "Negative"): (1, 0.2, -0.5, -0.5),
        ("09-15", "Negative"): (2, 1.0, -0.5, -0.5),
        (None, "Neutral"): (1, 1.0, 0.0, 0.0),
    }


def test_label_shares_and_counts(e):
    shares = {r.sentiment: (r.n, r.percent) for r in R.label_shares(e).collect()}
    assert shares == {"Positive": (4, "50%"), "Negative": (3, "38%"), "Neutral": (1, "12%")}
    wide = R.label_counts_wide(e).first()
    assert (wide.Negative, wide.Neutral, wide.Positive) == (3, 1, 4)
    assert R.total_posts(e).first().total == 8
    assert [(r.Sentiment, r.Tweets) for r in R.label_histogram(e).collect()] == [
        ("Positive", 4), ("Negative", 3), ("Neutral", 1)]


def test_merged_partials_equal_direct_summary(e):
    direct = sorted(R.daily_sentiment_summary(e).collect(), key=repr)
    halves = R.daily_partials(e.limit(3)).unionByName(R.daily_partials(e.subtract(e.limit(3))))
    assert sorted(R.merge_daily_partials(halves).collect(), key=repr) == direct


def test_reports_on_no_rows(spark):
    empty = _stored(spark, [])
    assert R.total_posts(empty).first().total == 0
    assert {r.sentiment: (r.n, r.share, r.percent) for r in R.label_shares(empty).collect()} == {
        "Negative": (0, None, None), "Neutral": (0, None, None), "Positive": (0, None, None)}
    assert R.daily_sentiment_summary(empty).count() == 0
    assert R.sample_texts(empty).count() == 0
    assert R.preview_posts(empty).count() == 0


def test_missing_label(spark):
    e = _stored(spark, ROWS[:-1])
    shares = {r.sentiment: (r.n, r.percent) for r in R.label_shares(e).collect()}
    assert shares["Neutral"] == (0, "0%")
    assert R.sample_texts(e, "Neutral").count() == 0
    assert "Neutral" not in {r.Sentiment for r in R.label_histogram(e).collect()}


def test_sample_texts_reproducible_with_replacement(e):
    first = R.sample_texts(e, "Positive", n=5, seed=7).collect()
    again = R.sample_texts(e, "Positive", n=5, seed=7).collect()
    assert first == again and [r.draw for r in first] == [1, 2, 3, 4, 5]
    assert {r.text for r in first} <= {"t0", "t1", "t2", "t3"}


def test_sample_stored_posts_fraction(spark):
    rows = [(str(i), "2022-09-14 00:00:00+00:00", 0.1, "Positive") for i in range(20000)]
    e = _stored(spark, rows)
    n = R.sample_stored_posts(e, 0.01, seed=0).count()
    assert abs(n - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5 + 1
    assert n == R.sample_stored_posts(e, 0.01, seed=0).count()


def test_preview_orders_by_time_then_id(e):
    got = [(r.created_at, r.id) for r in R.preview_posts(e, 3).collect()]
    assert got == [("2022-09-14 00:00:00+00:00", "1"), ("2022-09-14 09:00:00+00:00", "5"),
                   ("2022-09-14 12:00:00+00:00", "2")]


def test_rolling_and_day_over_day(e):
    rolling = {str(r.day): (r.n_7d, r.mean_7d) for r in R.rolling_7day_polarity(e).collect()}
    assert rolling["2022-09-14"] == (4, 0.125)
    assert rolling["2022-09-15"] == (6, (0.25 + 0.25 + 0.5 - 0.5 - 0.25 - 0.75) / 6)
    assert rolling["2023-09-14"] == (1, 1.0)
    change = {(str(r.day), r.sentiment): (r.share, r.change)
              for r in R.day_over_day_share_change(e).collect()}
    assert change[("2022-09-15", "Negative")] == (1.0, 1.0 - 0.25)
    assert change[("2022-09-14", "Positive")] == (0.75, None)


def test_most_extreme_posts(e):
    got = {(str(r.day), r.side, r.rank): r.id for r in R.most_extreme_posts_daily(e).collect()}
    assert got[("2022-09-14", "top", 1)] == "2"
    assert got[("2022-09-14", "bottom", 1)] == "5"
    assert got[("2022-09-14", "top", 2)] == "1"


def test_day_over_day_reads_the_posts_once(e):
    assert R.day_over_day_share_change(e)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
