"""Trusted labels, rising terms and live accuracy against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from math import prod

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postmood.operators import rater_trust, trends
from postmood.operators.rater_trust import reliability_weighted_labels
from postmood.operators.ratings import kept_ratings, normalise_label
from postmood.plans.feed import label_sentiment
from postmood.plans.inputs import feed, ratings, stored_texts
from postmood.schemas import RATING
from postmood.sources.tables import read_table
from tests.brute_force import WORD

LABELS = ["Negative", "Neutral", "Positive"]


def trusted(kept: list, rounds: int) -> tuple[dict, dict]:
    """Probabilities per post and chances per (rater, true, given), one rating at a time."""
    by_post, by_rater = defaultdict(list), defaultdict(list)
    for row in kept:
        by_post[row.post_id].append((row.annotator_id, row.label))
        by_rater[row.annotator_id].append((row.post_id, row.label))
    p = {post: [sum(given == a for _, given in rated) / len(rated) for a in LABELS] for post, rated in by_post.items()}
    for _ in range(rounds):
        share = [sum(q[a] for q in p.values()) / len(p) for a in range(3)]
        chance = {(rater, a, b): (sum(p[post][i] for post, given in rated if given == b) + 1)
                  / (sum(p[post][i] for post, _ in rated) + 3)
                  for rater, rated in by_rater.items() for i, a in enumerate(LABELS) for b in LABELS}
        for post, rated in by_post.items():
            weight = [share[i] * prod(chance[rater, a, given] for rater, given in rated) for i, a in enumerate(LABELS)]
            p[post] = [w / sum(weight) for w in weight]
    return p, chance


def check_trusted(table, rounds: int) -> None:
    p, chance = trusted(kept_ratings(table).collect(), rounds)
    labels, chances = reliability_weighted_labels(table, rounds)
    got = labels.collect()
    assert len(got) == len(p)
    for row in got:
        best = min(range(3), key=lambda i: (-round(p[row.post_id][i], 6), i))
        assert row.label == LABELS[best] and row.probability == pytest.approx(p[row.post_id][best])
    assert {(r.annotator_id, r.true_label, r.given_label): pytest.approx(r.chance) for r in chances.collect()} == chance


def test_trusted_labels_match_plain_python(spark, odd_dir):
    check_trusted(ratings(spark, odd_dir), 20)


def test_trusted_labels_of_few_ratings(spark):
    # Made-up ratings: one post is tied, nobody says 'Neutral', and one rating is not valid.
    day = dt.datetime(2026, 1, 1)
    rows = [(1, "a", "Positive"), (1, "b", "neg"), (2, "a", "pos"), (2, "b", " POSITIVE "), (3, "b", "neg"), (4, "c", "?")]
    table = spark.createDataFrame([(post, rater, label, 3, day) for post, rater, label in rows], RATING)
    check_trusted(table, 3)
    assert reliability_weighted_labels(table.where("annotator_id = 'c'"))[0].count() == 0


def test_rising_terms_match_plain_python(spark, odd_dir):
    stopwords = read_table(spark, odd_dir, "stopwords")
    posts = stored_texts(spark, odd_dir)
    stop = {row.token.lower() for row in stopwords.collect() if row.token}
    rows, holding = Counter(), defaultdict(Counter)
    for row in posts.collect():
        try:
            day = dt.datetime.strptime(row.created_at or "", "%Y-%m-%d %H:%M:%S+00:00").date()
        except ValueError:
            continue
        found = {re.sub("'[sS]$", "", word).lower() for word in WORD.findall(row.processed_text)}
        rows[day] += 1
        holding[day].update(word for word in found if word and not word.isdigit() and word not in stop)
    expected = set()
    for day in rows:
        before = [day - dt.timedelta(days=i) for i in range(1, 8)]
        total = sum(rows[d] for d in before)
        if total:
            rise = {word: round(n / rows[day] - sum(holding[d][word] for d in before if d in holding) / total, 6)
                    for word, n in holding[day].items()}
            expected |= {(day, word, holding[day][word], rise[word]) for word in sorted(rise, key=lambda w: (-rise[w], w))[:10]}
    got = trends.trending_terms(posts, stopwords).collect()
    assert len(got) == len(expected) > 100 and {tuple(row) for row in got} == expected


def land(df, folder: str, part: int, order: str) -> None:
    """Add one half of a table, in the given order, to a landing folder."""
    half = df.withColumn("_half", F.ntile(2).over(Window.orderBy(order))).where(F.col("_half") == part)
    half.drop("_half").coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))


def expected_accuracy(spark, data_dir) -> dict:
    """Per date: ratings, matched and agreeing ones, from whole tables."""
    earliest: dict = {}
    for row in feed(spark, data_dir).select("id", "received_at", "text").collect():
        key = (row.received_at, row.text is not None, row.text or "")
        earliest[row.id] = min(key, earliest.get(row.id, key))
    judged = {row.text: row.sentiment for row in label_sentiment(spark, data_dir).collect()}
    out = defaultdict(lambda: [0, 0, 0])
    for row in ratings(spark, data_dir).withColumn("mapped", normalise_label(F.col("label"))).distinct().collect():
        if row.mapped is not None:
            counts = out[row.rated_at.date()]
            counts[0] += 1
            if row.post_id in earliest:
                _, known, text = earliest[row.post_id]
                counts[1] += 1
                counts[2] += judged[text if known else None] == row.mapped
    return {day: (n, matched, agree / matched if matched else None) for day, (n, matched, agree) in out.items()}


def test_rounds_of_trust_broadcast_no_posts(spark):
    kept = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "a", 2)], "post_id long, annotator_id string, given int")
    plan = rater_trust._chances(kept, rater_trust._first_probabilities(kept))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
