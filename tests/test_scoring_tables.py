"""The distributed scorer and word counts against plain-Python versions, on whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postmood.operators import terms
from postmood.operators.scoring import score_texts
from postmood.plans.inputs import stored_posts
from postmood.sources.tables import read_table, word_lists
from tests import brute_force


def _lists_as_dicts(spark, data_dir):
    lex = {r.token.lower(): r.valence for r in read_table(spark, data_dir, "lexicon").collect()}
    roles = {r.token.lower(): (r.role, r.weight)
             for r in read_table(spark, data_dir, "word_roles").collect()}
    emoji = {r.symbol: r.description for r in read_table(spark, data_dir, "emoji_names").collect()}
    return lex, roles, emoji


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_plain_python_on_every_feed_text(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lex, roles, emoji = _lists_as_dicts(spark, data_dir)
    feed = read_table(spark, data_dir, "feed_posts")
    got = {r.text: r.polarity for r in score_texts(feed, word_lists(spark, data_dir)).collect()}
    texts = {r.text for r in feed.select("text").distinct().collect() if r.text is not None}
    assert set(got) == texts
    mismatches = []
    for text in texts:
        expected = brute_force.score(text, lex, roles, emoji)
        if abs(got[text] - expected) > 5e-5 + 1e-9:
            mismatches.append((text, got[text], expected))
    assert not mismatches, mismatches[:5]


def test_word_counts_match_plain_python(spark, sf_small):
    e = stored_posts(spark, sf_small)
    stop = {r.token.lower() for r in read_table(spark, sf_small, "stopwords").collect()}
    texts = [r.processed_text for r in e.select("processed_text").collect()]
    expected = brute_force.word_counts(texts, stop)
    got = {r.term: r.n for r in terms.word_counts(e, read_table(spark, sf_small, "stopwords"))
           .collect()}
    assert got == expected


def test_word_counts_fold_case_and_plurals(spark):
    texts = spark.createDataFrame([("Peace peace peace talks",), ("the talk press",)],
                                  "processed_text string")
    stop = spark.createDataFrame([("the",)], "token string")
    got = {r.term: r.n for r in terms.word_counts(texts, stop).collect()}
    assert got == {"peace": 3, "talk": 2, "press": 1}


def test_enriched_rows_keep_every_message(spark, sf_small):
    e = stored_posts(spark, sf_small)
    msgs = read_table(spark, sf_small, "topic_messages").where(F.col("topic") == "social_posts")
    assert e.count() == msgs.select("partition", "offset").distinct().count()
    labels = {r.sentiment for r in e.select("sentiment").distinct().collect()}
    assert labels <= {"Positive", "Negative", "Neutral"}
    bad = e.where(F.col("id").isNull() & F.col("text").isNull())
    for r in bad.collect():
        assert r.processed_text == "None" and r.polarity == 0.0 and r.sentiment == "Neutral"
