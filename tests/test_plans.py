"""Plan properties the jobs rely on at scale: no Python in the hot path, no extra shuffles."""

from __future__ import annotations

import re

from postmood.operators.scoring import score_texts
from postmood.plans import feed as feed_jobs
from postmood.sources.tables import read_table, word_lists


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_one_shuffle_and_no_python(spark, sf_small):
    df = score_texts(read_table(spark, sf_small, "feed_posts"), word_lists(spark, sf_small))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One shuffle of the feed texts; the word-list exchanges are tiny and broadcast.
    text_shuffles = [s for s in shuffles if "text" in s]
    assert len(text_shuffles) == 1, shuffles
    assert plan.count("BroadcastHashJoin") >= 4


def test_rule_filters_reach_the_scan(spark, sf_small):
    plan = _plan(feed_jobs.match_rule(spark, sf_small))
    assert "EqualTo(lang,en)" in plan and "IsNotNull(text)" in plan
