"""Scores with idioms and special words: hand-worked cases, and plain Python on whole tables."""

from __future__ import annotations

import math
import string

import pytest
from pyspark.sql import functions as F

from postmood.operators.idioms import compare_scores, joined_phrases
from postmood.plans.feed import idiom_adjusted_scores
from postmood.sources.tables import WordLists, read_table, word_lists


def plain_score(text: str, lexicon: dict, roles: dict, emoji: dict, phrases: set) -> float:
    """The same rules, one text at a time; ``lexicon`` holds the idioms too."""
    bangs, asks = min(text.count("!"), 4) * 0.292, text.count("?")
    for symbol in sorted(emoji, key=lambda s: (-len(s), s)):
        text = text.replace(symbol, f" {emoji[symbol]} ")
    raw = [word if len(word.strip(string.punctuation)) <= 2 else word.strip(string.punctuation) for word in text.split()]
    toks, longest = [], max((len(p.split()) for p in phrases), default=1)
    while raw:
        n = next((n for n in range(longest, 1, -1) if " ".join(raw[:n]).lower() in phrases and len(raw) >= n), 1)
        toks.append(" ".join(raw[:n]))
        raw = raw[n:]
    low = [t.lower() for t in toks]
    mixed = 0 < sum(t.isupper() for t in toks) < len(toks)
    no = lambda i: low[i] == "no" and i + 1 < len(low) and low[i + 1] in lexicon
    total = 0.0
    for i, word in enumerate(low):
        if word not in lexicon or no(i):
            continue
        v = lexicon[word]
        if mixed and toks[i].isupper():
            v += 0.733 if v > 0 else -0.733
        for j, scale in zip(range(i - 1, max(-1, i - 4), -1), (1, 0.95, 0.9)):
            if low[j] in lexicon and not no(j):
                continue
            role, weight = roles.get(low[j], (None, None))
            if role in ("booster", "dampener"):
                step = ((weight or 0) + (0.733 if mixed and toks[j].isupper() else 0)) * scale
                v += -step if v < 0 else step
            if role == "negator" or "n't" in low[j] or no(j):
                v *= -0.74
        if i and low[i - 1] == "least" and not (i > 1 and low[i - 2] in ("at", "very")):
            v *= -0.74
        if "but" in low:
            v *= {-1: 0.5, 0: 1, 1: 1.5}[(i > low.index("but")) - (i < low.index("but"))]
        total += v
    if not total:
        return 0.0
    total += math.copysign(bangs + (0.96 if asks > 3 else 0.18 * asks if asks > 1 else 0), total)
    return total / math.sqrt(total * total + 15)


@pytest.fixture(scope="module")
def made_lists(spark):
    """Word lists made up for these tests."""
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("no", -1.0)], "token string, valence double")
    roles = spark.createDataFrame([("very", "booster", 0.3), ("kind of", "dampener", -0.3), ("no", "negator", None)],
                                  "token string, role string, weight double")
    emoji = spark.createDataFrame([], "symbol string, description string")
    idioms = spark.createDataFrame([("cut the mustard", 3.0), ("bad cut", 1.0)], "phrase string, valence double")
    return WordLists(lexicon, roles, emoji), idioms


def test_hand_worked_sums(spark, made_lists):
    sums = {
        "they Cut the MUSTARD!": 3.0 + 0.292, "bad cut the mustard": 1.0, "kind of good": 1.7,
        "no good": 2 * -0.74, "no": -1.0, "the least good": 2 * -0.74, "at least good": 2.0, "very least good": 2.3 * 1.0 - 0.015,
        "VERY good": 2 + 0.3 + 0.733, "good? ok?": 2.36, "bad????": -2.96, "good?": 2.0, "": 0.0, "plain words": 0.0,
    }
    rows = compare_scores(spark.createDataFrame([(t,) for t in [*sums, "", None]], "text string"), *made_lists).collect()
    assert {r.text: r.adjusted for r in rows} == {t: pytest.approx(s / math.sqrt(s * s + 15), abs=6e-5) for t, s in sums.items()}
    assert len(rows) == len(sums)
    assert {r.text for r in rows if r.label_changed} == {"they Cut the MUSTARD!", "bad cut the mustard", "no good", "the least good"}


def test_phrases_are_joined_only_where_one_occurs(spark):
    """Tokens are made up for the test."""
    cases = [(["Kind", "OF", "good"], ["Kind OF", "good"]), (["mankind", "of"], ["mankind", "of"]),
             (["kind", "often"], ["kind", "often"]), (["a", "kind", "of"], ["a", "kind of"]), ([], []), (None, None)]
    out = spark.createDataFrame(cases, "toks array<string>, expected array<string>").select(
        "expected", joined_phrases(F.col("toks"), ["kind of"]).alias("got"))
    assert all(row.got == row.expected for row in out.collect())
    assert "CASE WHEN RLIKE" in out._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_read_once_and_not_joined(spark, made_lists, tmp_path):
    """Texts are made up for the test; one comes twice, one is null."""
    spark.createDataFrame([("kind of good",), ("kind of good",), ("",), (None,)], "text string").write.parquet(str(tmp_path / "texts"))
    both = compare_scores(spark.read.parquet(str(tmp_path / "texts")), *made_lists)
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and "Join Inner" not in plan
    assert sorted(row.text for row in both.collect()) == ["", "kind of good"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_plain_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lists, idioms = word_lists(spark, data_dir), read_table(spark, data_dir, "idioms").collect()
    lexicon = {r.token.lower(): r.valence for r in lists.lexicon.collect()} | {r.phrase.lower(): r.valence for r in idioms}
    roles = {r.token.lower(): (r.role, r.weight) for r in lists.word_roles.collect()}
    emoji = {r.symbol: r.description for r in lists.emoji_names.collect()}
    phrases = {p for p in [*(r.phrase.lower() for r in idioms), *roles] if " " in p}
    rows = idiom_adjusted_scores(spark, data_dir).collect()
    texts = {r.text for name in ("feed_posts", "replies") for r in read_table(spark, data_dir, name).select("text").collect()}
    assert sorted(r.text for r in rows) == sorted(texts - {None})
    wrong = [(r.text, r.adjusted, plain) for r in rows
             if abs(r.adjusted - (plain := plain_score(r.text, lexicon, roles, emoji, phrases))) > 5.1e-5]
    assert not wrong, wrong[:3]
    assert any(r.adjusted != r.polarity for r in rows)
