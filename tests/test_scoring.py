"""Golden cases of the lexicon scorer and the label thresholds.

The word lists below are small and invented for these tests; they are not a
real sentiment lexicon.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postmood.functions.labels import format_percent, label_sentiment
from postmood.operators.feed_reports import cleaning_label_shift
from postmood.operators.scoring import count_all_caps_tokens, emoji_replacer, score_texts, tokens
from postmood.sources.tables import WordLists

LEXICON = {"good": 2.0, "great": 3.0, "love": 3.0, "hope": 2.0, "peace": 2.5, "win": 2.5,
           "like": 1.5, "smile": 1.5, "bad": -2.5, "terrible": -3.0, "war": -3.0,
           "kill": -3.5, "sad": -2.0, "stupid": -2.5, "idiot": -2.5}
MODIFIERS = {"very": 0.293, "so": 0.293, "slightly": -0.293}
NEGATORS = ["not", "never", "dont", "without"]
EMOJI = {"\U0001F603": "smile"}

# (text, expected score) computed by hand from the scoring rules.
CASES = [
    ("good news today", 0.4588),
    ("very good news", 0.5095),
    ("slightly bad day", -0.4951),
    ("not good at all", -0.3570),
    ("ot good at a", 0.4588),
    ("I don't love this", -0.4973),
    ("I don t love this", 0.6124),
    ("GREAT hope for peace", 0.9049),
    ("good start but terrible end", -0.6705),
    ("peace talks continue!!!", 0.6571),
    ("we love it \U0001F603", 0.7579),
    ("grain exports resume", 0.0),
    ("", 0.0),
    ("   ", 0.0),
    ("GOOD", 0.4588),
    ("good!!!!!!", round((2 + 4 * 0.292) / math.sqrt((2 + 4 * 0.292) ** 2 + 15), 4)),
    ("very not good", round(-(2 * 0.74 + 0.293 * 0.95) / math.sqrt((2 * 0.74 + 0.293 * 0.95) ** 2 + 15), 4)),
]


@pytest.fixture(scope="module")
def lists(spark):
    lexicon = spark.createDataFrame(
        [(k, v, 0.0, [0]) for k, v in LEXICON.items()],
        "token string, valence double, spread double, ratings array<int>")
    roles = spark.createDataFrame(
        [(k, "booster" if v > 0 else "dampener", v) for k, v in MODIFIERS.items()]
        + [(k, "negator", None) for k in NEGATORS], "token string, role string, weight double")
    emoji = spark.createDataFrame(list(EMOJI.items()), "symbol string, description string")
    return WordLists(lexicon=lexicon, word_roles=roles, emoji_names=emoji)


def test_golden_scores(spark, lists):
    df = spark.createDataFrame([(t,) for t, _ in CASES] + [(None,)], "text string")
    got = {r.text: r.polarity for r in score_texts(df, lists).collect()}
    assert None not in got
    for text, expected in CASES:
        assert got[text] == pytest.approx(expected, abs=1e-9), text


def test_scores_stay_in_range(spark, lists):
    texts = ["good " * n + "bad " * m + "!" * b for n in range(0, 6) for m in range(0, 4) for b in range(3)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in score_texts(df, lists).collect():
        assert -1.0 <= r.polarity <= 1.0


def test_label_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (0.0,), (-0.0499,), (None,),
                                (float("nan"),)], "p double")
    out = df.select(F.col("p"), label_sentiment(F.col("p").cast("float")).alias("l")).collect()
    assert [r.l for r in out] == ["Positive", "Negative", "Neutral", "Neutral", "Neutral",
                                  "Neutral", "Neutral"]


def test_percent_ties_to_even(spark):
    df = spark.createDataFrame([(1 / 8,), (3 / 8,), (0.5,), (None,)], "s double")
    assert [r.p for r in df.select(format_percent("s").alias("p")).collect()] == [
        "12%", "38%", "50%", None]


def test_emoji_lists_of_any_size(spark):
    """The symbols are made up for the test; some begin with, or are part of, another one."""
    symbols = {chr(0x1F000 + i) + chr(0x1F000 + j): f"pair {i} {j}" for i in range(150) for j in range(134)}
    symbols |= {chr(0x1F000): "single", "1️⃣": "keycap one", "]": "closing"}
    replace = emoji_replacer(spark.createDataFrame(list(symbols.items()), "symbol string, description string"))
    first, second, third = chr(0x1F000), chr(0x1F001), chr(0x1F000 + 140)
    cases = {f"a{first}{second}b": "a pair 0 1 b", f"{first}{first}{first}": " pair 0 0  single ", f"{second}": second,
             f"1 {first}{third}\n": f"1  single {third}\n", "1️⃣]": " keycap one  closing ", "plain": "plain", "": ""}
    rows = spark.createDataFrame([(text,) for text in [*cases, None]], "text string")
    got = {row.text: row.out for row in rows.select("text", replace(F.col("text")).alias("out")).collect()}
    assert got == cases | {None: None}


def test_cleaning_shift_reads_the_feed_once(spark, tmp_path):
    """Texts and word lists are made up for the test."""
    texts = ["good day", "good day", "@good_one day", "bad http://good day", "bad", "", None]
    spark.createDataFrame([(text,) for text in texts], "text string").write.parquet(str(tmp_path / "feed"))
    words = WordLists(lexicon=spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("good_one", 2.0)], "token string, valence double"),
                      word_roles=spark.createDataFrame([], "token string, role string, weight double"),
                      emoji_names=spark.createDataFrame([], "symbol string, description string"))
    shift = cleaning_label_shift(spark.read.parquet(str(tmp_path / "feed")), words)
    assert shift._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert {(row.raw_label, row.clean_label): row.n for row in shift.collect()} == {
        ("Positive", "Positive"): 2, ("Negative", "Negative"): 2, ("Neutral", "Neutral"): 1, ("Positive", "Neutral"): 1}


def test_tokens_are_searched_only_where_needed(spark):
    """Texts are made up for the test: capitals at ends, without small forms, in title case, beside punctuation."""
    cases = {"GOOD day": (["GOOD", "day"], 1), "Good Day": (["Good", "Day"], 0), "so GOOD": (["so", "GOOD"], 1),
             "(A) b-C, #D": (["(A)", "b-C", "#D"], 2), "McX A1 1A x": (["McX", "A1", "1A", "x"], 2),
             "\U0001d400 \u01c5A \u0416\u0416 \u0416\u0436": (["\U0001d400", "\u01c5A", "\u0416\u0416", "\u0416\u0436"], 2),
             "'quoted' _under_ ...": (["quoted", "under", "..."], 0), "": ([], 0), "  ": ([], 0)}
    rows = spark.createDataFrame([(text,) for text in [*cases, None]], "text string")
    out = rows.select("text", tokens(F.col("text")).alias("toks"), count_all_caps_tokens(F.col("text")).alias("caps"))
    assert {row.text: (row.toks, row.caps) for row in out.collect() if row.text is not None} == cases
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN RLIKE(text" in plan and "CASE WHEN NOT RLIKE(text" in plan
