"""Golden cases of the text cleaner and its single steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postmood.functions import text as X

# [input, expected] pairs worked out by hand from the cleaning rules; spaces matter.
CLEANER_CASES = [
    ["see https://t.co/x1 now", "see  now"],
    ["see HTTP://A.b", "see HTTP A b"],
    ["a http://x\u00a0b", "a \u00a0b"],
    ["go bit.ly/a1 bitXly/z", "go  "],
    ["like we win", "e we w"],
    ["kill", ""],
    [" kill ", " kill "],
    ["we win http://x.y", "we win "],
    ["[link] ok [link]", " ok "],
    ["RT @bob_1: good", "  good"],
    ["START @bob go", "STA go"],
    ["@a @_bo @9x @ab-c z", " a  bo  x  z"],
    ["bob@example.com", "bob com"],
    ["don't stop!!!", "don t stop "],
    ["don’t", "don’t"],
    ["a\\b", "a\\b"],
    ["château • x", "ch teau   x"],
    ["b2b 3.5% up", "bb    up"],
    ["#stop_war #2022war #G7", " war  #G"],
    ["#Україна \U0001F603", "#Україна \U0001F603"],
    ["a &amp; b", "a  amp  b"],
    ["a\nb", "a\nb"],
    ["", ""],
    [None, "None"],
]


def test_clean_text_golden_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANER_CASES)], "i int, t string")
    got = {r.i: r.out for r in df.select("i", X.clean_text("t").alias("out")).collect()}
    for i, (src, expected) in enumerate(CLEANER_CASES):
        assert got[i] == expected, (src, got[i], expected)


STEP_CASES = [
    (X.strip_urls, "a http://x\u00a0b http", "a \u00a0b http"),
    (X.strip_urls, "see HTTP://A.b", "see HTTP://A.b"),
    (X.strip_short_links, "go bit.ly/a1 bitXly/z", "go  "),
    (X.trim_link_chars, "like we win", "e we w"),
    (X.strip_retweet_tags, "so true RT @bob99: x rt @x1", "so true : x rt @x1"),
    (X.strip_mentions, "bob@example.com @a @_bo @9x", "bob.com @a @_bo @9x"),
    (X.blank_punctuation, "don't #x a\\b château", "don t #x a\\b ch teau"),
    (X.strip_digits, "b2b ٣", "bb ٣"),
    (X.strip_hashtags, "#G #2022 #G7x #Ук", "#G #2022  #Ук"),
]


@pytest.mark.parametrize("step,src,expected", STEP_CASES)
def test_single_steps(spark, step, src, expected):
    df = spark.createDataFrame([(src,)], "t string")
    assert df.select(step("t").alias("o")).first().o == expected


def test_cleaner_plan_has_no_python(spark):
    df = spark.createDataFrame([("x",)], "t string").select(X.clean_text("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_class_of_characters_matches_just_these(spark):
    """The characters are made up for the test; some have a meaning in patterns."""
    members = "]^-&[\\a7 \n" + "".join(chr(0x1F600 + 3 * i) for i in range(20)) + "\u2764\u4e2d"
    others = "b8\t}\u0434\u4e2e" + "".join(chr(0x1F601 + 3 * i) for i in range(20))
    for some in (members, members[:3], members[-1]):
        df = spark.createDataFrame([(members + others,)], "text string")
        found, rest = df.select(*[F.array_join(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), "")
                                  for pattern in (X.one_of(some), f"[^{X.one_of(some)}]")]).first()
        assert (found, rest) == (some, "".join(c for c in members + others if c not in some))
