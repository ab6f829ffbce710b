"""Compound scores with idioms, special words and question marks.

``scoring`` looks at single words.  The published method also knows phrases
whose mood their words don't show, and treats a few words specially:

1. Consecutive tokens that equal an idiom or a two-word modifier ('kind of')
   count as one token; the leftmost phrase wins, then the longest.
2. 'no' directly before a hit negates, and is no hit itself.
3. 'least' directly before a hit negates it last, unless 'at' or 'very' stands
   before 'least'.
4. If some but not all tokens are all capitals, a capitalised booster or
   dampener weighs 0.733 more.
5. Two or three '?' add 0.18 each to the emphasis, four or more 0.96 in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import label_sentiment
from postmood.functions.text import longest_of
from postmood.operators import scoring as S
from postmood.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, collect_bounded
from postmood.operators.materialize import checkpointed
from postmood.sources.tables import WordLists

QUESTION_INCREMENT, MANY_QUESTIONS = 0.18, 0.96


def joined_phrases(toks: Column, phrases: list[str]) -> Column:
    """Tokens with each run that spells a phrase, in any case, joined by spaces.

    Few texts hold a phrase; the tokens of the others stay as they are.
    """
    if not phrases:
        return toks
    spelled = longest_of("\n".join(phrase.split()) for phrase in phrases)
    lines = F.array_join(toks, "\n")
    found = F.regexp_extract_all(lines, F.lit(rf"(?iu){spelled}(?=\n|\z)|[^\n]+"), F.lit(0))
    return F.when(lines.rlike(rf"(?iu)(?:\A|\n){spelled}(?=\n|\z)"),
                  F.transform(found, lambda token: F.translate(token, "\n", " "))).otherwise(toks)


def question_emphasis(text: Column) -> Column:
    """How far a text's question marks move its sum away from zero."""
    asked = F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))
    return F.when(asked > 3, MANY_QUESTIONS).when(asked > 1, asked * QUESTION_INCREMENT).otherwise(0.0)


def adjusted_scores(texts: DataFrame, lists: WordLists, idioms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``text``, the ``carry`` columns and ``adjusted`` for each row of ``texts``, which holds each text once and no null."""
    valued = idioms.select(F.lower("phrase").alias("w"), F.col("valence").alias("idiom")).dropDuplicates(["w"])
    words = S.vocabulary(lists).join(valued, "w", "full").select(
        "w", F.coalesce("idiom", "valence").alias("lex"), "role", "weight")
    words = checkpointed(words)
    phrases = collect_bounded(valued.select("w").union(lists.word_roles.select(F.lower("token")))
                              .where("w like '% %'").distinct(), MAX_BROADCAST_ROWS)
    words, replace_emoji = bounded_broadcast(words), S.emoji_replacer(lists.emoji_names)

    text = F.col("text")
    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(S.MAX_EXCLAMATIONS))
    base = texts.select("text", *carry, bangs.alias("bangs"), question_emphasis(text).alias("asks"),
                        replace_emoji(text).alias("spoken"))
    base = base.withColumn("toks", S.tokens(F.col("spoken")))
    base = base.withColumn("toks", joined_phrases(F.col("toks"), [row.w for row in phrases]))
    caps = S.count_all_caps_tokens(F.col("spoken"), F.col("toks"))
    base = base.select("*", F.transform("toks", F.lower).alias("low"), ((caps > 0) & (caps < F.size("toks"))).alias("mixed"))
    pos, keep = F.col("pos"), ["text", *carry, "bangs", "asks", "mixed", "but", "pos"]
    # Each token with the one after it (w_1 back) and the three before it.
    near = {"n": -1, "0": 0, "1": 1, "2": 2, "3": 3}
    rows = (base.select("*", F.array_position("low", S.CONTRAST_WORD).alias("but"), F.posexplode_outer("low").alias("pos", "token"))
            .select(*keep, *(F.get("low", pos - back).alias(f"w{k}") for k, back in near.items()),
                    *(F.coalesce(S.is_all_caps(F.get("toks", pos - back)), F.lit(False)).alias(f"caps{k}")
                      for k, back in near.items() if back >= 0)))
    for k in ("0", "n", "1", "2", "3"):
        rows = rows.join(words.select(F.col("w").alias(f"w{k}"), F.col("lex").alias(f"lex{k}"), F.col("role").alias(f"role{k}"),
                                      F.col("weight").alias(f"weight{k}")), f"w{k}", "left")
        if k == "0":  # hits, and a row for each text without any
            rows = rows.where("lex0 is not null or pos is null or pos = 0")
    sums = _with_contribution(rows).groupBy("text", *carry, "bangs", "asks").agg(F.sum("v").alias("s"))
    return sums.select("text", *carry, S.compound(F.col("s"), F.col("bangs"), F.col("asks")).alias("adjusted"))


def _with_contribution(rows: DataFrame) -> DataFrame:
    """Add ``v``: what a token adds to its text's sum, from its own and its neighbours' columns.

    The rules act one after another, each on a column of its own, so that no
    expression grows with the number of rules.
    """
    c = F.col
    no_before_hit = lambda k, after: F.coalesce(c(f"w{k}") == "no", F.lit(False)) & c(f"lex{after}").isNotNull()
    hit, v = c("lex0"), c("v")
    rows = rows.withColumn("v", F.when(c("mixed") & c("caps0"), hit + F.when(hit > 0, S.CAPS_INCREMENT)
                                       .otherwise(-S.CAPS_INCREMENT)).otherwise(hit))
    for k, scale in zip((1, 2, 3), S.DISTANCE_SCALES):
        negates_next = no_before_hit(k, k - 1)
        acts = c(f"w{k}").isNotNull() & (c(f"lex{k}").isNull() | negates_next)
        weight = F.coalesce(f"weight{k}", F.lit(0.0)) + F.when(c("mixed") & c(f"caps{k}"), S.CAPS_INCREMENT).otherwise(0.0)
        boosts = acts & F.coalesce(c(f"role{k}").isin(S.ROLE_BOOSTER, S.ROLE_DAMPENER), F.lit(False))
        rows = rows.withColumn("v", v + F.when(boosts, weight * scale * F.when(v < 0, -1).otherwise(1)).otherwise(0.0))
        negates = F.coalesce(c(f"role{k}") == S.ROLE_NEGATOR, F.lit(False)) | c(f"w{k}").contains(S.CONTRACTION_NEGATION)
        rows = rows.withColumn("v", v * F.when(acts & (negates | negates_next), S.NEGATION_FACTOR).otherwise(1.0))
    least = (c("w1") == "least") & ~F.coalesce(c("w2").isin("at", "very"), F.lit(False))
    at = c("pos") + 1
    contrast = F.when((c("but") == 0) | (at == c("but")), 1.0).when(at < c("but"), S.BEFORE_CONTRAST).otherwise(S.AFTER_CONTRAST)
    return rows.withColumn("v", F.when(hit.isNull() | no_before_hit("0", "n"), 0.0).otherwise(
        v * contrast * F.when(least, S.NEGATION_FACTOR).otherwise(1.0)))


def compare_scores(texts: DataFrame, lists: WordLists, idioms: DataFrame) -> DataFrame:
    """Each distinct text's score by single words and with all rules, and whether its label differs.

    The first score goes through the second scoring with its text, so the texts are
    read once and no scores are joined.
    """
    both = adjusted_scores(S.score_texts(texts, lists), lists, idioms, carry=("polarity",))
    return both.select("text", "polarity", "adjusted",
                       (label_sentiment("polarity") != label_sentiment("adjusted")).alias("label_changed"))
