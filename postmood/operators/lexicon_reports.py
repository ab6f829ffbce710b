"""Reports that explain scores through the lexicon and the emoji list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import POSITIVE
from postmood.functions.text import one_of, split_whitespace
from postmood.operators.lookup import bounded_broadcast
from postmood.operators.reports import WEIGHT
from postmood.operators.scoring import token_contributions
from postmood.operators.topk import top_k_per_group
from postmood.sources.tables import WordLists

TOP_HITS_PER_LABEL = 20


def lexicon_hits_by_label(e: DataFrame, lexicon: DataFrame, k: int = TOP_HITS_PER_LABEL) -> DataFrame:
    """The k lexicon words occurring most often in each label's cleaned texts."""
    words = bounded_broadcast(lexicon.select(F.lower("token").alias("token")).distinct())
    weight = F.col(WEIGHT) if WEIGHT in e.columns else F.lit(1)
    toks = e.select("sentiment", weight.alias("_w"),
                    F.explode(F.transform(split_whitespace(F.col("processed_text")),
                                          F.lower)).alias("token"))
    counts = (toks.join(words, "token", "left_semi")
              .groupBy("sentiment", "token").agg(F.sum("_w").cast("long").alias("n")))
    top = top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("token")], k)
    return top.select("sentiment", "rank", "token", "n")


def emoji_sentiment_usage(e: DataFrame, emoji_names: DataFrame) -> DataFrame:
    """Per emoji found in cleaned text: posts using it, their mean score and positive share.

    Every stretch of a text that begins like a symbol and is as long as one is looked
    up in the list, so a symbol within a longer one counts too.
    """
    known = emoji_names.select("symbol").where("length(symbol) > 0").distinct()
    shape = known.agg(F.sort_array(F.collect_set(F.length("symbol"))).alias("sizes"),
                      F.sort_array(F.collect_set(F.substring("symbol", 1, 1))).alias("starts")).first()
    text, start = F.col("processed_text"), one_of(shape.starts)
    found = F.array_distinct(F.concat(F.array().cast("array<string>"), *[
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=({start}.{{{size - 1}}}))"), F.lit(1)) for size in shape.sizes]))
    weight = F.col(WEIGHT) if WEIGHT in e.columns else F.lit(1)
    uses = e.where(text.isNotNull()).select(F.explode(found).alias("symbol"), "polarity",
                                            "sentiment", weight.alias("_w"))
    uses = uses.join(bounded_broadcast(known), "symbol", "left_semi")
    w = F.col("_w")
    return uses.groupBy("symbol").agg(
        F.sum(w).cast("long").alias("posts"),
        (F.sum(F.col("polarity").cast("double") * w) / F.sum(w)).alias("mean_polarity"),
        (F.sum(F.when(F.col("sentiment") == POSITIVE, w).otherwise(0)) / F.sum(w))
        .alias("positive_share"))


def explain_post_score(e: DataFrame, lists: WordLists) -> DataFrame:
    """Per stored post, each lexicon word that entered its score and its adjusted valence.

    Columns: _id, id, polarity, sentiment, pos, token, valence, contribution.
    The contributions of a post sum to the valence total behind its score.
    """
    hits = token_contributions(e, lists, "processed_text").where(F.col("valence").isNotNull())
    return (e.select("_id", "id", "processed_text", "polarity", "sentiment")
            .join(hits, "processed_text")
            .select("_id", "id", "polarity", "sentiment", "pos", "token", "valence", "contribution"))


_HASHTAG = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"


def hashtag_sentiment(e: DataFrame) -> DataFrame:
    """Per hashtag of the original text: stored posts using it, mean score and label mix.

    Hashtags are read from the original text, because cleaning removes
    them; each post counts once per tag.  A tag used by most posts is one
    hot group, which partial aggregation reduces map-side.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_HASHTAG), 1), F.lower))
    uses = e.where(F.col("text").isNotNull()).select(F.explode(tags).alias("tag"), "polarity",
                                                     "sentiment")
    share = {lab: F.avg(F.when(F.col("sentiment") == lab, 1.0).otherwise(0.0))
             for lab in ("Positive", "Negative", "Neutral")}
    return uses.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("polarity").cast("double")).alias("mean_polarity"),
        share["Positive"].alias("positive_share"), share["Negative"].alias("negative_share"),
        share["Neutral"].alias("neutral_share"))
