"""Reports over the landed feed: selection rates, tags, authors, languages, delays.

Distinct counts under a possibly hot key (a tag used by a third of all
posts, an author writing a tenth of all rows) are computed in two explicit
steps: first the (key, id) pairs are de-duplicated, shuffled on both
columns, then the pairs are counted per key with map-side partial counts.
A single ``countDistinct`` would shuffle every distinct id of the hot key to
one task instead.

Per-text work (cleaning, scoring, token statistics) runs once per distinct
text and is joined back to rows or to pre-aggregated (group, text) counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.dates import format_created_at, utc_day
from postmood.functions.labels import LABELS, NEGATIVE, NEUTRAL, POSITIVE, label_sentiment
from postmood.functions.text import clean_text, split_whitespace
from postmood.operators.lookup import bounded_broadcast
from postmood.operators.enrich import enriched_counts, text_enrichment, text_key
from postmood.operators.rules import DEFAULT_KEYWORDS, is_retweet, matches_rule, select_posts
from postmood.operators.scoring import score_by_key
from postmood.sources.tables import WordLists

TOP_AUTHORS = 20
LATE_AFTER_HOURS = 24
_HASHTAG = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
_MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
_RETWEET_HANDLE = r"^[Rr][Tt] @([A-Za-z0-9_]+)"
_MICROS_PER_HOUR = 3_600_000_000


def distinct_count(df: DataFrame, key: str | list[str], item: str, name: str) -> DataFrame:
    """Distinct ``item`` values per key, skew-safe (de-duplicate pairs, then count)."""
    keys = [key] if isinstance(key, str) else list(key)
    pairs = df.select(*keys, item).where(F.col(item).isNotNull()).dropDuplicates(keys + [item])
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def step_results(feed: DataFrame, step) -> DataFrame:
    """One cleaning step applied alone to each distinct non-null text."""
    texts = feed.select("text").where(F.col("text").isNotNull()).distinct()
    return texts.select("text", step(F.col("text")).alias("result"))


def clean_texts(feed: DataFrame) -> DataFrame:
    """Each distinct text (null included) with its cleaned form."""
    return feed.select("text").distinct().select("text", clean_text(F.col("text")).alias(
        "processed_text"))


def text_labels(feed: DataFrame, lists: WordLists) -> DataFrame:
    """Each distinct text (null included): cleaned text, 32-bit score and label."""
    texts = feed.select("text").distinct().withColumn("_key", text_key(F.col("text")))
    return (texts.join(text_enrichment(feed, lists), "_key", "left")
            .select("text", "processed_text", "polarity", "sentiment"))


def label_rows(rows: DataFrame, lists: WordLists) -> DataFrame:
    """Attach processed_text, polarity and sentiment to rows by their text."""
    keyed = rows.withColumn("_key", text_key(F.col("text")))
    return keyed.join(text_enrichment(rows, lists), "_key", "left").drop("_key")


def cleaning_label_shift(feed: DataFrame, lists: WordLists) -> DataFrame:
    """Rows by (label of the raw text, label of the cleaned text).

    The counts travel with the texts through both scorings, so the feed is read once
    and no scores are joined back.
    """
    def label(score: str) -> Column:
        return label_sentiment(F.coalesce(F.col(score), F.lit(0.0)).cast("float"))

    counts = feed.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    raw = score_by_key(counts, lists, "text", F.col("text"), "_raw", carry=("n",))
    by_label = (raw.select(clean_text(F.col("text")).alias("processed_text"), label("_raw").alias("raw_label"), "n")
                .groupBy("processed_text")
                .agg(*[F.sum(F.when(F.col("raw_label") == name, F.col("n"))).alias(name) for name in LABELS]))
    clean = score_by_key(by_label, lists, "processed_text", F.col("processed_text"), "_clean", carry=LABELS)
    pairs = F.array(*[F.struct(F.lit(name).alias("raw_label"), F.col(name).alias("n")) for name in LABELS])
    return (clean.select(label("_clean").alias("clean_label"), F.inline(pairs)).where(F.col("n").isNotNull())
            .groupBy("raw_label", "clean_label").agg(F.sum("n").alias("n")))


def lexicon_coverage(feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per language: cleaned tokens, lexicon hits, coverage and rows without a hit."""
    per_text = feed.where(F.col("text").isNotNull()).groupBy("lang", "text").agg(
        F.count(F.lit(1)).alias("n"))
    words = bounded_broadcast(lexicon.select(F.lower("token").alias("_w")).distinct()
                              .withColumn("_hit", F.lit(1)))
    texts = per_text.select("text").distinct()
    toks = texts.select("text", F.explode_outer(split_whitespace(clean_text(F.col("text"))))
                        .alias("_tok"))
    stats = (toks.join(words, F.lower(F.col("_tok")) == F.col("_w"), "left")
             .groupBy("text").agg(F.count("_tok").alias("_tokens"),
                                  F.count("_hit").alias("_hits")))
    joined = per_text.join(stats, "text", "left")
    out = joined.groupBy("lang").agg(
        F.sum(F.col("n") * F.col("_tokens")).alias("tokens"),
        F.sum(F.col("n") * F.col("_hits")).alias("hits"),
        F.sum(F.when(F.col("_hits") == 0, F.col("n")).otherwise(0)).alias("posts_without_hit"))
    return out.select("lang", F.col("tokens").cast("long").alias("tokens"),
                      F.col("hits").cast("long").alias("hits"),
                      F.when(F.col("tokens") > 0, F.col("hits") / F.col("tokens")).alias("coverage"),
                      F.col("posts_without_hit").cast("long").alias("posts_without_hit"))


def _label_count(label: str) -> Column:
    return F.sum(F.when(F.col("sentiment") == F.lit(label), F.col("n")).otherwise(0))


def sentiment_by_language(feed: DataFrame, lists: WordLists) -> DataFrame:
    """Per language: rows, label counts and mean score of all non-null texts."""
    counts = enriched_counts(feed.where(F.col("text").isNotNull()), lists,
                             {"lang": F.col("lang")})
    out = counts.groupBy("lang").agg(
        F.sum("n").alias("n"), _label_count(POSITIVE).alias("positive"),
        _label_count(NEGATIVE).alias("negative"), _label_count(NEUTRAL).alias("neutral"),
        (F.sum(F.col("polarity").cast("double") * F.col("n")) / F.sum("n")).alias("mean_polarity"))
    return out.select("lang", *[F.col(c).cast("long").alias(c)
                                for c in ("n", "positive", "negative", "neutral")],
                      "mean_polarity")


def author_sentiment_profile(feed: DataFrame, lists: WordLists) -> DataFrame:
    """Per author of selected rows: rows, distinct posts, mean score and label mix."""
    rows = select_posts(feed).select("author_id", "id", "text")
    counts = enriched_counts(rows, lists, {"author_id": F.col("author_id")})
    stats = counts.groupBy("author_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum(F.col("polarity").cast("double") * F.col("n")) / F.sum("n")).alias("mean_polarity"),
        _label_count(POSITIVE).cast("long").alias("positive"),
        _label_count(NEGATIVE).cast("long").alias("negative"),
        _label_count(NEUTRAL).cast("long").alias("neutral"))
    posts = distinct_count(rows, "author_id", "id", "posts").withColumnRenamed("author_id", "_a")
    return (stats.join(posts, F.col("author_id").eqNullSafe(F.col("_a")), "left")
            .select("author_id", "rows", F.coalesce("posts", F.lit(0)).alias("posts"),
                    "mean_polarity", "positive", "negative", "neutral"))


def top_authors_by_volume(feed: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """The k authors with most distinct selected posts, and their share of all of them."""
    rows = select_posts(feed).where(F.col("author_id").isNotNull()).select("author_id", "id")
    per_author = distinct_count(rows, "author_id", "id", "posts")
    total = rows.select("id").where(F.col("id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("_total"))
    top = per_author.orderBy(F.desc("posts"), F.asc("author_id")).limit(k)
    # The number of authors returned is bounded by k, so the final ranking is tiny.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("posts"), F.asc("author_id"))).cast("int"))
    return ranked.select("rank", "author_id", "posts",
                         (F.col("posts") / total.scalar()).alias("share"))


def rule_match_rates_daily(feed: DataFrame) -> DataFrame:
    """Per UTC date: rows, rule matches, retweets and rows selected for publishing."""
    text = F.col("text")
    matched = matches_rule(text, F.col("lang"))
    retweet = F.coalesce(is_retweet(text), F.lit(False))
    return feed.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(matched).alias("matched"),
        F.count_if(retweet).alias("retweets"), F.count_if(matched & ~retweet).alias("selected"))


def hashtag_counts(feed: DataFrame) -> DataFrame:
    """Distinct posts per hashtag (lower case, without '#')."""
    tags = feed.select("id", F.explode(F.regexp_extract_all("text", F.lit(_HASHTAG), 1)).alias("t"))
    return distinct_count(tags.select("id", F.lower("t").alias("tag")), "tag", "id", "posts")


def mention_counts(feed: DataFrame) -> DataFrame:
    """Distinct posts mentioning each handle, and distinct posts retweeting it."""
    mentions = feed.select("id", F.explode(F.regexp_extract_all("text", F.lit(_MENTION), 1))
                           .alias("h")).select("id", F.lower("h").alias("handle"))
    posts = distinct_count(mentions, "handle", "id", "posts")
    # A retweet row counts for every handle that its leading handle run starts with.
    run = F.lower(F.regexp_extract("text", _RETWEET_HANDLE, 1))
    rts = feed.select("id", run.alias("_run")).where(F.length("_run") > 0)
    prefixes = rts.select("id", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_run")), lambda n: F.substring("_run", 1, n)))
        .alias("handle"))
    retweets = distinct_count(prefixes, "handle", "id", "retweets")
    return (posts.join(retweets, "handle", "left")
            .select("handle", "posts", F.coalesce("retweets", F.lit(0)).cast("long")
                    .alias("retweets")))


def late_arrival_report(feed: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per creation date: rows, rows over a day late and the longest delay in hours."""
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (feed.where(F.col("created_at").isNotNull())
            .groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > F.lit(late_after_hours * _MICROS_PER_HOUR)).alias("late"),
                 (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours")))


def approx_distinct_authors_daily(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC date."""
    return (feed.where(F.col("created_at").isNotNull() & F.col("author_id").isNotNull())
            .groupBy(utc_day("created_at").alias("day"))
            .agg(F.approx_count_distinct("author_id", rsd).alias("authors")))


def format_created_at_per_post(feed: DataFrame) -> DataFrame:
    """One row per post id with its creation time in wire text form."""
    return (feed.groupBy("id").agg(F.max("created_at").alias("_ts"))
            .select("id", format_created_at(F.col("_ts")).alias("created_at")))


def earliest_texts(feed: DataFrame, ids: DataFrame | None = None,
                   non_null_text: bool = False) -> DataFrame:
    """Per post id, the text of its earliest-received row (ties: smallest text).

    With ``ids`` (a frame with an ``id`` column) only those posts are read.
    """
    rows = feed.select("id", "received_at", "text")
    if non_null_text:
        rows = rows.where(F.col("text").isNotNull())
    if ids is not None:
        rows = rows.join(ids.select("id").distinct(), "id", "left_semi")
    return rows.groupBy("id").agg(
        F.min_by("text", F.struct("received_at", "text")).alias("text"))


def _contains(keyword: str) -> Callable[[Column], Column]:
    return lambda run: run.contains(keyword)


def keyword_spellings(feed: DataFrame, keywords=None) -> DataFrame:
    """How tracked keywords are spelled in the feed, and which spellings the rule misses.

    For every keyword, each maximal run of letters, digits and underscores
    that contains it (lower-cased) is a spelling: 'ukrainian',
    'ukrainewar2025', 'ukraine_daily' as well as 'ukraine'.  One row per
    (keyword, spelling): distinct posts using it, and whether the tracking
    rule's whole-token test accepts it.
    """
    keywords = tuple(keywords or DEFAULT_KEYWORDS)
    lowered = F.lower(F.col("text"))
    runs = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}_]+"), 0)
    found = F.array(*[F.struct(F.lit(kw).alias("keyword"),
                               F.filter(runs, _contains(kw)).alias("runs"))
                      for kw in keywords])
    pairs = (feed.where(F.col("text").isNotNull())
             .select("id", F.explode(found).alias("_k"))
             .select("id", "_k.keyword", F.explode("_k.runs").alias("spelling")))
    counts = distinct_count(pairs, ["keyword", "spelling"], "id", "posts")
    return counts.withColumn("whole_token", F.col("spelling") == F.col("keyword"))
