"""Jobs over the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.functions import text as X
from postmood.operators import feed_reports as R
from postmood.operators.idioms import compare_scores
from postmood.operators.posts import encode_posts, published_fields
from postmood.operators.rules import drop_retweets as _drop_retweets
from postmood.operators.rules import match_rule as _match_rule
from postmood.operators.rules import select_posts
from postmood.operators.scoring import score_texts
from postmood.plans.inputs import feed, lists
from postmood.sources.tables import read_table


def match_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows satisfying the tracking rule (English, both topic keywords)."""
    return _match_rule(feed(spark, data_dir)).select("id", "received_at", "text")


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that are not retweets."""
    return _drop_retweets(feed(spark, data_dir)).select("id", "received_at", "text")


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row as its published JSON payload."""
    return encode_posts(feed(spark, data_dir))


def format_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id, its creation time in wire text form."""
    return R.format_created_at_per_post(feed(spark, data_dir))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed text with its cleaned form."""
    return R.clean_texts(feed(spark, data_dir))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_urls)


def strip_short_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_short_links)


def trim_link_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.trim_link_chars)


def strip_retweet_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_retweet_tags)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_mentions)


def blank_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.blank_punctuation)


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_digits)


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_results(feed(spark, data_dir), X.strip_hashtags)


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound score of each distinct raw feed text."""
    return score_texts(feed(spark, data_dir), lists(spark, data_dir))


def idiom_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text of posts and replies: its score by single words, and with idioms and special words."""
    texts = feed(spark, data_dir).select("text").union(read_table(spark, data_dir, "replies").select("text"))
    return compare_scores(texts, lists(spark, data_dir), read_table(spark, data_dir, "idioms"))


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed text: cleaned text, 32-bit score and label."""
    return R.text_labels(feed(spark, data_dir), lists(spark, data_dir))


def cleaning_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cleaning_label_shift(feed(spark, data_dir), lists(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lexicon_coverage(feed(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_language(feed(spark, data_dir), lists(spark, data_dir))


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_sentiment_profile(feed(spark, data_dir), lists(spark, data_dir))


def top_authors_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_authors_by_volume(feed(spark, data_dir))


def rule_match_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_match_rates_daily(feed(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hashtag_counts(feed(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mention_counts(feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_arrival_report(feed(spark, data_dir))


def keyword_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the tracked keywords in the feed and whether the rule accepts them."""
    return R.keyword_spellings(feed(spark, data_dir))


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_authors_daily(feed(spark, data_dir))



# Reference SQL (DuckDB dialect, over views named after the landed tables)
# stating what some of the jobs above return; the tests compare against it.

_WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

KEYWORD_SPELLINGS_SQL = r"""
WITH r AS (
  SELECT id, 'ukraine' AS keyword,
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]*ukraine[\p{L}\p{N}_]*')) AS spelling
  FROM feed_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT id, 'ukrainewar' AS keyword,
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]*ukrainewar[\p{L}\p{N}_]*')) AS spelling
  FROM feed_posts WHERE text IS NOT NULL)
SELECT keyword, spelling, count(DISTINCT id) AS posts, spelling = keyword AS whole_token
FROM r GROUP BY keyword, spelling
"""

MATCH_RULE_SQL = r"""
SELECT id, received_at, text FROM feed_posts
WHERE lang = 'en' AND text IS NOT NULL
  AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukraine([^\p{L}\p{N}_]|$)')
  AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukrainewar([^\p{L}\p{N}_]|$)')
"""

DROP_RETWEETS_SQL = """
SELECT id, received_at, text FROM feed_posts
WHERE text IS NOT NULL AND NOT starts_with(text, 'RT @')
"""

FORMAT_CREATED_AT_SQL = """
SELECT id, coalesce(strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S') || '+00:00',
                    'None') AS created_at
FROM feed_posts GROUP BY id
"""

STRIP_URLS_SQL = rf"""
SELECT DISTINCT text, regexp_replace(text, 'http[^{_WS}]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

STRIP_SHORT_LINKS_SQL = rf"""
SELECT DISTINCT text, regexp_replace(text, 'bit[^\n]ly/[^{_WS}]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

TRIM_LINK_CHARS_SQL = """
SELECT DISTINCT text, trim(text, '[link]') AS result FROM feed_posts WHERE text IS NOT NULL
"""

STRIP_RETWEET_TAGS_SQL = rf"""
SELECT DISTINCT text, regexp_replace(text, 'RT[{_WS}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

STRIP_MENTIONS_SQL = r"""
SELECT DISTINCT text, regexp_replace(text, '@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

BLANK_PUNCTUATION_SQL = r"""
SELECT DISTINCT text,
       regexp_replace(text, '[\x21\x22\x24-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e\x{2022}\x{e2}]+', ' ', 'g')
         AS result
FROM feed_posts WHERE text IS NOT NULL
"""

STRIP_DIGITS_SQL = """
SELECT DISTINCT text, regexp_replace(text, '[0-9]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

STRIP_HASHTAGS_SQL = """
SELECT DISTINCT text, regexp_replace(text, '#[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS result
FROM feed_posts WHERE text IS NOT NULL
"""

CLEAN_POST_TEXT_SQL = rf"""
WITH s0 AS (SELECT DISTINCT text FROM feed_posts),
s1 AS (SELECT text, regexp_replace(coalesce(text, 'None'), 'http[^{_WS}]+', '', 'g') AS t FROM s0),
s2 AS (SELECT text, regexp_replace(t, 'bit[^\n]ly/[^{_WS}]+', '', 'g') AS t FROM s1),
s3 AS (SELECT text, trim(t, '[link]') AS t FROM s2),
s4 AS (SELECT text, regexp_replace(t, 'RT[{_WS}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS t FROM s3),
s5 AS (SELECT text, regexp_replace(t, '@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS t FROM s4),
s6 AS (SELECT text, regexp_replace(t, '[\x21\x22\x24-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e\x{{2022}}\x{{e2}}]+',
                                   ' ', 'g') AS t FROM s5),
s7 AS (SELECT text, regexp_replace(t, '[0-9]+', '', 'g') AS t FROM s6),
s8 AS (SELECT text, regexp_replace(t, '#[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS t FROM s7)
SELECT text, t AS processed_text FROM s8
"""

RULE_MATCH_RATES_DAILY_SQL = r"""
WITH f AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
         coalesce(lang = 'en' AND text IS NOT NULL
           AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukraine([^\p{L}\p{N}_]|$)')
           AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukrainewar([^\p{L}\p{N}_]|$)'),
           false) AS m,
         coalesce(starts_with(text, 'RT @'), false) AS rt
  FROM feed_posts)
SELECT day, count(*) AS rows, CAST(sum(CAST(m AS INT)) AS BIGINT) AS matched,
       CAST(sum(CAST(rt AS INT)) AS BIGINT) AS retweets,
       CAST(sum(CAST(m AND NOT rt AS INT)) AS BIGINT) AS selected
FROM f GROUP BY day
"""

HASHTAG_COUNTS_SQL = r"""
WITH t AS (
  SELECT id, unnest(regexp_extract_all(text, '(^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 2)) AS tag
  FROM feed_posts)
SELECT lower(tag) AS tag, count(DISTINCT id) AS posts FROM t GROUP BY lower(tag)
"""

MENTION_COUNTS_SQL = r"""
WITH m AS (
  SELECT DISTINCT id, lower(h) AS handle FROM (
    SELECT id, unnest(regexp_extract_all(text, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2)) AS h
    FROM feed_posts)),
p AS (SELECT handle, count(*) AS posts FROM m GROUP BY handle),
r AS (
  SELECT h.handle, count(DISTINCT f.id) AS retweets
  FROM (SELECT DISTINCT handle FROM m) h
  JOIN feed_posts f ON starts_with(lower(f.text), 'rt @' || h.handle)
  GROUP BY h.handle)
SELECT p.handle, p.posts, coalesce(r.retweets, 0) AS retweets
FROM p LEFT JOIN r USING (handle)
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 86400000000) AS late,
       max(epoch_us(received_at) - epoch_us(created_at)) / 3600000000.0 AS max_delay_hours
FROM feed_posts WHERE created_at IS NOT NULL GROUP BY 1
"""

TOP_AUTHORS_BY_VOLUME_SQL = r"""
WITH s AS (
  SELECT DISTINCT author_id, id FROM feed_posts
  WHERE lang = 'en' AND text IS NOT NULL AND author_id IS NOT NULL
    AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukraine([^\p{L}\p{N}_]|$)')
    AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])ukrainewar([^\p{L}\p{N}_]|$)')
    AND NOT starts_with(text, 'RT @')),
a AS (SELECT author_id, count(*) AS posts FROM s GROUP BY author_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, author_id) AS INTEGER) AS rank, author_id, posts,
       posts / (SELECT count(DISTINCT id) FROM s) AS share
FROM a ORDER BY posts DESC, author_id LIMIT 20
"""
