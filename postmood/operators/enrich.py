"""Decoding messages and enriching posts with cleaned text, score and label.

Enrichment scores each distinct cleaned text once and joins the score back:
repeated texts (deliveries, retweets, the placeholder of malformed messages)
cost one scoring, and the join back reuses the partitioning of the distinct
side.  Rows are never keyed on the post id, which can be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import label_sentiment
from postmood.functions.payload import decode_payload
from postmood.functions.text import MISSING_TEXT, clean_text
from postmood.operators.materialize import checkpointed
from postmood.operators.scoring import score_by_key
from postmood.schemas import ENRICHED_COLUMNS
from postmood.sources.tables import WordLists

# The topic the enrich job subscribes to.
POST_TOPIC = "social_posts"
MESSAGE_KEY = ["topic", "partition", "offset"]
# What makes a landed message distinct: without an offset, its key names its file and row.
MESSAGE_IDENTITY = [*MESSAGE_KEY, "origin"]


def distinct_messages(messages: DataFrame, topic: str | None = POST_TOPIC) -> DataFrame:
    """Messages of one topic (all topics when None), landed copies counted once.

    Rows equal in (topic, partition, offset) are whole copies, so a plain
    ``distinct`` removes them; unlike keeping the first row per key, it runs
    as a hash aggregation (no sort of every message).
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == F.lit(topic))
    return messages.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded payload fields id, created_at and text (all strings)."""
    return (messages.withColumn("_post", decode_payload("value"))
            .withColumn("id", F.col("_post.id"))
            .withColumn("created_at", F.col("_post.created_at"))
            .withColumn("text", F.col("_post.text"))
            .drop("_post"))


def message_origin() -> Column:
    """File and row of a message that carries no broker offset, else null."""
    return F.when(F.col("offset").isNull(), F.col("key").cast("string"))


def store_id(topic="topic", partition="partition", offset="offset"):
    """The store's document id: 'topic/partition/offset', or topic, file and row without an offset."""
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"),
                       F.col(offset).cast("string"), message_origin())


def text_key(text: Column) -> Column:
    """Join key of a text: a null text cleans exactly like the text 'None'."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def text_enrichment(df: DataFrame, lists: WordLists, text_col: str = "text",
                    counted: str | None = None) -> DataFrame:
    """Per distinct text key: (_key, processed_text, polarity, sentiment).

    Cleaning and scoring run once per distinct text, after the shuffle that
    de-duplicates the texts, so they are spread over all tasks.  The key is
    ``text_key(text)``; joining rows back on it needs no null-safe keys, so
    the scored side keeps the partitioning of its de-duplication.  ``counted``
    names a column, put after the key, for the number of rows with the text.
    """
    keys = df.select(text_key(F.col(text_col)).alias("_key"))
    texts = keys.groupBy("_key").agg(F.count(F.lit(1)).alias(counted)) if counted else keys.distinct()
    carry = (*texts.columns[1:], "processed_text")
    scored = score_by_key(texts.withColumn("processed_text", clean_text(F.col("_key"))), lists,
                          "_key", F.col("processed_text"), "_score", carry=carry)
    polarity = F.coalesce(F.col("_score"), F.lit(0.0)).cast("float")
    return scored.select("_key", *carry, polarity.alias("polarity"),
                         label_sentiment(polarity).alias("sentiment"))


def enriched_counts(df: DataFrame, lists: WordLists, by: dict[str, Column],
                    text_col: str = "text") -> DataFrame:
    """Rows counted per (by..., text), each with the text's cleaned form, score and label.

    For reports that only aggregate, this replaces one enriched row per
    input row: rows are first counted per group and text (map-side partial
    counts), the distinct texts are scored, and the scores are joined to the
    counts rather than to every row.  The counts are written once, since both
    uses would otherwise read and decode the whole input.  Without groups there
    is one count per text, which goes through the scoring with it.
    """
    if not by:
        return text_enrichment(df, lists, text_col, counted="n").drop("_key")
    keyed = df.select(*[c.alias(name) for name, c in by.items()],
                      text_key(F.col(text_col)).alias("_key"))
    counts = checkpointed(keyed.groupBy(*by.keys(), "_key").agg(F.count(F.lit(1)).alias("n")))
    labels = text_enrichment(counts, lists, "_key")
    return counts.join(labels, "_key").drop("_key")


def enrich(df: DataFrame, lists: WordLists, text_col: str = "text") -> DataFrame:
    """Append processed_text, polarity (32-bit) and sentiment; one row out per row in."""
    labels = text_enrichment(df, lists, text_col)
    keyed = df.withColumn("_key", text_key(F.col(text_col)))
    return keyed.join(labels, "_key", "left").drop("_key")


def enrich_messages(messages: DataFrame, lists: WordLists, topic: str | None = POST_TOPIC,
                    keep_id: bool = True, copies: bool = True) -> DataFrame:
    """The enriched rows of the message topic: decode, clean, score, label.

    ``copies`` says whether landed copies may remain in ``messages``; a stream
    that has removed them already saves the shuffle.

    Malformed messages stay as rows with null fields, cleaned text 'None',
    score 0 and label 'Neutral'.  With ``keep_id`` the store id ``_id`` is
    kept next to the six enriched columns.
    """
    decoded = decode_messages(distinct_messages(messages, topic) if copies else messages)
    enriched = enrich(decoded, lists)
    cols = ENRICHED_COLUMNS + (["_id"] if keep_id else [])
    return enriched.withColumn("_id", store_id()).select(*cols)
