"""Schemas of the landed tables and of the post shapes the pipeline produces.

Reading with explicit schemas keeps batch and streaming reads identical and
lets Parquet prune to the declared columns.
"""

from pyspark.sql import types as T

# The landed feed: one row per delivery of a post.
FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# The landed message topic, in the column layout of a message-broker source.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Human ratings of feed posts.
RATING = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("annotator_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("ratings", T.ArrayType(T.IntegerType())),
])

WORD_ROLES = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

EMOJI_NAMES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("description", T.StringType()),
])

IDIOMS = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

STOPWORDS = T.StructType([T.StructField("token", T.StringType())])

# The fields the scorer decodes from a message payload.  Every field is read
# as a string so that 19-digit ids keep every digit.
DECODED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
])

# An enriched post: the decoded fields plus the three derived columns.
ENRICHED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("processed_text", T.StringType()),
    T.StructField("polarity", T.FloatType()),
    T.StructField("sentiment", T.StringType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# As stored: the enriched row plus the store's own document id, which is the
# message coordinates "topic/partition/offset" and so is stable on replay.
STORED = T.StructType(ENRICHED.fields + [T.StructField("_id", T.StringType())])

TABLE_SCHEMAS = {
    "feed_posts": FEED,
    "topic_messages": MESSAGE,
    "rated_posts": RATING,
    "lexicon": LEXICON,
    "word_roles": WORD_ROLES,
    "emoji_names": EMOJI_NAMES,
    "idioms": IDIOMS,
    "stopwords": STOPWORDS,
}
