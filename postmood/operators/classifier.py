"""A sentiment classifier learned from human majority labels (Spark ML).

Naive Bayes over the words of the text, emoji and the signs '!' and '?'
included.  It needs no word list, so it also judges posts in languages that the
lexicon doesn't know.  Only words that a small share of the posts holds count:
rarer ones say little, and the model stays small whatever the number of posts.

Training, saving, loading and prediction are Spark ML stages, so the model
labels any number of posts in parallel.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.operators.materialize import checkpointed

#: Share of the posts that must hold a word before it counts.
MIN_SHARE = 0.002
#: A word, or a single sign that carries mood: '!', '?' or a symbol such as an emoji.
MOOD_TOKEN = r"[\p{L}\p{M}\p{N}_']+|[!?]|\p{S}"


def mood_tokens(text: Column) -> Column:
    """Lower-case words and telling signs of a text, after an empty one that every text has."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(MOOD_TOKEN), F.lit(0))
    return F.concat(F.array(F.lit("")), F.transform(found, F.lower))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on posts with columns (text, label)."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    words = CountVectorizer(inputCol="tokens", outputCol="features", minDF=MIN_SHARE, binary=True)
    bayes = NaiveBayes(labelCol="label_index", predictionCol="_prediction")
    # Every stage reads the training posts; they are prepared once.
    posts = checkpointed(labelled.select("label", mood_tokens(F.col("text")).alias("tokens")))
    fitted = Pipeline(stages=[indexer, words, bayes]).fit(posts)
    decoder = IndexToString(inputCol="_prediction", outputCol="predicted", labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages[1:], decoder])


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted`` to posts with a ``text`` column."""
    return model.transform(posts.withColumn("tokens", mood_tokens(F.col("text"))))


def save(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
