"""Agreed labels that trust careful raters more than careless ones.

After Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the
EM Algorithm" (1979): the labels' probabilities tell how often each rater gives
which label for which true one, and these chances in turn weigh the ratings.

Every step is a partially aggregated sum over the ratings, so neither a post with very
many raters nor a very busy rater is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.operators.materialize import checkpointed
from postmood.operators.ratings import ORDERED_LABELS, kept_ratings

ROUNDS = 20
#: Raters whose chances are broadcast, at most; every round sends them anew.
BROADCAST_RATERS = 10_000
DECIMALS = 6
_INDEX = range(len(ORDERED_LABELS))


def _each(column) -> list[Column]:
    """``column(a)`` for every label, as the columns p0, p1, ..."""
    return [column(a).alias(f"p{a}") for a in _INDEX]


def _first_probabilities(kept: DataFrame) -> DataFrame:
    """Per post, the share of its raters who gave each label."""
    return kept.groupBy("post_id").agg(F.count(F.lit(1)).alias("raters"),
                                       *_each(lambda a: F.avg((F.col("given") == a).cast("double"))))


def _chances(kept: DataFrame, posts: DataFrame) -> DataFrame:
    """Per rater: ``chance[given][true]``, and its part of each label's frequency over all posts."""
    # A broadcast would pass the posts through the driver in every round.
    rated = kept.join(posts.hint("merge"), "post_id")
    sums = rated.groupBy("annotator_id").agg(
        *[F.sum(F.when(F.col("given") == b, F.col(f"p{a}")).otherwise(0.0)).alias(f"s{a}{b}") for a in _INDEX for b in _INDEX],
        *_each(lambda a: F.sum(F.col(f"p{a}") / F.col("raters"))))
    all_given = [sum((F.col(f"s{a}{b}") for b in _INDEX), F.lit(0.0)) for a in _INDEX]
    chance = F.array(*[F.array(*[(F.col(f"s{a}{b}") + 1) / (all_given[a] + len(ORDERED_LABELS)) for a in _INDEX])
                       for b in _INDEX])
    return sums.select("annotator_id", chance.alias("chance"), *_each(lambda a: F.col(f"p{a}")))


def _probabilities(kept: DataFrame, chances: DataFrame) -> DataFrame:
    """Per post, each label's probability given its raters' chances."""
    *frequency, raters = chances.agg(*_each(lambda a: F.sum(f"p{a}")), F.count(F.lit(1))).first()
    chances = chances.select("annotator_id", "chance")
    weighed = kept.join(F.broadcast(chances) if raters <= BROADCAST_RATERS else chances.hint("merge"), "annotator_id")
    logs = weighed.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("raters"),
        *_each(lambda a: F.sum(F.log(F.get(F.get("chance", F.col("given")), F.lit(a))))))
    # Labels that nobody gives stay impossible; the others are compared with the likeliest.
    possible = [a for a in _INDEX if frequency[a]]
    highest = F.array_max(F.array(*[F.col(f"p{a}") for a in possible]))
    weights = [F.exp(F.col(f"p{a}") - highest) * frequency[a] if a in possible else F.lit(0.0) for a in _INDEX]
    return logs.select("post_id", "raters", *_each(lambda a: weights[a] / sum(weights, F.lit(0.0))))


def reliability_weighted_labels(ratings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Labels per post, and each rater's chance of giving a label for a true one.

    The first table has ``post_id``, ``label`` (the likeliest; ties at six decimals go to
    the alphabetically first), ``probability`` and ``raters``; the second ``annotator_id``,
    ``true_label``, ``given_label`` and ``chance``.
    """
    given = F.array_position(F.array(*map(F.lit, ORDERED_LABELS)), F.col("label")) - 1
    kept = checkpointed(kept_ratings(ratings).select("post_id", "annotator_id", given.cast("int").alias("given")))
    names = ["annotator_id", "true_label", "given_label", "chance"]
    if kept.isEmpty():
        empty = kept.sparkSession.createDataFrame([], "post_id long, label string, probability double, raters long")
        return empty, kept.sparkSession.createDataFrame([], "annotator_id string, true_label string, given_label string, chance double")
    posts = _first_probabilities(kept)
    for _ in range(rounds):
        chances = checkpointed(_chances(kept, posts))
        posts = _probabilities(kept, chances)
    rounded = [F.round(f"p{a}", DECIMALS) for a in _INDEX]
    best = F.array_position(F.array(*rounded), F.greatest(*rounded)).cast("int") - 1
    labels = posts.select("post_id", F.get(F.array(*map(F.lit, ORDERED_LABELS)), best).alias("label"),
                          F.get(F.array(*[F.col(f"p{a}") for a in _INDEX]), best).alias("probability"), "raters")
    table = F.array(*[F.struct(F.lit(ORDERED_LABELS[a]).alias(names[1]), F.lit(ORDERED_LABELS[b]).alias(names[2]),
                               F.get(F.get("chance", F.lit(b)), F.lit(a)).alias(names[3])) for a in _INDEX for b in _INDEX])
    return labels, chances.select("annotator_id", F.inline(table))
