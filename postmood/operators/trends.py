"""Terms whose use rises: each day's share of posts against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.dates import parse_created_at, utc_day
from postmood.operators.terms import ALL_DIGITS, stop_set, text_counts, words
from postmood.operators.topk import top_k_per_group

BASELINE_DAYS = 7
RISING_TERMS = 10


def trending_terms(posts: DataFrame, stopwords: DataFrame, k: int = RISING_TERMS, days: int = BASELINE_DAYS,
                   text_col: str = "processed_text") -> DataFrame:
    """The k terms of each day whose share of posts rose most against the ``days`` dates before.

    A share is the posts with the term over all posts of the period, so a date on
    which nobody used the term lowers its baseline.  Days without any post in
    the baseline are left out.  Ties go to the smaller term.
    """
    day = utc_day(parse_created_at("created_at"))
    dated = text_counts(posts.withColumn("day", day).where("day IS NOT NULL"), text_col, ["day"])
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-days, -1)  # one row per day
    totals = dated.groupBy("day").agg(F.sum("_rows").alias("_all")).withColumn("_all_before", F.sum("_all").over(before))
    used = F.array_distinct(F.transform(words(F.col("_text")), F.lower))
    counts = (dated.select("day", "_rows", F.explode(used).alias("term")).where(~F.col("term").rlike(ALL_DIGITS))
              .join(stop_set(stopwords), F.col("term") == F.col("_stop"), "left_anti")
              .groupBy("day", "term").agg(F.sum("_rows").alias("n")))
    before = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier = F.coalesce(F.sum("n").over(before), F.lit(0))
    rise = F.round(F.col("n") / F.col("_all") - F.col("_before") / F.col("_all_before"), 6)
    rising = (counts.withColumn("_before", earlier).join(F.broadcast(totals.where("_all_before IS NOT NULL")), "day")
              .select("day", "term", "n", rise.alias("rise")))
    return top_k_per_group(rising, ["day"], [F.desc("rise"), F.asc("term")], k).select("day", "term", "n", "rise")
