"""Word and phrase statistics of cleaned text: the data behind the word cloud.

Words are maximal runs that start with a Unicode letter, digit or
underscore and continue with those or an apostrophe.  A trailing "'s" is
removed; all-digit words and stop words are dropped.  Words are grouped by
lower-case form, and a group ending in 's' (not 'ss') merges into the group
without the 's' when that exists.  A group reports its most frequent
spelling (ties: code-point order).

Two-word phrases are adjacent words of one text, folded the same way, and
scored by Dunning's log-likelihood ratio ("Accurate Methods for the
Statistics of Surprise and Coincidence", 1993); pairs above the threshold
become phrases whose count is taken away from their words.

Scale: words are counted per (group, spelling) with map-side partial
aggregation before any join, and pairs are counted per distinct word pair
before they are mapped to groups, so the joins run on vocabulary-sized
tables rather than on every occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.operators.lookup import bounded_broadcast
from postmood.operators.materialize import checkpointed
from postmood.operators.reports import WEIGHT
from postmood.operators.topk import top_k_per_group

WORD = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
POSSESSIVE = r"'[sS]$"
ALL_DIGITS = r"^\p{Nd}+$"
COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 200
TOP_TERMS_PER_LABEL = 50
#: Items that a frequent-item sketch tracks (its error is about 3 in that many), and spellings read from one.
SKETCH_ITEMS, SKETCH_SPELLINGS = 20_000, 10_000
_FLOOR = 1e-10


def words(text: Column) -> Column:
    """Words of a text, trailing "'s" removed, empty results dropped."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return F.filter(F.transform(found, lambda w: F.regexp_replace(w, POSSESSIVE, "")),
                    lambda w: w != F.lit(""))


def stop_set(stopwords: DataFrame) -> DataFrame:
    """Lower-case stop words, to be left out by an anti-join."""
    return bounded_broadcast(stopwords.select(F.lower("token").alias("_stop")).distinct())


def text_counts(texts: DataFrame, text_col: str = "processed_text",
                by: Sequence[str] = (), reused: bool = False) -> DataFrame:
    """Rows per distinct (by..., text): repeated texts are counted once with a weight.

    Statistics that read the texts more than once set ``reused``; only then are
    they written to the checkpoint folder.
    """
    weight = F.col(WEIGHT) if WEIGHT in texts.columns else F.lit(1)
    counted = texts.groupBy(*by, F.col(text_col).alias("_text")).agg(
        F.sum(weight).cast("long").alias("_rows"))
    return checkpointed(counted) if reused else counted


def spelling_counts(counts: DataFrame, stopwords: DataFrame,
                    by: Sequence[str] = ()) -> DataFrame:
    """Counts per (by..., lower-case word, spelling), stop words and digits removed."""
    occurrences = counts.select(*by, "_rows", F.explode(words(F.col("_text"))).alias("spelling"))
    occurrences = (occurrences.withColumn("word", F.lower("spelling"))
                   .where(~F.col("word").rlike(ALL_DIGITS)))
    kept = occurrences.join(stop_set(stopwords), F.col("word") == F.col("_stop"), "left_anti")
    return kept.groupBy(*by, "word", "spelling").agg(F.sum("_rows").alias("n"))


def plural_targets(spellings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each lower-case word to its group: (by..., word, group)."""
    groups = spellings.select(*by, "word").distinct()
    singular = F.when(F.col("word").endswith("s") & ~F.col("word").endswith("ss"),
                      F.expr("substring(word, 1, length(word) - 1)"))
    candidates = groups.withColumn("_single", singular)
    existing = groups.select(*by, F.col("word").alias("_single"))
    joined = candidates.join(existing, list(by) + ["_single"], "left_semi")
    merged = joined.select(*by, "word", F.col("_single").alias("group"))
    return (groups.join(merged, list(by) + ["word"], "left")
            .select(*by, "word", F.coalesce("group", "word").alias("group")))


def word_groups(counts: DataFrame, stopwords: DataFrame,
                by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Word counts per group with the reported spelling, and the word->group map.

    ``counts`` is the output of ``text_counts``.  Both results are
    vocabulary-sized and reused several times by the phrase statistics, so
    they are materialised once.
    """
    spellings = checkpointed(spelling_counts(counts, stopwords, by))
    targets = checkpointed(plural_targets(spellings, by))
    per_spelling = (spellings.join(targets, list(by) + ["word"])
                    .groupBy(*by, "group", "spelling").agg(F.sum("n").alias("n")))
    grouped = per_spelling.groupBy(*by, "group").agg(
        F.sum("n").alias("n"),
        F.min_by("spelling", F.struct((-F.col("n")).alias("m"), F.col("spelling"))).alias("term"))
    return checkpointed(grouped), targets


def word_counts(texts: DataFrame, stopwords: DataFrame, text_col: str = "processed_text") -> DataFrame:
    grouped, _ = word_groups(text_counts(texts, text_col), stopwords)
    return grouped.select("term", F.col("n").cast("long").alias("n"))


def term_counts_by_label(texts: DataFrame, stopwords: DataFrame, k: int = TOP_TERMS_PER_LABEL,
                         text_col: str = "processed_text") -> DataFrame:
    """Word counts within each label; the k most frequent terms per label."""
    grouped, _ = word_groups(text_counts(texts, text_col, ["sentiment"]), stopwords, ["sentiment"])
    counts = grouped.select("sentiment", "term", F.col("n").cast("long").alias("n"))
    top = top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("term")], k)
    return top.select("sentiment", "term", "n")


def _log_likelihood(k: Column, n: Column, x: Column) -> Column:
    return (k * F.log(F.greatest(x, F.lit(_FLOOR)))
            + (n - k) * F.log(F.greatest(1 - x, F.lit(_FLOOR))))


def pair_score(c12: Column, c1: Column, c2: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio of a word pair; 0 when a word count reaches N."""
    p = c2 / total
    p1 = c12 / c1
    p2 = (c2 - c12) / (total - c1)
    score = -2 * (_log_likelihood(c12, c1, p) + _log_likelihood(c2 - c12, total - c1, p)
                  - _log_likelihood(c12, c1, p1) - _log_likelihood(c2 - c12, total - c1, p2))
    return F.when((c1 == total) | (c2 == total), F.lit(0.0)).otherwise(score)


def collocations(texts: DataFrame, stopwords: DataFrame, threshold: float = COLLOCATION_THRESHOLD,
                 text_col: str = "processed_text", counts: DataFrame | None = None,
                 groups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Adjacent word pairs scoring above the threshold: (term, n, score, ga, gb)."""
    counts = text_counts(texts, text_col, reused=True) if counts is None else counts
    grouped, targets = word_groups(counts, stopwords) if groups is None else groups
    ws = F.transform(words(F.col("_text")), F.lower)
    nxt = F.slice(F.col("_w"), 2, F.size("_w"))
    pairs = (counts.select("_rows", ws.alias("_w"))
             .select("_rows", F.explode(F.zip_with(F.col("_w"), nxt, lambda a, b: F.struct(
                 a.alias("a"), b.alias("b")))).alias("_p"))
             .select("_rows", "_p.a", "_p.b")
             .where(F.col("b").isNotNull()))
    # Stop words are in most pairs: those go before anything is counted or shuffled.
    for side in ("a", "b"):
        pairs = pairs.join(stop_set(stopwords), F.col(side) == F.col("_stop"), "left_anti")
    pair_counts = pairs.groupBy("a", "b").agg(F.sum("_rows").alias("c"))
    # Pairs with an all-digit word have no group and drop out here.
    mapped = (pair_counts
              .join(targets.select(F.col("word").alias("a"), F.col("group").alias("ga")), "a")
              .join(targets.select(F.col("word").alias("b"), F.col("group").alias("gb")), "b")
              .groupBy("ga", "gb").agg(F.sum("c").alias("c12")))
    total = grouped.agg(F.sum("n").alias("_total"))
    g1 = grouped.select(F.col("group").alias("ga"), F.col("n").alias("c1"), F.col("term").alias("t1"))
    g2 = grouped.select(F.col("group").alias("gb"), F.col("n").alias("c2"), F.col("term").alias("t2"))
    n_total = total.scalar().cast("double")
    scored = (mapped.join(g1, "ga").join(g2, "gb")
              .withColumn("score", pair_score(F.col("c12").cast("double"), F.col("c1").cast("double"),
                                              F.col("c2").cast("double"), n_total)))
    return (scored.where(F.col("score") > threshold)
            .select(F.concat_ws(" ", "t1", "t2").alias("term"), F.col("c12").cast("long").alias("n"),
                    "score", "ga", "gb"))


def top_terms(texts: DataFrame, stopwords: DataFrame, k: int = TOP_TERMS,
              threshold: float = COLLOCATION_THRESHOLD, text_col: str = "processed_text") -> DataFrame:
    """The k most frequent words and phrases, weighted by the top count."""
    counts = text_counts(texts, text_col, reused=True)
    groups = word_groups(counts, stopwords)
    grouped = groups[0]
    phrases = collocations(texts, stopwords, threshold, text_col, counts=counts, groups=groups)
    used = phrases.select(F.explode(F.array_distinct(F.array("ga", "gb"))).alias("group"), "n").groupBy("group").agg(
        F.sum("n").alias("_used"))
    singles = (grouped.join(used, "group", "left")
               .select("term", (F.col("n") - F.coalesce("_used", F.lit(0))).alias("n"))
               .where(F.col("n") > 0))
    candidates = singles.unionByName(phrases.select("term", "n"))
    top = candidates.orderBy(F.desc("n"), F.asc("term")).limit(k)
    return top.select("term", F.col("n").cast("long").alias("n"),
                      (F.col("n") / top.agg(F.max("n")).scalar()).alias("weight"))


def approx_top_terms(texts: DataFrame, stopwords: DataFrame, k: int = TOP_TERMS,
                     text_col: str = "processed_text") -> DataFrame:
    """The k most frequent word groups with estimated counts, from one pass over the texts.

    Two frequent-item sketches of fixed size count the groups and their spellings;
    tasks keep one of each, and Spark merges them.  A count is wrong by less than a
    thousandth of all words.  A group without any frequent spelling is reported in
    its folded form.
    """
    spelling = F.explode(words(F.col(text_col))).alias("spelling")
    found = texts.select(spelling).withColumn("word", F.lower("spelling")).where(~F.col("word").rlike(ALL_DIGITS))
    kept = found.join(stop_set(stopwords), F.col("word") == F.col("_stop"), "left_anti")
    # A plural and its singular share this form, and no other words do.
    folded = kept.select("spelling", F.regexp_replace("word", "(?<=[^s])s$", "").alias("word"))
    sketch = lambda of, count: F.expr(f"approx_top_k({of}, {count}, {SKETCH_ITEMS})")
    top = checkpointed(folded.agg(sketch("word", k).alias("groups"), sketch("spelling", SKETCH_SPELLINGS).alias("spellings")))
    form = F.regexp_replace(F.lower("s.item"), "(?<=[^s])s$", "")
    spelled = (top.select(F.explode("spellings").alias("s")).groupBy(form.alias("word"))
               .agg(F.min_by("s.item", F.struct(-F.col("s.count"), F.col("s.item"))).alias("spelling")))
    groups = top.select(F.explode("groups").alias("g")).select(F.col("g.item").alias("word"), F.col("g.count").alias("n"))
    return groups.join(spelled, "word", "left").select(F.coalesce("spelling", "word").alias("term"), "n")
