"""Lexicon-based compound sentiment score, as a distributed Spark job.

The score follows the rule-based method of Hutto and Gilbert, "VADER: A
Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014), with the word lists supplied as tables:

1. Each emoji symbol is replaced by its description between spaces.
2. The text is split on whitespace; ASCII punctuation is stripped from each
   token's ends unless two or fewer characters would remain.  Tokens are
   compared with the word lists in lower case.
3. A lexicon hit takes its valence.  If some but not all tokens are all
   capitals, a capitalised hit moves 0.733 away from zero.
4. For each of the three preceding tokens that is not itself a lexicon word,
   scaled 1, 0.95, 0.9 by distance: a booster or dampener adds its weight in
   the hit's direction; a negator, or a token containing "n't", multiplies
   the hit by -0.74.
5. Hits before the first 'but' are halved, hits after it multiplied by 1.5.
6. The sum ``s`` moves 0.292 away from zero per '!' (four at most), and the
   score is ``s / sqrt(s*s + 15)`` rounded to four decimals; 0 without hits.

Plan shape: the distinct texts are hash-partitioned once; tokens are
exploded with their three predecessors and annotated by broadcast joins
against the (size-checked) vocabulary; the per-text sum then reuses the
same partitioning, so scoring adds no shuffle beyond the distinct.  Only
hits (plus one row per text) travel past the first join.
"""

from __future__ import annotations

import json
import weakref
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import longest_of, one_of, split_whitespace
from postmood.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, collect_bounded
from postmood.operators.materialize import checkpointed
from postmood.sources.tables import WordLists

# Constants of the scoring rules.
CAPS_INCREMENT = 0.733
NEGATION_FACTOR = -0.74
DISTANCE_SCALES = (1.0, 0.95, 0.9)
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
CONTRAST_WORD = "but"
CONTRACTION_NEGATION = "n't"
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0
SCORE_DECIMALS = 4
ROLE_BOOSTER, ROLE_DAMPENER, ROLE_NEGATOR = "booster", "dampener", "negator"

# Python's string.punctuation: the ASCII punctuation stripped from token ends.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def strip_token_punctuation(token: Column) -> Column:
    """Strip ASCII punctuation from both ends unless <= 2 characters would remain."""
    stripped = F.btrim(token, F.lit(PUNCTUATION))
    return F.when(F.length(stripped) <= 2, token).otherwise(stripped)


def is_all_caps(token: Column) -> Column:
    """Python's str.isupper(): some cased character and all of them upper case."""
    return token.rlike(r"\p{Lu}") & ~token.rlike(r"[\p{Ll}\p{Lt}]")


def count_all_caps_tokens(text: Column, words: Column | None = None) -> Column:
    """Number of all-capitals whitespace tokens of a text, or of the ``words`` made of them.

    Each token is searched for a capital and for a small letter, so the cost is
    in proportion to its length.  Edge punctuation is uncased and needs no
    stripping.  A text whose capitals all have a small letter next holds no such
    token, and is not searched further.
    """
    words = split_whitespace(text) if words is None else words
    maybe = text.rlike(r"\p{Lu}(?![\p{Ll}\p{Lt}])")
    return F.when(~maybe, 0).otherwise(F.size(F.filter(words, is_all_caps)))


def tokens(text: Column) -> Column:
    """Whitespace tokens with edge punctuation stripped, where the text has any punctuation."""
    words = split_whitespace(text)
    return F.when(text.rlike(r"\p{Punct}"), F.transform(words, strip_token_punctuation)).otherwise(words)


def emoji_replacer(emoji_names: DataFrame):
    """Return a function replacing each emoji symbol with ' description '.

    Where symbols overlap, the leftmost and then the longest wins, so an emoji of
    several code points wins over a symbol it begins with.  The list goes into the
    expression as one pattern and one map from a symbol's first character to the
    symbols that begin with it; its size is checked like that of any lookup table.
    """
    rows = collect_bounded(
        emoji_names.select("symbol", "description")
        .where(F.col("symbol").isNotNull() & (F.length("symbol") > 0)), MAX_BROADCAST_ROWS)
    if not rows:
        return lambda c: c
    named = defaultdict(dict)
    for row in rows:
        named[row.symbol[0]][row.symbol] = f" {row.description or ''} "
    start = one_of(named)
    pieces = F.lit(rf"[^{start}]+|{longest_of(row.symbol for row in rows)}|{start}")
    names = F.from_json(F.lit(json.dumps(named)), "map<string,map<string,string>>")

    def spoken(piece: Column) -> Column:
        return F.coalesce(F.try_element_at(F.try_element_at(names, F.substring(piece, 1, 1)), piece), piece)

    def apply(c: Column) -> Column:
        found = F.transform(F.regexp_extract_all(c, pieces, F.lit(0)), spoken)
        return F.when(c.rlike(start), F.array_join(found, "")).otherwise(c)

    return apply


def vocabulary(lists: WordLists) -> DataFrame:
    """Lower-cased vocabulary: (w, valence, role, weight), one row per word."""
    lex = (lists.lexicon.select(F.lower("token").alias("w"), "valence")
           .where(F.col("w").isNotNull()).dropDuplicates(["w"]))
    roles = (lists.word_roles.select(F.lower("token").alias("w"), "role", "weight")
             .where(F.col("w").isNotNull()).dropDuplicates(["w"]))
    return lex.join(roles, "w", "full")


_PREPARED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def prepared_lists(lists: WordLists):
    """The broadcast-ready vocabulary and the emoji replacer of a set of word lists.

    The vocabulary is tiny; it is materialised once so the four broadcasts
    read a small file instead of re-running its joins.  Both are kept for
    as long as the ``lists`` object lives, so a stream scoring every
    micro-batch with the same lists prepares them once, not per batch.
    """
    hit = _PREPARED.get(lists)
    if hit is None:
        hit = (bounded_broadcast(checkpointed(vocabulary(lists))),
               emoji_replacer(lists.emoji_names))
        _PREPARED[lists] = hit
    return hit


def token_contributions(df: DataFrame, lists: WordLists, text_col: str = "text") -> DataFrame:
    """One row per lexicon hit of each distinct non-null text, plus one row per text.

    Columns: ``text_col``, ``pos`` (0-based token index), ``token`` (lower
    case), ``valence`` (lexicon value, null on placeholder rows),
    ``contribution`` (the adjusted valence that enters the sum, 0 on
    placeholder rows) and ``_bangs`` (the text's counted '!').
    """
    t = F.col(text_col)
    return keyed_contributions(df.select(t).where(t.isNotNull()).distinct(), lists, text_col, t)


def keyed_contributions(base: DataFrame, lists: WordLists, key_col: str, text: Column,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Contributions of ``text`` (an expression over ``base``) per unique ``key_col``.

    ``base`` must hold each key once.  Output rows keep ``key_col`` (and the
    ``carry`` columns), so the per-key sum that follows groups on the column
    the input is already partitioned by and needs no exchange.
    """
    vocab, replace_emoji = prepared_lists(lists)
    key = F.col(key_col)
    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
                    F.lit(MAX_EXCLAMATIONS))
    base = base.select(key, *carry, replace_emoji(text).alias("_prepared"), bangs.alias("_bangs"))
    base = base.select(key, *carry, "_bangs", tokens(F.col("_prepared")).alias("_toks"),
                       count_all_caps_tokens(F.col("_prepared")).alias("_caps"))
    base = base.select(key, *carry, "_toks", "_bangs", "_caps",
                       F.transform("_toks", F.lower).alias("_low"))
    n_caps = F.col("_caps")
    cap_diff = (n_caps > 0) & (n_caps < F.size("_toks"))
    contrast = F.array_position("_low", CONTRAST_WORD)
    low, pos = F.col("_low"), F.col("pos")
    exploded = (base.select(key, *carry, "_bangs", "_toks", "_low", cap_diff.alias("_cap_diff"),
                            contrast.alias("_but"), F.posexplode_outer("_low").alias("pos", "w0"))
                .select(key, *carry, "_bangs", "_cap_diff", "_but", "pos", "w0",
                        is_all_caps(F.get(F.col("_toks"), pos)).alias("caps0"),
                        F.get(low, pos - 1).alias("w1"), F.get(low, pos - 2).alias("w2"),
                        F.get(low, pos - 3).alias("w3")))

    # The same broadcast vocabulary serves all four lookups, so Spark builds
    # and ships it once (the four broadcast exchanges are reused).
    cols = list(exploded.columns)
    v0 = vocab.alias("v0")
    hits = (exploded.join(v0, F.col("w0") == F.col("v0.w"), "left")
            .select(*cols, F.col("v0.valence").alias("v0")))
    # Keep hits and one placeholder row per text, so texts without hits survive.
    hits = hits.where(F.col("v0").isNotNull() | F.col("pos").isNull() | (F.col("pos") == 0))
    for k in (1, 2, 3):
        cols = hits.columns
        vk = vocab.alias(f"vk{k}")
        hits = (hits.join(vk, F.col(f"w{k}") == F.col(f"vk{k}.w"), "left")
                .select(*cols, F.col(f"vk{k}.valence").alias(f"lex{k}"),
                        F.col(f"vk{k}.role").alias(f"role{k}"),
                        F.col(f"vk{k}.weight").alias(f"weight{k}")))

    v = F.col("v0")
    hits = hits.withColumn("_v", F.when(
        F.col("_cap_diff") & F.col("caps0") & v.isNotNull(),
        F.when(v > 0, v + CAPS_INCREMENT).otherwise(v - CAPS_INCREMENT)).otherwise(v))
    for k, scale in zip((1, 2, 3), DISTANCE_SCALES):
        cur = F.col("_v")
        word = F.col(f"w{k}")
        role = F.col(f"role{k}")
        not_lexicon = word.isNotNull() & F.col(f"lex{k}").isNull()
        step = F.coalesce(F.col(f"weight{k}"), F.lit(0.0)) * F.lit(scale)
        is_modifier = role.isin(ROLE_BOOSTER, ROLE_DAMPENER)
        boosted = F.when(not_lexicon & is_modifier,
                         cur + F.when(cur < 0, -step).otherwise(step)).otherwise(cur)
        hits = hits.withColumn("_v", boosted)
        cur = F.col("_v")
        negates = (role == F.lit(ROLE_NEGATOR)) | word.contains(CONTRACTION_NEGATION)
        hits = hits.withColumn("_v", F.when(not_lexicon & F.coalesce(negates, F.lit(False)),
                                            cur * F.lit(NEGATION_FACTOR)).otherwise(cur))
    but_index = F.col("_but") - 1
    factor = (F.when(F.col("_but") == 0, F.lit(1.0))
              .when(F.col("pos") < but_index, F.lit(BEFORE_CONTRAST))
              .when(F.col("pos") > but_index, F.lit(AFTER_CONTRAST))
              .otherwise(F.lit(1.0)))
    return hits.select(key, *carry, "_bangs", "pos", F.col("w0").alias("token"), F.col("v0").alias("valence"),
                       F.coalesce(F.col("_v") * factor, F.lit(0.0)).alias("contribution"))


def compound(sum_valence: Column, bangs: Column, more: Column | None = None) -> Column:
    """Normalise a valence sum into [-1, 1], after the emphasis of ``bangs`` '!' and ``more``."""
    emphasis = bangs * F.lit(EXCLAMATION_INCREMENT)
    emphasis = emphasis if more is None else emphasis + more
    s = (F.when(sum_valence > 0, sum_valence + emphasis)
         .when(sum_valence < 0, sum_valence - emphasis).otherwise(sum_valence))
    score = F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), SCORE_DECIMALS)
    return F.when(F.coalesce(sum_valence, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(score)


def score_texts(df: DataFrame, lists: WordLists, text_col: str = "text",
                out_col: str = "polarity") -> DataFrame:
    """Score each distinct non-null value of ``text_col``.

    Returns ``(text_col, out_col)`` with the compound score as a double.
    The per-text sum groups on the column the distinct already partitioned
    by, so Spark plans it without another exchange.
    """
    return sum_contributions(token_contributions(df, lists, text_col), text_col, out_col)


def sum_contributions(contributions: DataFrame, key_col: str, out_col: str,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the compound score of its summed contributions."""
    sums = contributions.groupBy(key_col, *carry, "_bangs").agg(F.sum("contribution").alias("_s"))
    return sums.select(F.col(key_col), *carry,
                       compound(F.col("_s"), F.col("_bangs")).alias(out_col))


def score_by_key(base: DataFrame, lists: WordLists, key_col: str, text: Column,
                 out_col: str = "polarity", carry: tuple[str, ...] = ()) -> DataFrame:
    """Compound score of ``text`` for each unique ``key_col`` of ``base``."""
    return sum_contributions(keyed_contributions(base, lists, key_col, text, carry), key_col,
                             out_col, carry)
