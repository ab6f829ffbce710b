"""Text cleaning as native column expressions.

``clean_text`` reproduces the scorer's cleaner step by step.  The cleaner is
deliberately lossy and its step order is part of the result: trimming the
characters of ``[link]`` eats real letters (``kill`` becomes empty), blanking
punctuation turns ``don't`` into ``don t`` before scoring, and hashtags are
removed only after digits and punctuation are gone (``#stop_war`` leaves
``war``).  Callers who want gentler cleaning can compose the single steps.

All steps are ``regexp_replace``/``btrim`` expressions, so they run inside
whole-stage code generation with no Python in the plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it.  Java's \s covers ASCII
# only, so a link followed by a no-break space would otherwise swallow the
# next word.
WHITESPACE = (r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# The cleaner's patterns, in the order they are applied.
URL = rf"http[^{WHITESPACE}]+"
SHORT_LINK = rf"bit[^\n]ly/[^{WHITESPACE}]+"
LINK_MARKER_CHARS = "[link]"
RETWEET_TAG = rf"RT[{WHITESPACE}]@[A-Za-z][A-Za-z0-9_-]+"
MENTION = r"@[A-Za-z][A-Za-z0-9_-]+"
# ASCII punctuation except '#' and backslash, plus the bullet and 'â'.
PUNCTUATION_RUN = r"[\x21\x22\x24-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e\x{2022}\x{e2}]+"
DIGITS = r"[0-9]+"
HASHTAG = r"#[A-Za-z][A-Za-z0-9_-]+"

# The placeholder a missing text becomes before cleaning.
MISSING_TEXT = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete 'http' and the non-whitespace run after it, even inside a word."""
    return F.regexp_replace(_col(c), URL, "")


def strip_short_links(c: Column | str) -> Column:
    """Delete 'bit?ly/...' links, where '?' is any character but a line break."""
    return F.regexp_replace(_col(c), SHORT_LINK, "")


def trim_link_chars(c: Column | str) -> Column:
    """Trim the characters '[', 'l', 'i', 'n', 'k', ']' from both ends."""
    return F.btrim(_col(c), F.lit(LINK_MARKER_CHARS))


def strip_retweet_tags(c: Column | str) -> Column:
    """Delete 'RT', one whitespace character, '@' and a handle, anywhere."""
    return F.regexp_replace(_col(c), RETWEET_TAG, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete '@' and a handle of an ASCII letter and one or more handle characters."""
    return F.regexp_replace(_col(c), MENTION, "")


def blank_punctuation(c: Column | str) -> Column:
    """Replace each run of ASCII punctuation (not '#' or backslash), '•' or 'â' by a space."""
    return F.regexp_replace(_col(c), PUNCTUATION_RUN, " ")


def strip_digits(c: Column | str) -> Column:
    """Delete ASCII digits, joining the characters on either side."""
    return F.regexp_replace(_col(c), DIGITS, "")


def strip_hashtags(c: Column | str) -> Column:
    """Delete '#' and a handle-shaped word after it."""
    return F.regexp_replace(_col(c), HASHTAG, "")


def clean_text(c: Column | str) -> Column:
    """The full cleaner: null becomes 'None', then every step above in order."""
    out = F.coalesce(_col(c), F.lit(MISSING_TEXT))
    for step in (strip_urls, strip_short_links, trim_link_chars, strip_retweet_tags,
                 strip_mentions, blank_punctuation, strip_digits, strip_hashtags):
        out = step(out)
    return out


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of whitespace into non-empty tokens (like Python's str.split())."""
    return F.filter(F.split(_col(c), f"[{WHITESPACE}]+"), lambda t: t != F.lit(""))


def one_of(characters: Iterable[str]) -> str:
    """Character class of some characters.

    A search tries the members of a class one after another.  So each half of a
    long class comes with its span, and a character outside is told by that alone.
    """
    characters = sorted(set(characters))
    if len(characters) < 5:
        return f"[{''.join(map(re.escape, characters))}]"
    span, middle = f"{re.escape(characters[0])}-{re.escape(characters[-1])}", len(characters) // 2
    return f"[{span}&&[{one_of(characters[:middle])}{one_of(characters[middle:])}]]"


def longest_of(words: Iterable[str]) -> str:
    """Pattern that matches the longest of some words that fits.

    Words that begin alike share that part of the pattern, so a search tries few
    branches at each place, however long the list is.
    """
    branches = []
    for _, alike in groupby(sorted(set(words) - {""}), key=lambda word: word[0]):
        alike = list(alike)
        start = commonprefix(alike)
        longer = [word[len(start):] for word in alike if word != start]
        more = longest_of(longer) if longer else ""
        branches.append(re.escape(start) + (f"{more}?" if more and start in alike else more))
    return f"(?:{'|'.join(branches)})"
