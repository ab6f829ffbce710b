"""Plain-Python versions of the scorer and word statistics, used as test oracles.

They follow the written rules one text at a time, with no Spark, so the
distributed versions can be checked against them on whole tables.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

CAPS, NEGATION, SCALES = 0.733, -0.74, (1.0, 0.95, 0.9)


def score(text: str, lexicon: dict, roles: dict, emoji: dict) -> float:
    for symbol in sorted(emoji, key=lambda s: (-len(s), s)):
        text = text.replace(symbol, f" {emoji[symbol]} ")
    toks = []
    for raw in text.split():
        stripped = raw.strip(string.punctuation)
        toks.append(raw if len(stripped) <= 2 else stripped)
    low = [t.lower() for t in toks]
    caps = sum(1 for t in toks if t.isupper())
    cap_diff = 0 < caps < len(toks)
    but = low.index("but") if "but" in low else -1
    total = 0.0
    for i, word in enumerate(low):
        if word not in lexicon:
            continue
        v = lexicon[word]
        if cap_diff and toks[i].isupper():
            v = v + CAPS if v > 0 else v - CAPS
        for d, scale in zip((1, 2, 3), SCALES):
            j = i - d
            if j < 0:
                break
            prev = low[j]
            if prev in lexicon:
                continue
            role, weight = roles.get(prev, (None, None))
            if role in ("booster", "dampener"):
                step = (weight or 0.0) * scale
                v = v - step if v < 0 else v + step
            if role == "negator" or "n't" in prev:
                v *= NEGATION
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        total += v
    if total == 0:
        return 0.0
    bangs = min(text.count("!"), 4) * 0.292
    total = total + bangs if total > 0 else total - bangs
    return total / math.sqrt(total * total + 15)


WORD = re.compile(r"[^\W][\w']*")


def word_counts(texts, stopwords: set) -> dict:
    spell = defaultdict(Counter)
    for text in texts:
        for w in WORD.findall(text or ""):
            w = re.sub(r"'[sS]$", "", w)
            if not w or w.isdigit() or w.lower() in stopwords:
                continue
            spell[w.lower()][w] += 1
    group = {}
    for word in spell:
        single = word[:-1]
        group[word] = single if word.endswith("s") and not word.endswith("ss") and single in spell \
            else word
    merged = defaultdict(Counter)
    for word, counts in spell.items():
        merged[group[word]].update(counts)
    out = {}
    for counts in merged.values():
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        out[best] = sum(counts.values())
    return out


def _ll(k, n, x):
    return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))


def collocations(texts, stopwords: set, threshold: float = 30.0) -> dict:
    """term -> (n, score) for adjacent pairs within each text."""
    spell = defaultdict(Counter)
    seqs = []
    for text in texts:
        seq = []
        for w in WORD.findall(text or ""):
            w = re.sub(r"'[sS]$", "", w)
            if not w:
                continue
            seq.append(w)
            if not w.isdigit() and w.lower() not in stopwords:
                spell[w.lower()][w] += 1
        seqs.append(seq)
    group = {}
    for word in spell:
        single = word[:-1]
        group[word] = single if word.endswith("s") and not word.endswith("ss") and single in spell \
            else word
    merged = defaultdict(Counter)
    for word, counts in spell.items():
        merged[group[word]].update(counts)
    n_of = {g: sum(c.values()) for g, c in merged.items()}
    name = {g: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for g, c in merged.items()}
    total = sum(n_of.values())
    pairs = Counter()
    for seq in seqs:
        for a, b in zip(seq, seq[1:]):
            la, lb = a.lower(), b.lower()
            if la in group and lb in group:
                pairs[(group[la], group[lb])] += 1
    out = {}
    for (ga, gb), c12 in pairs.items():
        c1, c2 = n_of[ga], n_of[gb]
        if c1 == total or c2 == total:
            score = 0.0
        else:
            p, p1, p2 = c2 / total, c12 / c1, (c2 - c12) / (total - c1)
            score = -2 * (_ll(c12, c1, p) + _ll(c2 - c12, total - c1, p)
                          - _ll(c12, c1, p1) - _ll(c2 - c12, total - c1, p2))
        if score > threshold:
            out[f"{name[ga]} {name[gb]}"] = (c12, score)
    return out
