"""Personal data in texts: fixed patterns joined by a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  The random field scores whole candidate segments
(their shape, digits, checksum and surroundings) and a dynamic program over
segments of bounded length chooses boundaries and types together.  It learns
from pattern matches and from the same matches rewritten in other forms, and
adds what the patterns miss; pattern matches always stay.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.common import chosen_by_hash
from postmood.operators.materialize import checkpointed

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

# A match can start only where the characters before it can't belong to it, or where the
# last match ended; so a long run without a match is read once.
EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NO_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a text in the form of an IP, card or phone number can be one."""
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    digits = NO_DIGIT.sub("", text)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and then by start."""
    found = [(0, *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    if DIGIT.search(text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
SIGNAL = re.compile("[0-9@]+")
#: The words beside an at sign that has white space around it.
WORD_BEFORE = re.compile(r"[^ \n\t]+[ \n\t]{1,3}\Z")
WORD_AFTER = re.compile(r"[ \n\t]{1,3}[^ \n\t]+")
#: Tokens in one segment, at most.
LONGEST = 14
FEATURES = 1 << 14
#: Characters that a zone reaches beyond a digit or at sign, where no white space ends it.
REACH = 256
#: Log-odds over leaving a segment out that an added span needs.
MARGIN = 3.0


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs that can hold personal data.

    They end at white space, but take in the words on both sides of an at sign.
    """
    start = end = -1
    for signal in SIGNAL.finditer(text):
        a, b = signal.span()
        if a < end:
            continue
        left = max((text.rfind(c, max(0, a - REACH), a) for c in " \n\t"), default=-1) + 1 or max(0, a - REACH)
        right = min((at for c in " \n\t" if (at := text.find(c, b, b + REACH)) >= 0), default=min(len(text), b + REACH))
        if text[left] == "@" and (word := WORD_BEFORE.search(text[max(0, left - REACH):left])):
            left -= len(word[0])
        if text[right - 1] == "@" and (word := WORD_AFTER.match(text, right, right + REACH)):
            right = word.end()
        if start >= 0 and left <= end + 1:
            start, end = min(start, left), right
            continue
        if start >= 0 and _promising(text[start:end]):
            yield start, end
        start, end = left, right
    if start >= 0 and _promising(text[start:end]):
        yield start, end


def _promising(zone: str) -> bool:
    return "@" in zone or len(DIGIT.findall(zone)) >= 7


def _shape(text: str) -> str:
    """Letters and digits by their kind; around at signs only where words stand."""
    if "@" in text:
        return re.sub(r"[\w.%+-]+", "a", text)
    return re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: f"9{min(len(m[0]), 5)}", text))


def segments(zone: str) -> tuple[int, list[tuple[int, int, int, int]], np.ndarray]:
    """Candidate segments of a zone: token bounds and character bounds, with hashed features."""
    tokens = [m.span() for m in TOKEN.finditer(zone)]
    found, features = [], []
    for i, (start, _) in enumerate(tokens):
        if not (zone[start].isalnum() or zone[start] in "+("):
            continue
        left = zone[start - 1] if start else " "
        for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
            end = tokens[j - 1][1]
            text = zone[start:end]
            if not zone[end - 1].isalnum() or not ("." in text.rpartition("@")[2] if "@" in text else len(text) >= 7):
                continue
            digits = "" if "@" in text else NO_DIGIT.sub("", text)
            right = zone[end] if end < len(zone) else " "
            named = (f"s{_shape(text)}", f"n{len(digits)}", f"l{left if not left.isalnum() else 'a'}",
                     f"r{right if not right.isalnum() else 'a'}{zone[end + 1:end + 2].isalnum()}",
                     f"c{13 <= len(digits) <= 19 and luhn(digits)}{digits == text}", f"@{text.count('@')}{'.' in text}",
                     f"p{text.count('.')}{valid(1, text) if re.fullmatch('[0-9]+([.][0-9]+){3}', text) else ''}",
                     f"g{len(re.findall('[0-9]+', text)) if digits else 0}{any(c.isalpha() for c in text)}", "bias")
            found.append((i, j, start, end))
            features.append([zlib.crc32(name.encode()) % FEATURES for name in named])
    return len(tokens), found, np.array(features, np.int64)


class SegmentField:
    """Semi-Markov conditional random field over the segments of a zone."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(KINDS)))

    def _sums(self, n: int, found: list, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-sums of all segmentations of the tokens before and after each place."""
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        total = np.logaddexp.reduce(scores, axis=1) if len(found) else []
        ends: dict[int, list] = {}
        starts: dict[int, list] = {}
        for (i, j, *_), s in zip(found, total):
            ends.setdefault(j, []).append((i, s))
            starts.setdefault(i, []).append((j, s))
        for k in range(1, n + 1):
            ahead[k] = ahead[k - 1]
            for i, s in ends.get(k, ()):
                ahead[k] = np.logaddexp(ahead[k], ahead[i] + s)
        for k in range(n - 1, -1, -1):
            behind[k] = behind[k + 1]
            for j, s in starts.get(k, ()):
                behind[k] = np.logaddexp(behind[k], behind[j] + s)
        return ahead, behind

    def learn(self, examples: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.3) -> None:
        """Climb the log-likelihood of the marked segments, one zone at a time."""
        prepared = []
        for zone, spans in examples:
            n, found, features = segments(zone)
            if found:
                wanted = np.zeros((len(found), len(KINDS)))
                for kind, start, end in spans:
                    for row, (_, _, a, b) in enumerate(found):
                        wanted[row, kind] += (a, b) == (start, end)
                prepared.append((n, found, features, wanted))
        for step in range(rounds):
            for n, found, features, wanted in prepared:
                scores = self.weights[features].sum(axis=1)
                ahead, behind = self._sums(n, found, scores)
                i, j = np.array([f[:2] for f in found]).T
                likely = np.exp(ahead[i][:, None] + scores + behind[j][:, None] - ahead[n])
                change = rate / (1 + step) * (wanted - likely)
                np.add.at(self.weights, features, change[:, None, :])

    def best(self, zone: str) -> list[Span]:
        """Segments of the likeliest segmentation that are clearly better than none."""
        n, found, features = segments(zone)
        if not found:
            return []
        scores = self.weights[features].sum(axis=1) - MARGIN
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        ends: dict[int, list] = {}
        for row, (i, j, *_) in enumerate(found):
            if tops[row] > 0:
                ends.setdefault(j, []).append((i, row))
        value, back = [0.0] * (n + 1), [-1] * (n + 1)
        for k in range(1, n + 1):
            value[k] = value[k - 1]
            for i, row in ends.get(k, ()):
                if value[i] + tops[row] > value[k]:
                    value[k], back[k] = value[i] + tops[row], row
        spans, k = [], n
        while k > 0:
            if (row := back[k]) < 0:
                k -= 1
            else:
                spans.append((int(kinds[row]), *found[row][2:]))
                k = found[row][0]
        return spans[::-1]


def _rewritten(zone: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """A zone with one match, written in forms that the patterns don't know."""
    if len(spans) != 1:
        return
    kind, start, end = spans[0]
    text = zone[start:end]
    others = {3: [re.sub(r"^\+[0-9]+[ .-]*", "", text)],
              0: [name.replace("@", at) for name in (text, DIGIT.sub("x", text)) for at in (" @ ", "@ ", " @")]}
    for other in others.get(kind, ()):
        if kind == 3 and (other == text or len(NO_DIGIT.sub("", other)) < 9):
            continue
        yield zone[:start] + other + zone[end:], [(kind, start, start + len(other))]


def learn_field(docs: DataFrame, text: str = "text", sample: int = 1_500) -> SegmentField:
    """Train the field on about ``sample`` zones, chosen by hash, marked by the patterns."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"zone": [value[a:b][:200] for value in batch["text"] if value for a, b in zones(value)]},
                               dtype="object")

    found = checkpointed(docs.select(F.col(text).alias("text")).mapInPandas(gather, "zone string").distinct())
    examples = []
    for row in sorted(chosen_by_hash(found, sample, "zone").collect()):
        spans = pattern_spans(row.zone)
        examples.append((row.zone, spans))
        examples.extend(_rewritten(row.zone, spans))
    field = SegmentField()
    field.learn(examples)
    return field


def find_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and all spans: those and the field's that overlap none of them."""
    base = pattern_spans(text)
    added = []
    for start, end in zones(text) if SIGNAL.search(text) else ():
        taken = [(a, b) for _, a, b in base if a < end and b > start]
        for kind, a, b in field.best(text[start:end]):
            a, b = a + start, b + start
            if not any(x < b and a < y for x, y in taken):
                added.append((kind, a, b))
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, field: SegmentField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of personal data in every text, one row per row of ``docs``.

    ``spans`` has all places, as ``kind:start:end`` in code points.  The counts and the
    digest ``base_sha256`` are of the pattern matches alone, so they don't depend on
    what the field has learned.  Null and empty texts have none.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(value or "", field) for value in batch["text"]]
            yield pd.DataFrame({"key": batch["key"]} | {
                f"n_{name}": [sum(s[0] == kind for s in base) for base, _ in found]
                for kind, name in enumerate(KINDS)} | {
                "base_sha256": [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found],
                "spans": [written(spans) for _, spans in found]})

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(find, f"key {kind}, {counts}, base_sha256 string, spans string")
            .withColumnRenamed("key", key))


def masked(field: SegmentField, text: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    def mask(value: str | None) -> str | None:
        spans = sorted(find_spans(value, field)[1], key=lambda s: (s[1], -s[2])) if value else []
        parts, at = [], 0
        for kind, start, end in spans:
            if start >= at:
                parts += [value[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return "".join(parts) + value[at:] if spans else value

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    return replace.asNondeterministic()(text)
