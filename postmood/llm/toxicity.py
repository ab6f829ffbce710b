"""Toxicity scores from a weighted lexicon of word stems.

Texts are folded first: look-alike letters of other scripts and digits used as
letters become plain letters.  One Aho-Corasick automaton then finds every stem
of the lexicon and every exception phrase in a single pass.  Hits that an
exception phrase covers don't count.  The summed weights, normalised by text
length, pass through a logistic curve to a score from 0 to 1.

The lexicon, its weights and exceptions and the curve are learned from labelled
texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.common import chosen_by_hash

#: Letters of Cyrillic and Greek script that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
              "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
              "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u"}
#: Digits and signs written for letters; they count only next to a letter.
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
FOLDED = str.maketrans(LOOKALIKES)
#: Combining marks, and signs without width that hide in words.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
MIXED = re.compile(r"[^\W\d_][013457@$]|[013457@$][^\W\d_]")
MIXED_WORD = re.compile(r"(?=[013457@$]*[^\W\d_])[^\W_]*(?:[@$]+[^\W_]+)*")
WORDS = re.compile(r"[^\W\d_]+")

#: Labelled texts that the lexicon is learned from, about.
SAMPLE = 12_000
STEM_LENGTHS = range(4, 10)
#: Words too short for a stem stand in the lexicon whole, with a space at their end.
WHOLE_LENGTHS = range(2, 4)
#: Stems of texts that a task gathers before it hands them on.
STEM_ROWS = 50_000


def fold(text: str) -> str:
    """Lower case, with look-alike letters and letter-like digits replaced.

    Accents and signs without width go; letters of mathematical, full-width and
    similar alphabets become plain ones.
    """
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKD", text)).lower().translate(FOLDED)
    text = text.lower()
    if MIXED.search(text):
        text = MIXED_WORD.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return text


@dataclass
class ToxicityModel:
    """Stem weights, exception phrases (previous word and stem) and the logistic curve."""

    weights: dict[str, float]
    exceptions: set[tuple[str, str]] = field(default_factory=set)
    curve: tuple[float, ...] = (-4.0, 2.0, 2.0)

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = found = ahocorasick.Automaton()
            for stem in self.weights:
                found.add_word(stem.rstrip(), (stem, len(stem.rstrip()), 0))
            for before, stem in self.exceptions:
                found.add_word(f"{before} {stem.rstrip()}", (stem, len(stem.rstrip()), len(before) + 1))
            found.make_automaton()
        return self._automaton

    def hits(self, text: str) -> list[tuple[int, str]]:
        """Start and stem of each word that begins with a stem or is a short one; the heaviest stem of a word counts."""
        if not self.weights:
            return []
        best: dict[int, str] = {}
        excepted: set[int] = set()
        for end, (stem, length, exception) in self.automaton.iter(text):
            start = end - length + 1
            if stem[-1] == " " and text[end + 1:end + 2].isalpha():
                continue
            if exception:
                if start == exception or not text[start - exception - 1].isalpha():
                    excepted.add(start)
            elif ((not start or not text[start - 1].isalpha())
                  and (start not in best or self.weights[stem] > self.weights[best[start]])):
                best[start] = stem
        return [(start, stem) for start, stem in best.items() if start not in excepted]

    def features(self, folded: str, hits: list[tuple[int, str]]) -> tuple[float, float]:
        weight = sum(self.weights[stem] for _, stem in hits)
        return math.log1p(weight), weight / math.sqrt(20 + len(folded) / 6)

    def score(self, text: str) -> float:
        folded = fold(text)
        bias, *slopes = self.curve
        z = bias + sum(a * b for a, b in zip(slopes, self.features(folded, self.hits(folded))))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stems of each labelled text; rows may repeat.

    ``family`` is a min-hash of the text's word pairs: copies of one text share it and
    so count once, however many there are.  Rows are handed on every few texts, so a
    task's memory does not grow with the number of its texts.
    """
    def emit(seen: set[tuple[str, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*seen)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
             pa.array(columns[2], pa.int64())], names=["stem", "toxic", "family"])

    seen: set[tuple[str, int, int]] = set()
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = WORDS.findall(fold(text.as_py() or ""))
            if words:
                family = min(zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, [*words[1:], ""]))
                seen.update((word[:n], toxic, family) for word in set(words)
                            for n in STEM_LENGTHS if len(word) >= n)
                seen.update((f"{word} ", toxic, family) for word in set(words) if len(word) in WHOLE_LENGTHS)
            if len(seen) > STEM_ROWS:
                yield emit(seen)
                seen.clear()
    yield emit(seen)


def _weigh(stems: DataFrame, families: dict[int, int]) -> dict[str, float]:
    """Weights of the stems that toxic texts use clearly more often than others."""
    toxic, other = families.get(1, 0), families.get(0, 0)
    least = max(3, toxic // 200)
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    weight = (F.log(t / (toxic + 1)) - F.log(c / (other + 1)) - F.sqrt(1 / t + 1 / c))
    rows = (stems.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .where(F.col("t") >= least).withColumn("weight", weight).where("weight > 1").collect())
    weights = {row.stem: row.weight for row in rows}
    return {stem: w for stem, w in weights.items()  # a longer stem stays if it says clearly more
            if not any(weights.get(stem[:n], -9.0) > w - 0.7 for n in range(4, len(stem)))}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; a feature whose slope would fall below 0 is left out."""
    used = list(range(x.shape[1]))
    while True:
        inputs = np.column_stack([np.ones(len(x)), x[:, used]])
        w = np.zeros(inputs.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
            slope = inputs.T @ (p - y) + 0.01 * w
            bend = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + 0.01 * np.eye(len(w))
            w -= np.linalg.solve(bend, slope)
        if len(w) == 1 or w[1:].min() >= 0:
            curve = np.zeros(1 + x.shape[1])
            curve[[0, *(i + 1 for i in used)]] = w
            return tuple(curve.tolist())
        used.pop(int(w[1:].argmin()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn a model from about ``sample`` labelled texts, chosen by a hash of their ids.

    ``labels`` has the key and ``toxic`` (0 or 1); rows without a label are left
    out.  Without toxic examples the lexicon is empty and all scores are low.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null").select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic")).distinct()
    rows = [(row._key, row.toxic) for row in chosen_by_hash(known, sample, "_key").collect()]
    if not any(toxic for _, toxic in rows):
        return ToxicityModel({})
    bounded = F.broadcast(spark.createDataFrame(rows, f"_key {labels.schema[key].dataType.simpleString()}, toxic int"))
    labelled = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                .join(bounded, "_key").select("_text", "toxic").repartition(spark.sparkContext.defaultParallelism)
                .checkpoint())
    stems = labelled.mapInArrow(_stem_counts, "stem string, toxic int, family long").distinct().checkpoint()
    families = {row.toxic: row.n for row in stems.groupBy("toxic").agg(
        F.count_distinct("family").alias("n")).collect()}
    model = ToxicityModel(_weigh(stems, families))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value, toxic in zip(batch["_text"], batch["toxic"]):
                folded = fold(value or "")
                hits = model.hits(folded)
                before = [(WORDS.findall(folded[max(0, at - 40):at]) or [""])[-1] for at, _ in hits]
                found.append((toxic, len(folded), before, [stem for _, stem in hits]))
            yield pd.DataFrame(found, columns=["toxic", "size", "before", "stems"])

    seen = labelled.mapInPandas(examples, "toxic int, size int, before array<string>, stems array<string>").collect()
    counts = (Counter(), Counter())
    for row in seen:
        counts[row.toxic].update(set(zip(row.before, row.stems)))
    model.exceptions = {phrase for phrase, n in counts[0].items()
                        if phrase[0] and n >= 5 and n > 20 * counts[1][phrase]}
    x = []
    for row in seen:
        hits = [(0, stem) for before, stem in zip(row.before, row.stems)
                if (before, stem) not in model.exceptions]
        x.append(model.features(" " * row.size, hits))
    model.curve = _fit_curve(np.array(x), np.array([row.toxic for row in seen]))
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(value or "") for value in texts], dtype="float64")

    return score.asNondeterministic()(text)
