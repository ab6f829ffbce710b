"""Log-likelihoods of whole documents under a gated recurrent language model.

The network reads one word after another and predicts the class of the next
word and, for frequent words, the word within its class (a factored softmax).
Rare words are classed by their endings; within such a class a word is as likely
as its count in the training texts says.  The hidden state carries over from
window to window, so a document's score covers all its words in context.

Word counts come from all training texts.  The weights start from a bounded
sample and are then refined by replicas that each read one part of all training
texts; their weighted mean is the model.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.common import chunks, count_words, most_frequent, texts_of

HIDDEN = 24
CLASSES, CLASS_WORDS = 32, 48
ENDINGS = 48
#: Words whose counts every task knows; the counts of others are joined.
KNOWN_WORDS = 150_000
#: Training texts that the weights start from, at most.
SEED_TEXTS = 1_000
WINDOW, LANES = 24, 192
#: Characters of text read side by side; long runs keep all lanes busy beside a long text.
RUN_CHARS = 5_000_000
#: Words that the network learns from in one go; longer texts are cut for learning, not for scoring.
PIECE = 1_000
END = b""
FREQUENT = CLASSES * CLASS_WORDS


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    words = text.encode().lower().split()
    words.append(END)
    return words


def ending_class(word: bytes) -> int:
    """Class of a rare word: its last letters, hashed."""
    return zlib.crc32(word[-3:]) % ENDINGS


def _weights_of(inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled probabilities of a softmax and their sums by row; clipped so that neither overflows."""
    x = inputs @ weights
    x += bias
    np.clip(x, -80, 80, out=x)
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[1], np.float32)


def _error(x: np.ndarray, sums: np.ndarray, rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Slope of the log loss at a softmax's inputs; reuses the memory of ``x``."""
    x *= (1 / sums)[:, None]
    x[rows, right] -= 1
    return x


class RecurrentNetwork:
    """Gated recurrent cell with a class-factored output, trained by truncated backpropagation."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        make = lambda *shape, scale=0.1: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"enter": make(FREQUENT + ENDINGS, 2 * HIDDEN), "carry": make(HIDDEN, 2 * HIDDEN, scale=0.2),
                        "to_class": make(HIDDEN, CLASSES + ENDINGS), "class_bias": make(CLASSES + ENDINGS, scale=0),
                        "to_word": make(CLASSES, HIDDEN, CLASS_WORDS), "word_bias": make(CLASSES, CLASS_WORDS, scale=0)}
        self.past = {name: np.full_like(w, 1e-3) for name, w in self.weights.items()}

    def window(self, before: np.ndarray, codes: np.ndarray, fresh: np.ndarray, state: np.ndarray,
               rate: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of a window's words (time x lane) and the state after it.

        ``before`` holds the words before them, -1 at a text's start, where
        ``fresh`` is true and the state begins anew.  Codes of -1 are padding.
        With a rate above 0 the weights learn from the window.
        """
        w = self.weights
        entered = w["enter"][before]
        entered[before < 0] = 0
        alive = (~fresh).astype(np.float32)[:, :, None]
        gates, news, olds, states = (np.empty((*codes.shape, HIDDEN), np.float32) for _ in range(4))
        for t, a in enumerate(entered):
            np.multiply(state, alive[t], out=olds[t])
            a += olds[t] @ w["carry"]
            np.tanh(a, out=a)
            np.multiply(a[:, :HIDDEN] + 1, 0.5, out=gates[t])
            news[t] = a[:, HIDDEN:]
            np.add(olds[t], gates[t] * (news[t] - olds[t]), out=states[t])
            state = states[t]
        flat, target = states.reshape(-1, HIDDEN), codes.ravel()
        classes = np.where(target < FREQUENT, target // CLASS_WORDS, target - FREQUENT + CLASSES).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        order = order[np.count_nonzero(target < 0):]
        inputs, classes, words, rows = flat[order], classes[order], target[order] % CLASS_WORDS, np.arange(len(order))
        x, sums = _weights_of(inputs, w["to_class"], w["class_bias"])
        logs = np.log(x[rows, classes]) - np.log(sums)
        change = {name: np.zeros_like(w[name]) for name in ("to_word", "word_bias")} if rate else {}
        if rate:
            error = _error(x, sums, rows, classes)
            change["to_class"], change["class_bias"] = inputs.T @ error, error.sum(axis=0)
            slopes = error @ w["to_class"].T
        edges = np.searchsorted(classes, np.arange(CLASSES + 1))
        for c, (a, b) in enumerate(zip(edges, edges[1:])):
            if a == b:
                continue
            x, sums = _weights_of(inputs[a:b], w["to_word"][c], w["word_bias"][c])
            logs[a:b] += np.log(x[rows[:b - a], words[a:b]]) - np.log(sums)
            if rate:
                error = _error(x, sums, rows[:b - a], words[a:b])
                change["to_word"][c], change["word_bias"][c] = inputs[a:b].T @ error, error.sum(axis=0)
                slopes[a:b] += error @ w["to_word"][c].T
        if rate:
            back = np.zeros_like(flat)
            back[order] = slopes
            count = max(1, len(order))
            self._through_time(back.reshape(states.shape), before, alive, gates, news, olds, rate, count)
            for name, slope in change.items():
                self._descend(name, slope, rate, count)
        out = np.zeros(len(target), np.float32)
        out[order] = logs
        return out.reshape(codes.shape), state

    def _through_time(self, back, before, alive, gates, news, olds, rate: float, count: int) -> None:
        """Carry the error back through the window's steps and learn from it."""
        carry = np.ascontiguousarray(self.weights["carry"].T)
        into = np.empty((*before.shape, 2 * HIDDEN), np.float32)
        stay = 1 - gates
        to_gate, to_new = 2 * (news - olds) * gates * stay, gates * (1 - news * news)
        later = np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            later += back[t]
            np.multiply(later, to_gate[t], out=into[t, :, :HIDDEN])
            np.multiply(later, to_new[t], out=into[t, :, HIDDEN:])
            later *= stay[t]
            later += into[t] @ carry
            later *= alive[t]
        into, words = into.reshape(-1, 2 * HIDDEN), before.ravel()
        self._descend("carry", olds.reshape(-1, HIDDEN).T @ into, rate, count)
        order = np.argsort(words.astype(np.int16), kind="stable")
        order = order[np.count_nonzero(words < 0):]
        if len(order):
            heads = np.flatnonzero(np.diff(words[order], prepend=-1))
            self._descend("enter", np.add.reduceat(into[order], heads), rate, count, words[order][heads])

    def _descend(self, name: str, slope: np.ndarray, rate: float, count: int, at=slice(None)) -> None:
        """Move the weights in the rows ``at`` against their slope, less where they moved much before."""
        slope = slope / count ** 0.5
        self.past[name][at] += slope * slope
        self.weights[name][at] -= rate * slope / np.sqrt(self.past[name][at])

    def read(self, texts: list[np.ndarray], rate: float = 0.0) -> np.ndarray:
        """Log-probability of each text's codes, texts side by side in lanes of about equal length.

        Lanes that have ended drop out, and the others' windows get longer, so a
        very long text costs no padding.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        if not sizes.sum():
            return np.zeros(len(texts))
        lanes = int(min(LANES, max(1, sizes.sum() // 64)))
        ends, queue = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
        order = np.argsort(-sizes, kind="stable")
        for first in range(0, len(order), lanes):  # the longest of the next texts joins the shortest lane
            for lane, i in zip(np.argsort(ends, kind="stable"), order[first:first + lanes]):
                queue[lane].append(i)
                ends[lane] += sizes[i]
        longest = np.argsort(-ends, kind="stable")
        order, ends = np.array([i for lane in longest for i in queue[lane]]), ends[longest]
        codes, owner = np.concatenate([texts[i] for i in order]), np.repeat(order, sizes[order])
        fresh = np.diff(owner, prepend=-1) != 0
        before = np.where(fresh, -1, np.roll(codes, 1))
        starts, total = ends.cumsum() - ends, np.zeros(len(texts))
        state, t = np.zeros((lanes, HIDDEN), np.float32), 0
        while t < ends[0]:
            active = int(np.count_nonzero(ends > t))
            steps = min(WINDOW if rate else WINDOW * lanes // active, int(ends[0]) - t)
            place = np.arange(t, t + steps)[:, None]
            inside = place < ends[:active]
            at = np.where(inside, starts[:active] + place, 0)
            logs, state = self.window(np.where(inside, before[at], -1), np.where(inside, codes[at], -1),
                                      fresh[at] & inside, state[:active], rate)
            total += np.bincount(owner[at].ravel(), logs.ravel(), len(texts))
            t += steps
        return total

    def learn(self, texts: list[np.ndarray], rate: float) -> None:
        """Learn from all words of the texts; long ones are read in pieces, side by side."""
        self.read([text[i:i + PIECE] for text in texts for i in range(0, len(text), PIECE)], rate)


@dataclass
class Vocabulary:
    """Counts of the most frequent training words, and totals of all."""

    words: dict[bytes, int]  # place in the order of frequency
    counts: np.ndarray
    total: int
    distinct: int
    class_sizes: np.ndarray  # tokens and distinct words of each ending, beyond the frequent words
    codes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rare = [FREQUENT + ending_class(w) for w in list(self.words)[FREQUENT:]]
        self.codes = np.array([*range(min(FREQUENT, len(self.words))), *rare] or [0], np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, Counter]]:
        """Texts as one row of words: each text's start, the words' network codes and counts.

        Words beyond the most frequent have a count of 0 here and are returned
        last, by text.
        """
        split = [tokens(text) for text in texts]
        starts = np.cumsum([0, *map(len, split)])
        words = list(chain.from_iterable(split))
        places = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        codes, counts, others = self.codes[places], self.counts[places], defaultdict(Counter)
        rare = [words[i] for i in missing.tolist()]
        codes[missing], counts[missing] = [FREQUENT + ending_class(w) for w in rare], 0
        for text, word in zip((np.searchsorted(starts, missing, "right") - 1).tolist(), rare):
            others[text][word] += 1
        return starts[:-1], codes, counts, others


def _count_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Gather the frequent words and the totals; the end of a text counts as a word."""
    top = most_frequent(counts, KNOWN_WORDS - 1).toArrow()
    words = [(END, texts)] if texts else []
    words += [(w.encode(), n) for w, n in zip(top["word"].to_pylist(), top["n"].to_pylist())]
    words.sort(key=lambda item: (-item[1], item[0]))

    def classed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = [ending_class(w.encode()) for w in batch["word"]]
            yield batch.assign(kind=kinds, m=1).groupby("kind", as_index=False)[["n", "m"]].sum()

    sizes = np.zeros((ENDINGS, 2))
    total = distinct = 0
    for row in counts.mapInPandas(classed, "kind int, n long, m long").groupBy("kind").agg(
            F.sum("n").alias("n"), F.sum("m").alias("m")).collect():
        sizes[row.kind] = row.n, row.m
        total, distinct = total + row.n, distinct + row.m
    for word, n in words[:FREQUENT]:
        if word != END:
            sizes[ending_class(word)] -= n, 1
    return Vocabulary({w: i for i, (w, _) in enumerate(words)}, np.array([n for _, n in words] or [0], np.int64),
                      total + texts, distinct + bool(texts), sizes)


def _refined(train: DataFrame, start: RecurrentNetwork, vocabulary) -> RecurrentNetwork:
    """Weighted mean of replicas that each learn from one part of all training texts."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = RecurrentNetwork(), 0
        network.weights = {name: w.copy() for name, w in start.weights.items()}
        network.past = {name: p.copy() for name, p in start.past.items()}
        for batch in batches:
            texts = texts_of(batch.column(0))
            for a, b in chunks(texts, RUN_CHARS):
                starts, codes, _, _ = vocabulary.value.encode(texts[a:b])
                network.learn(np.split(codes, starts[1:]), 0.05)
                seen += len(codes)
        if seen:
            flat = np.concatenate([w.ravel() for w in network.weights.values()]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array([zlib.crc32(flat.tobytes()) % 8]), pa.array([float(seen)]),
                                              pa.array([flat.tobytes()], pa.binary())], names=["part", "seen", "flat"])

    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, flat = 0.0, None
        for batch in rows:
            for n, values in zip(batch["seen"], batch["flat"]):
                more = np.frombuffer(values)
                seen, flat = seen + n, more if flat is None else flat + more
        if flat is not None:
            yield pd.DataFrame({"seen": [seen], "flat": [flat.tobytes()]})

    replicas = train.mapInArrow(learn, "part long, seen double, flat binary")
    sums = replicas.repartition(8, "part").select("seen", "flat").mapInPandas(add, "seen double, flat binary").collect()
    if not sums:
        return start
    flat = sum(np.frombuffer(row.flat) for row in sums) / sum(row.seen for row in sums)
    mean, at = RecurrentNetwork(), 0
    for name, w in mean.weights.items():
        mean.weights[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
        at += w.size
    return mean


def score_documents(docs: DataFrame, train: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts under a model of the training texts.

    Returns one row per row of ``docs``: the key, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``.  Both scores are
    log10 probabilities of the text: of its words one by one with add-one smoothing,
    and of its words in context.  A null or empty text is just its end.  Keys must
    be distinct.
    """
    spark = docs.sparkSession
    train = train.select(F.col(text).alias("text"))
    counts = count_words(train, lambda t: t.encode().lower().split()).checkpoint()
    texts = train.count()
    vocabulary = _count_vocabulary(counts, texts)
    shared = spark.sparkContext.broadcast(vocabulary)
    network = RecurrentNetwork()
    sample = train.sample(min(1.0, SEED_TEXTS / max(1, texts)), seed=5).collect()
    starts, codes, _, _ = vocabulary.encode([row.text or "" for row in sample])
    seed = np.split(codes, starts[1:]) if sample else []
    windows = 1 + sum(map(len, seed)) // (WINDOW * LANES)
    for _ in range(max(2, min(40, 200 // windows)) if seed else 0):  # few texts are read more often
        network.learn(seed, 0.1)
    model = spark.sparkContext.broadcast(_refined(train, network, shared).weights)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, reader = shared.value, RecurrentNetwork()
        reader.weights = model.value
        every = np.log10(known.total + known.distinct + 1)
        inside = np.log10(known.class_sizes.sum(axis=1) + 1)
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in chunks(texts, RUN_CHARS):
                starts, codes, counts, others = known.encode(texts[a:b])
                add = lambda values: np.add.reduceat(values, starts)
                sizes, logs, rare = np.diff(starts, append=len(codes)), np.log10(counts + 1.0), codes >= FREQUENT
                within = np.where(rare, logs - inside[np.maximum(codes - FREQUENT, 0)], 0)
                scores = reader.read(np.split(codes, starts[1:])) / np.log(10) + add(within)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(add((counts > 0).astype(np.int64))),
                    pa.array(add(logs) - every * sizes), pa.array(scores),
                    pa.array([list(others[i].items()) if i in others else [] for i in range(b - a)],
                             pa.map_(pa.string(), pa.int64()))],
                    names=["key", "n_tokens", "n_known", "base_score", "score", "others"])

    scored = docs.select(F.col(key).alias("key"), text).mapInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double, others map<string,long>").checkpoint()
    others = scored.select("key", F.explode("others").alias("word", "times")).join(
        counts.where(F.col("n") <= int(vocabulary.counts[-1])), "word").groupBy("key").agg(
        F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("gained"))
    more = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return scored.drop("others").join(others, "key", "left").select(
        F.col("key").alias(key), "n_tokens", more("n_known", "found"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        more("base_score", "gained"), more("score", "gained"))
