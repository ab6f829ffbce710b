"""Benchmark decontamination: find training texts that contain test items.

Long test items are cut into pieces that a passage can hold whole.  A BM25
inverted index of the pieces is split into blocks, and each word keeps its highest
contribution within each block.  Every passage of every training text is a query:
the sum of its words' block maxima bounds the score of all pieces of a block, and
only blocks whose bound reaches the threshold are scored (block-max WAND).  The
bounds need only the words that add most to a piece: the others together stay below
its threshold, so their full sum is taken as given and their long lists stay unread.
Items of which a piece scores high enough are then verified on the text itself:
five-word runs of the question and of the answer must both occur, or in short ones
all words but one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from postmood.llm.common import chunks, texts_of

K1, B = 1.2, 0.75
#: Characters of test items in one index, about; larger benchmarks take one pass over the texts for each such part.
PART_CHARS = 8_000_000
BLOCK = 16
PASSAGE = 128
#: Words in a piece of an item, at most; as passages start every 64 words, one of them holds all of it.
PIECE = PASSAGE // 2
#: Share of a piece's threshold that its minor words may add up to; its telling words must bring the rest.
MINOR = 2 / 3
#: Bounds of passages and blocks that are worked out at a time.
BOUNDS = 1 << 17
LOW = 0xFFFFFFFF
RUN = 5
#: Words in a question or answer up to which one changed word would break more than a fifth of the runs.
SHORT = 28
#: Signs beyond ASCII, and a table that blanks those within.
FOREIGN_SIGN = re.compile(r"[^\x00-\x7f\w]")
PLAIN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words of letters and digits."""
    text = text.lower()
    if not text.isascii():
        text = FOREIGN_SIGN.sub(" ", text)
    return text.encode().translate(PLAIN).split()


def runs(words: list[bytes]) -> set[tuple]:
    """Distinct runs of five words, or the whole sequence if it is shorter."""
    if len(words) < RUN:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(RUN))))


def most_equal(part: np.ndarray, words: np.ndarray) -> int:
    """Most words of a part that stand in their places in one stretch of a text."""
    places = len(words) - len(part) + 1
    return int(sum(words[i:i + places] == word for i, word in enumerate(part)).max()) if places > 0 else 0


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after another."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - (lengths.cumsum() - lengths), lengths)


def _passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping passages of texts that lie one after another: text, start and end."""
    counts = np.maximum(1, -(-lengths // PIECE) - 1)
    ends = lengths.cumsum()
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = (ends - lengths)[text] + PIECE * _ranges(np.zeros_like(counts), counts)
    return text, starts, np.minimum(starts + PASSAGE, ends[text])


class Postings:
    """Contributions of words to pieces, by word and block, with each word's maximum in each block."""

    def __init__(self, word: np.ndarray, piece: np.ndarray, impact: np.ndarray, n_words: int) -> None:
        # Those of one word in one block lie together, so they are read alone.
        order = np.argsort(word << 32 | piece, kind="stable")
        self.piece, self.impact = piece[order], impact[order]
        self.held, starts = np.unique(word[order] << 32 | self.piece // BLOCK, return_index=True)
        self.starts = np.append(starts, len(order))
        self.best = np.maximum.reduceat(self.impact, starts) if len(order) else self.impact
        self.ends = np.searchsorted(self.held, np.arange(n_words + 2) << 32)  # the last word stands for those of no item


class BenchmarkIndex(Postings):
    """BM25 postings of test items' pieces, and apart from them those of each piece's telling words."""

    def __init__(self, items: list[tuple], share: float) -> None:
        texts = [words_of(text or "") for _, text in items]
        pieces = [(i, words[len(words) * k // n:len(words) * (k + 1) // n]) for i, words in enumerate(texts)
                  for n in [-(-len(words) // PIECE)] for k in range(n)]
        self.owner = np.array([i for i, _ in pieces], np.int64)
        df = Counter(word for _, words in pieces for word in set(words))
        self.ids = [i for i, _ in items]
        self.vocabulary = {word: i for i, word in enumerate(sorted(df))}
        self.parts = [[(runs(part), self.codes(part)) for part in
                       ((w[:-(len(w) // 3)], w[-(len(w) // 3):]) if len(w) >= 3 * RUN else (w, w))] for w in texts]
        mean = sum(map(len, texts)) / max(1, len(pieces)) or 1
        word, piece, impact = [], [], []
        for i, (_, words) in enumerate(pieces):
            for w, tf in Counter(words).items():
                idf = math.log(1 + (len(pieces) - df[w] + 0.5) / (df[w] + 0.5))
                word.append(self.vocabulary[w])
                piece.append(i)
                impact.append(idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean)))
        word, piece, impact = np.array(word, np.int64), np.array(piece, np.int64), np.array(impact, np.float64)
        super().__init__(word, piece, impact, len(df))
        own = np.bincount(piece, impact, len(pieces))
        self.thresholds = np.where(own > 0, share * own, np.inf)
        order = np.lexsort((impact, piece))
        sums = impact[order].cumsum() - (own.cumsum() - own)[piece[order]]
        minor = np.zeros(len(piece), bool)
        minor[order] = sums <= MINOR * self.thresholds[piece[order]]
        self.telling = Postings(word[~minor], piece[~minor], impact[~minor], len(df))
        # What telling words must bring; a little less, as sums are rounded.
        self.needed = self.thresholds * (1 - 1e-9) - np.bincount(piece[minor], impact[minor], len(pieces))
        self.least = np.minimum.reduceat(self.needed, np.arange(0, len(pieces), BLOCK)) if pieces else np.full(1, np.inf)

    def codes(self, words: list[bytes]) -> np.ndarray:
        """Each word's number; words of no item share the one after the last."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(len(self.vocabulary))), np.int64, len(words))

    def promising(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, in order, and pieces that may reach their thresholds in them."""
        lists, blocks = self.telling, len(self.least)
        places = np.flatnonzero((np.diff(lists.ends) > 0)[codes])
        found = [np.zeros(0, np.int64)]
        step = max(1, BOUNDS // blocks)
        for first in range(0, len(starts), step):
            left, right = np.searchsorted(places, (starts[first:first + step], ends[first:first + step]))
            passage = np.repeat(np.arange(len(left)), right - left)
            held = np.unique(passage << 32 | codes[places[_ranges(left, right)]])  # a word counts once in a passage
            passage, word = held >> 32, held & LOW
            at = _ranges(lists.ends[word], lists.ends[word + 1])
            passage = np.repeat(passage, lists.ends[word + 1] - lists.ends[word])
            cell = passage * blocks + (lists.held[at] & LOW)
            bounds = np.bincount(cell, lists.best[at], len(left) * blocks).reshape(-1, blocks)
            high = (bounds >= self.least).ravel()[cell]
            passage, at = passage[high], at[high]
            postings = _ranges(lists.starts[at], lists.starts[at + 1])
            passage = np.repeat(passage, lists.starts[at + 1] - lists.starts[at])
            pairs, inverse = np.unique(passage << 32 | lists.piece[postings], return_inverse=True)
            sums = np.bincount(inverse, lists.impact[postings], len(pairs))
            found.append(pairs[sums >= self.needed[pairs & LOW]] + (first << 32))
        pairs = np.concatenate(found)
        return pairs >> 32, pairs & LOW

    def candidates(self, codes: np.ndarray) -> dict[int, float]:
        """Items of which a piece reaches its threshold in a passage of a text, with their best score."""
        found: dict[int, float] = {}
        _, starts, ends = _passages(np.array([len(codes)]))
        passages, pieces = self.promising(codes, starts, ends)
        passages, first = np.unique(passages, return_index=True)
        for passage, mine in zip(passages.tolist(), np.split(pieces, first[1:])):
            words = np.unique(codes[starts[passage]:ends[passage]])
            for piece, score in zip(*map(np.ndarray.tolist, self.scores(words, np.unique(mine // BLOCK)))):
                if score >= self.thresholds[piece]:
                    item = int(self.owner[piece])
                    found[item] = max(found.get(item, 0.0), score)
        return found

    def scores(self, words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of some blocks that hold any of the words, with their scores."""
        wanted = (words[:, None] << 32 | blocks).ravel()
        at = np.searchsorted(self.held, wanted)
        at = at[self.held[np.minimum(at, len(self.held) - 1)] == wanted]
        postings = _ranges(self.starts[at], self.starts[at + 1])
        pieces, inverse = np.unique(self.piece[postings], return_inverse=True)
        return pieces, np.bincount(inverse, self.impact[postings], len(pieces))

    def overlaps(self, item: int, text_runs: set[tuple], codes: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's runs that a text contains.

        If a text holds a short one with a single word changed, the share of equal words counts.
        Three or four words must stand together; one or two words must be the whole text.
        """
        shares = []
        for part, words in self.parts[item]:
            share = len(part & text_runs) / max(1, len(part))
            if share < 1 and RUN <= len(words) <= SHORT and most_equal(words, codes) == len(words) - 1:
                share = max(share, 1 - 1 / len(words))
            elif 3 <= len(words) < RUN:
                share = float(most_equal(words, codes) == len(words))
            shares.append(share)
        return tuple(shares)

    def search(self, texts: list[str]) -> list[tuple[int, int, float, float, float]]:
        """Row, item, best score and both overlaps of each text's candidates."""
        found = []
        for start, end in chunks(texts):
            coded = [self.codes(words_of(text)) for text in texts[start:end]]
            owner, *passages = _passages(np.array([len(codes) for codes in coded]))
            for row in np.unique(owner[self.promising(np.concatenate(coded), *passages)[0]]).tolist():
                best = self.candidates(coded[row])
                if best:
                    text_runs = runs(words_of(texts[start + row]))
                    found += [(start + row, item, score, *self.overlaps(item, text_runs, coded[row]))
                              for item, score in best.items()]
        return found


def _indexes(benchmark: DataFrame, share: float, item_key: str, item_text: str) -> Iterator[Broadcast]:
    """Indexes over the benchmark's items, each of a bounded part of them."""
    items = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("trim(text) != ''")
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS)
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        if mine:
            yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in mine], share))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.8,
                 key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """Training texts that contain test items: key, item, BM25 score and overlaps.

    An item is retrieved for a passage that reaches ``share`` of the own score of
    the item or, if it is long, of one of its pieces, and reported if the text holds at least ``overlap`` of the five-word
    runs of its question (first two thirds) and of its answer (the rest); in short
    ones a single word may differ.  Items of three or four words must occur as they
    are, and shorter ones must be the whole text.  Signs and case don't count.  Null and empty
    texts and items match nothing; repeated rows are each reported.
    Overlapping passages of 128 words cover the whole text.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField(item_key, benchmark.schema[item_key].dataType),
                           T.StructField("score", T.DoubleType()), T.StructField("question_overlap", T.DoubleType()),
                           T.StructField("answer_overlap", T.DoubleType())])
    item_type = to_arrow_type(schema[item_key].dataType)
    found = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, share, item_key, item_text):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [r for r in index.value.search(texts_of(batch.column(1))) if min(r[3:]) >= overlap]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(columns[0], pa.int64())),
                    pa.array([index.value.ids[i] for i in columns[1]], item_type),
                    *(pa.array(c, pa.float64()) for c in columns[2:])], names=schema.names)

        found = found.unionByName(docs.select(key, text).mapInArrow(search, schema))
    return found


def _is_clean(index: Broadcast, overlap: float) -> Callable[[Column], Column]:
    """Whether a text holds none of an index's items."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        values = [value or "" for value in texts]
        bad = {found[0] for found in index.value.search(values) if min(found[3:]) >= overlap}
        return pd.Series([i not in bad for i in range(len(values))], dtype="bool")

    return clean.asNondeterministic()


def without_benchmark(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.8,
                      text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Only the rows whose texts contain no test item, with all their columns."""
    for index in _indexes(benchmark, share, item_key, item_text):
        docs = docs.where(_is_clean(index, overlap)(F.col(text)))
    return docs
