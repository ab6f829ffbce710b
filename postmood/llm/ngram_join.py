"""Near duplicates by the Jaccard similarity of word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix; the product of
the matrix with its transpose holds all overlaps.  Only parts of it are
computed: equal rows are merged; rows that can reach the threshold must share
about a third of a list of their rarest n-grams; the groups that remain are
multiplied in blocks.  Blocks hand on only enough links to keep their documents
connected, so results stay in proportion to the input.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.llm.common import chunks, texts_of
from postmood.llm.components import connected_components
from postmood.operators.lookup import bounded_broadcast

#: Documents whose n-grams are counted to find common ones, at most; only the order of n-grams depends on them.
ORDER_SAMPLE = 20_000
#: Common n-grams that tasks know, at most (8 bytes each).
COMMON = 1_500_000
#: Documents sharing an n-gram up to which all their pairs are counted; an n-gram of more documents is a crowded one.
PAIRED = 12
#: N-grams on one side of a block.
BLOCK_NGRAMS = 400_000
#: Documents on one side of a block; a task holds a few matrices of twice as many rows and columns.
BLOCK_DOCS = 2_000
#: Parts that the sets of one size in a group are ordered in.
PARTS = 256

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, in order."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # each word's polynomial, from a running sum over the bytes of its place in the word
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    powers = np.full(int((ends - starts).max()) + 1, _BASE)
    powers[0] = 1
    powers = powers.cumprod(dtype=np.uint64)
    terms = _CODES[data] * powers[np.minimum(np.maximum(place, 0), len(powers) - 1)]
    sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum(dtype=np.uint64)])
    if starts[0]:  # places before the first word count from the text's start
        first = _CODES[data[starts[0]:ends[0]]] * powers[:ends[0] - starts[0]]
        values = sums[ends] - sums[starts]
        values[0] = first.sum(dtype=np.uint64)
        return _mixed(values)
    return _mixed(sums[ends] - sums[starts])


def ngram_set(text: str, n: int) -> np.ndarray:
    """Ordered distinct hashes of a text's word n-grams (A-Z lower-cased).

    A text with fewer words has one n-gram, its whole sequence; without words it
    has none.
    """
    words = word_hashes(text.encode().lower())
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = _mixed(total * _BASE + words[i:len(words) - width + 1 + i])
    return np.unique(total)


@dataclass(frozen=True)
class Threshold:
    """Least similarity in hundredths, and the bounds on overlap that follow from set sizes."""

    percent: int

    def overlap(self, a, b):
        """Least overlap of linked sets of these sizes."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def listed(self, size: int) -> int:
        """N-grams in a set's list: half as many again as a linked set can lack, and two more."""
        lacking = size - -(-self.percent * size // 100)
        return min(size, lacking + lacking // 2 + 2)

    def lacking(self, size: str) -> str:
        """SQL for how many n-grams of a set of this size a linked one can lack."""
        return f"({size} - ({self.percent} * {size} + 99) div 100)"


def _rarest(hashes: np.ndarray, common: np.ndarray, count: int) -> np.ndarray:
    """The first n-grams in an order that puts common ones last."""
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        is_common = common[at] == hashes
        hashes = np.concatenate([hashes[~is_common], hashes[is_common]])
    return hashes[:count]


def _common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that several documents of a bounded sample share, the most frequent ones first to stay."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text, n) for text in texts_of(batch.column(0))]
            values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["ngram", "n"])

    total = docs.count()
    sample = docs.select("text").sample(min(1.0, ORDER_SAMPLE / max(1, total)), seed=11) if total > ORDER_SAMPLE else docs.select("text")
    rows = (sample.mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "ngram").limit(COMMON).select("ngram").toArrow())
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _links(sets: list[np.ndarray], ids: list[int], side: np.ndarray, limit: Threshold) -> list[tuple[int, int]]:
    """Links within a block, or between its two sides, thinned to a spanning forest."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    rename = np.cumsum(counts > 1) - 1
    rows, columns = rows[shared], rename[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, 8_000_000 // len(sets))
    width = int(columns[-1]) + 1 if len(columns) else 0
    for first in range(0, width, step):
        a, b = np.searchsorted(columns, [first, first + step])
        part = np.zeros((len(sets), min(step, width - first)), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        overlap += part @ part.T
    linked = (overlap >= limit.overlap(sizes[:, None], sizes[None, :])) & np.triu(np.ones(overlap.shape, bool), 1)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found = []
    for i, j in zip(*np.nonzero(linked)):
        if (a := root(int(i))) != (b := root(int(j))):
            parent[b] = a
            found.append((ids[i], ids[j]))
    return found


def _candidate_edges(sets: DataFrame, limit: Threshold) -> DataFrame:
    """Edges between sets such that every linked pair is connected through them.

    Lists follow one order of all n-grams.  Of two linked sets, take the one whose
    list ends first: what the other one has of that list is in both lists, and it
    lacks few.  So the lists share many n-grams.  If all of those are crowded, both
    lists must be full of crowded n-grams; such sets meet at each of them.  Sets
    that share a passage with many others, but nothing else, have too few.
    """
    rows = sets.select("id", "n", F.explode("rarest").alias("ngram"))
    holders = rows.groupBy("ngram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = (rows.join(holders, "ngram").withColumn("crowded", F.col("holders") > PAIRED)
            .withColumn("crowds", F.sum(F.col("crowded").cast("int")).over(Window.partitionBy("id"))))
    # What a linked set must share of this one's list, and the least that any linked set's list can ask for.
    smaller = f"(({limit.percent} * n + 99) div 100)"
    must = lambda size: F.expr(f"least({size} - {limit.lacking(size)}, {limit.lacking(size)} div 2 + 2)")
    held = held.select("id", "n", "ngram", "crowded", (must("n") - F.col("crowds")).alias("wanted"),
                       (F.col("crowds") >= must(smaller)).alias("meets")).checkpoint()

    # Sizes of linked sets differ by one step at most, so the sets meet at one of two steps.
    step = F.floor(F.log("n") / (max(math.log(100 / limit.percent), 1e-9) * 1.000001))
    meeting = held.where("crowded and meets").select("id", "ngram", F.explode(F.array(step, step + 1)).alias("step"))
    chained = (meeting.join(meeting.groupBy("ngram", "step").agg(F.min("id").alias("u")), ["ngram", "step"])
               .where("id != u").select("u", F.col("id").alias("v")).distinct())

    a, b = held.where("not crowded").alias("a"), held.where("not crowded").alias("b")
    counted = (a.join(b, F.expr("a.ngram = b.ngram and (a.n < b.n or a.n = b.n and a.id < b.id)"))
               .where(F.expr(f"a.n * 100 >= b.n * {limit.percent}"))
               .groupBy(F.col("a.id").alias("u"), F.col("b.id").alias("v"))
               .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("a.wanted", "b.wanted")).alias("wanted")))
    return chained.unionByName(counted.where("shared >= wanted").select("u", "v"))


def _blocks(groups: DataFrame, limit: Threshold) -> DataFrame:
    """Deal each group's sets, in order of size, to pairs of blocks whose sizes can match."""
    # A block is full by n-grams and documents together.  Each set's place in its group is found from the sizes of
    # the parts before its own, so no task orders a whole group.
    weight = F.col("n") / BLOCK_NGRAMS + F.lit(1 / BLOCK_DOCS)
    cell = ["component", "n", "part"]
    groups = groups.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    parts = groups.groupBy(cell).agg((F.count(F.lit(1)) * weight).alias("fills"))
    before = Window.partitionBy("component").orderBy("n", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*cell, F.coalesce(F.sum("fills").over(before), F.lit(0.0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(cell).orderBy("id")) - 1
    placed = groups.withColumn("place", place).join(parts, cell).select(
        "id", "n", "component", F.floor(F.col("start") + F.col("place") * weight + 1e-9).alias("block"))
    spans = placed.groupBy("component", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    a, b = spans.alias("a"), spans.alias("b")
    pairs = (a.join(b, F.expr("a.component = b.component and a.block <= b.block"))
             .where(F.col("a.high") * 100 >= F.col("b.low") * limit.percent)
             .select("a.component", F.col("a.block").alias("first"), F.col("b.block").alias("second")))
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    return placed.join(sides, ["component", "block"]).select(
        "id", "component", "first", "second", (F.col("block") == F.col("second")).alias("side"))


def near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose n-gram sets are at least ``percent`` hundredths alike.

    Returns one row per document: the key, ``n_shingles`` (its set's size) and
    ``component_id``, the smallest key reachable through links, itself included.
    Null, empty and blank texts have no n-grams and no links.  Keys must be
    distinct integers.
    """
    limit = Threshold(percent)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, end in chunks(texts):
                sets = [ngram_set(t, n) for t in texts[start:end]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([_rarest(s, common.value, limit.listed(len(s))).view(np.int64) if len(s) else None
                              for s in sets], pa.list_(pa.int64()))], names=["id", "n", "digest", "rarest"])

    described = docs.mapInArrow(describe, "id long, n long, digest binary, rarest array<long>").checkpoint()
    whole = described.where("n > 0")
    first = whole.groupBy("digest").agg(F.min("id").alias("first_id"))
    sets = whole.join(first, "digest").where("id = first_id").select("id", "n", "rarest")
    groups = connected_components(_candidate_edges(sets, limit)).withColumnRenamed("node", "id")
    sized = groups.join(described.select("id", "n"), "id")
    # Few sets are left as a rule: then only their texts travel, else Spark joins by id.
    dealt = docs.join(bounded_broadcast(_blocks(sized, limit).checkpoint()), "id").select(
        "id", "component", "first", "second", "side", "text")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(6))))
        for _, block in itertools.groupby(rows, key=lambda row: row[:3]):
            ids, sides, sets = zip(*((row[4], row[3], ngram_set(row[5] or "", n)) for row in block))
            u, v = zip(*found) if (found := _links(list(sets), ids, np.array(sides), limit)) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    where = ["component", "first", "second"]
    links = (dealt.select(*where, "side", "id", "text").repartition(*where).sortWithinPartitions(*where)
             .mapInArrow(multiply, "u long, v long"))
    classes = connected_components(links).withColumnRenamed("node", "first_id")
    named = first.join(classes, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    linked = whole.join(named, "digest").select("id", "n", "component_id")
    return (linked.unionByName(described.where("n = 0").select("id", "n", F.col("id").alias("component_id")))
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id"))
