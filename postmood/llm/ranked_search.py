"""Exact ranking of all documents for many items at once, by dual-tree search.

Documents are encoded once as counts of the items' terms.  Each task then keeps the
best documents per item and searches its documents in runs: one hierarchy over the
items and one over the run's documents hold, per term, the largest value below each
node.  The product of two nodes bounds every score between them, so a pair of nodes
that can't beat the weakest k-th best score of its items is dropped as a whole.

Scores are whole numbers: a term's weight times a saturating function of its
count, which allows for the document's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.session import new_run_dir

K = 10
#: Characters of items that are searched in one pass over the documents.
PART_CHARS = 50_000_000
#: Items and distinct terms of one hierarchy over items, at most (one item may have more terms).
GROUP_ITEMS, GROUP_TERMS = 256, 16_384
#: Items and documents in a leaf.
ITEM_LEAF, DOC_LEAF = 8, 32
#: Documents in one hierarchy.
RUN_DOCS = 4096
#: A term's values: its count times 10^9, over a thousand counts and eight times the document's length norm.
TOP, PER_COUNT, PER_NORM = 1_000_000_000, 1000, 8
#: Share of the length norm that depends on the length, in percent.
LENGTH_PERCENT = 90
#: Bytes of terms: digits, letters (A-Z become lower-case) and everything beyond ASCII; others part terms.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()

ENCODED = "doc_id long, n long, terms array<int>, counts array<int>"
BEST = "item int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, repeats included."""
    return text.translate(TERM_BYTES).split()


class Items(NamedTuple):
    """Items searched together: ids, and each one's distinct terms as columns of one vocabulary."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def item_parts(items: DataFrame, key: str, text: str) -> Iterator[Items]:
    """Items in parts of bounded size, one after another; rows that share a key are one item."""
    whole = items.where(F.col(text).isNotNull()).groupBy(key).agg(F.array_join(F.collect_set(text), " "))
    ids, terms, vocabulary, chars = [], [], {}, 0
    for number, words in whole.toLocalIterator():
        ids.append(number)
        terms.append(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in set(terms_of(words.encode()))], np.int64))
        chars += len(words)
        if chars > PART_CHARS:
            yield Items(ids, terms, vocabulary)
            ids, terms, vocabulary, chars = [], [], {}, 0
    if ids:
        yield Items(ids, terms, vocabulary)


def encode(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document: its number of terms, and how often it has each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for words in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms_of(words or b"")
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array([v for counts in found for v in part(counts)], pa.int32()))
                     for part in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, ENCODED)


def holders(encoded: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all terms with repeats, and how many documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            sizes = np.asarray(batch.column(0))
            totals[:size] += np.bincount(np.asarray(batch.column(1).flatten()), minlength=size)
            totals[size:] += (sizes > 0).sum(), sizes.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["place", "total"])

    totals = np.zeros(size + 2, np.int64)
    for place, total in (encoded.select("n", "terms").mapInArrow(run, "place long, total long")
                         .groupBy("place").agg(F.sum("total")).collect()):
        totals[place] = total
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _halved(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of a hierarchy from its one root down to the leaves: each node has its children's maxima."""
    size = 1 << (len(leaves) - 1).bit_length()
    levels = [np.pad(leaves, ((0, size - len(leaves)), (0, 0)))]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
    return levels


def _heaviest(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Column with the largest value in each row, so that like rows can be put side by side."""
    order = np.lexsort((columns, values, rows))
    last = np.flatnonzero(np.diff(rows[order], append=count))
    out = np.zeros(count, np.int64)
    out[rows[order[last]]] = columns[order[last]]
    return out


class ItemTree:
    """A hierarchy over some items, and the best documents found for each of them."""

    def __init__(self, numbers: np.ndarray, terms: list[np.ndarray], weights: np.ndarray, k: int) -> None:
        used = np.unique(np.concatenate([terms[i] for i in numbers]))
        self.column = np.full(len(weights), -1)
        self.column[used] = np.arange(len(used))
        self.numbers, self.weights = numbers, np.zeros((-len(numbers) % ITEM_LEAF + len(numbers), len(used)))
        for row, i in enumerate(numbers):
            self.weights[row, self.column[terms[i]]] = weights[terms[i]]
        self.levels = _halved(self.weights.reshape(-1, ITEM_LEAF, len(used)).max(axis=1))
        self.scores = np.zeros((len(self.weights), k))
        # Places that are still free have the score 0, which no document can tie with.
        self.ids = np.full((len(self.weights), k), np.iinfo(np.int64).min)

    def weakest(self) -> np.ndarray:
        """Per leaf, the lowest k-th best score; leaves that only fill up the hierarchy need nothing."""
        kth = np.where(np.arange(len(self.weights)) < len(self.numbers), self.scores[:, -1], np.inf)
        out = np.full(len(self.levels[-1]), np.inf)
        out[:len(kth) // ITEM_LEAF] = kth.reshape(-1, ITEM_LEAF).min(axis=1)
        return np.maximum(out, 1)

    def search(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Take in a run of documents, given as the values of their terms."""
        columns = self.column[terms]
        rows, columns, values = (part[columns >= 0] for part in (rows, columns, values))
        if not len(rows):
            return
        # Documents with the same telling term become neighbours; those without any term drop out.
        telling = _heaviest(rows, columns, values * self.weights.max(axis=0)[columns], len(ids))
        held = np.unique(rows)
        held = held[np.argsort(telling[held], kind="stable")]
        place = np.zeros(len(ids), np.int64)
        place[held] = np.arange(len(held))
        ids, rows, width = ids[held], place[rows], self.weights.shape[1]
        order = np.argsort(rows, kind="stable")
        rows, columns, values = rows[order], columns[order], values[order]
        leaves = np.zeros((-(-len(ids) // DOC_LEAF), width))
        np.maximum.at(leaves.ravel(), rows // DOC_LEAF * width + columns, values)
        for leaf, near in self.open_pairs(_halved(leaves)):
            start, end = np.searchsorted(rows, [leaf * DOC_LEAF, (leaf + 1) * DOC_LEAF])
            dense = np.zeros((min(DOC_LEAF, len(ids) - leaf * DOC_LEAF), width))
            dense[rows[start:end] - leaf * DOC_LEAF, columns[start:end]] = values[start:end]
            self.keep(near, ids[leaf * DOC_LEAF:(leaf + 1) * DOC_LEAF], dense)

    def open_pairs(self, documents: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves of documents with the item leaves they may still serve, most promising first."""
        weakest, wanted = [self.weakest()], np.ones((1, 1), bool)
        while len(weakest[0]) > 1:
            weakest.insert(0, np.minimum(weakest[0][::2], weakest[0][1::2]))
        for depth in range(max(len(self.levels), len(documents))):
            items, docs = min(depth, len(self.levels) - 1), min(depth, len(documents) - 1)
            for axis, level in enumerate((self.levels[items], documents[docs])):
                if wanted.shape[axis] < len(level):
                    wanted = wanted.repeat(2, axis=axis)
            rows, columns = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
            bounds = np.zeros(wanted.shape)
            bounds[np.ix_(rows, columns)] = self.levels[items][rows] @ documents[docs][columns].T
            wanted &= bounds >= weakest[items][:, None]
        bounds = np.where(wanted, bounds, 0)
        for leaf in np.argsort(-bounds.max(axis=0), kind="stable"):
            near = np.flatnonzero(bounds[:, leaf] >= self.weakest())
            if len(near):
                yield int(leaf), near

    def keep(self, leaves: np.ndarray, ids: np.ndarray, dense: np.ndarray) -> None:
        """Score documents for the items of some leaves and keep each item's best."""
        items = (leaves[:, None] * ITEM_LEAF + np.arange(ITEM_LEAF)).ravel()
        scores = self.weights[items] @ dense.T
        better = scores >= np.maximum(self.scores[items, -1:], 1)
        items, scores = items[better.any(axis=1)], scores[better.any(axis=1)]
        scores = np.hstack([self.scores[items], scores])
        numbers = np.hstack([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))])
        order = np.lexsort((numbers, -scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(scores, order, axis=1)
        self.ids[items] = np.take_along_axis(numbers, order, axis=1)


def item_groups(terms: list[np.ndarray], holding: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the items for each hierarchy, like ones together."""
    size = np.array([len(part) for part in terms])
    rows, columns = np.repeat(np.arange(len(terms)), size), np.concatenate(terms)
    shared = np.bincount(columns, minlength=len(holding))[columns] > 1
    telling = _heaviest(rows, columns, shared / (1.0 + holding[columns]), len(terms))
    group, used = [], set()
    for i in np.argsort(telling, kind="stable"):
        if not size[i]:
            continue
        if group and (len(group) == GROUP_ITEMS or len(used.union(terms[i].tolist())) > GROUP_TERMS):
            yield np.array(group)
            group, used = [], set()
        group.append(i)
        used.update(terms[i].tolist())
    if group:
        yield np.array(group)


def _best_documents(encoded: DataFrame, items: Items, k: int) -> DataFrame:
    """Each task's best documents per item of one part."""
    documents, length, holding = holders(encoded, len(items.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], float)
    groups, terms = list(item_groups(items.terms, holding)), items.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [ItemTree(group, terms, weights, k) for group in groups]
        for batch in batches:
            for at in range(0, len(batch), RUN_DOCS):
                ids, sizes, lists, counts = batch.slice(at, RUN_DOCS).columns
                rows = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.asarray(sizes) * documents // max(length, 1)
                counts = np.asarray(counts.flatten()).astype(np.int64)
                values = TOP * counts // (PER_COUNT * counts + PER_NORM * norm[rows])
                for tree in trees:
                    tree.search(np.asarray(ids), rows, np.asarray(lists.flatten()), values)
        for tree in trees:
            place, rank = np.nonzero(tree.scores[:len(tree.numbers)])
            yield pa.RecordBatch.from_arrays([
                pa.array(tree.numbers[place], pa.int32()), pa.array(tree.ids[place, rank]),
                pa.array(tree.scores[place, rank].astype(np.int64))], names=["item", "doc_id", "score"])

    return encoded.where("doc_id IS NOT NULL").mapInArrow(run, BEST)


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text", k: int = K) -> DataFrame:
    """The k best documents for every item: the item's key, ``rank`` (from 1), the key and ``score``.

    Only documents that share a term with the item are ranked; equal scores go by
    ascending key.  A null or empty text has no terms.  Rows of items that share a key
    are one item; repeated rows of documents are ranked one by one, and a document
    without a key counts for the terms' weights but is not returned.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"`{item_key}` long, doc_id long, score long")
    for number, part in enumerate(item_parts(items.select(item_key, text), item_key, text)):
        folder = f"{new_run_dir(spark, 'ranked-search')}/{number}"
        encode(docs, part.vocabulary, key, text).write.parquet(folder)
        names = spark.createDataFrame(list(enumerate(part.ids)), f"item int, `{item_key}` long")
        best = _best_documents(spark.read.parquet(folder), part, k)
        found = found.unionByName(best.join(F.broadcast(names), "item").drop("item"))
    order = Window.partitionBy(item_key).orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(item_key, "rank", F.col("doc_id").alias(key), "score"))
