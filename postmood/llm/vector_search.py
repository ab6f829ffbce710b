"""Exact highest inner products among vectors, by one KD-tree per shard.

A bounded sample plans median splits that deal all vectors to shards, so that like
vectors meet.  Each task holds one shard as a KD-tree with tight boxes and answers
queries best-first: the node whose box allows the highest product is opened next,
until none can beat the k-th best found.

Every query first searches its own shard.  Its k-th best product then goes with it
to the other shards, and only to those whose box could hold something better.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.llm.vectors import scaled, usable_vectors
from postmood.operators.materialize import checkpointed

K = 10
#: Vectors in a leaf of a tree.
LEAF = 256
#: Components held by one shard at most, in expectation (128 MB).
SHARD_COMPONENTS = 1 << 25
#: There is a shard for each core, up to this number: queries travel to many of them.
MIN_SHARDS = 128
#: Vectors that plan the splits between shards, in expectation; results don't depend on them.
SAMPLE = 8192
#: Queries answered at once by a task.
BLOCK = 512

DEALT = "shard int, asks boolean, id long, vector binary, floor long, floor_id long"
FOUND = "shard int, query long, vector binary, ids array<long>, scores array<long>, low binary, high binary"


class Split(NamedTuple):
    """A cut between shards: vectors up to ``value`` in ``axis`` go to ``left``."""

    axis: int
    value: int
    left: Split | Shards
    right: Split | Shards


class Shards(NamedTuple):
    """Shards that share one region, as equal vectors can't be cut apart."""

    first: int
    count: int


def plan_shards(sample: np.ndarray, count: int, first: int = 0) -> Split | Shards:
    """Median splits of a sample into ``count`` shards of about equal size."""
    spread = np.ptp(sample, axis=0) if len(sample) else np.zeros(0)
    if count == 1 or not spread.any():
        return Shards(first, count)
    axis = int(spread.argmax())
    values = np.sort(sample[:, axis])
    value = values[(len(values) - 1) // 2]
    if value == values[-1]:
        value = values[np.searchsorted(values, value) - 1]
    below = sample[:, axis] <= value
    left = min(max(round(count * below.mean()), 1), count - 1)
    return Split(axis, value, plan_shards(sample[below], left, first),
                 plan_shards(sample[~below], count - left, first + left))


def shard_of(plan: Split | Shards, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Number of the shard of each vector."""
    if isinstance(plan, Shards):
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return plan.first + (mixed % np.uint64(plan.count)).astype(np.int32)
    out, below = np.empty(len(ids), np.int32), points[:, plan.axis] <= plan.value
    for side, part in ((below, plan.left), (~below, plan.right)):
        out[side] = shard_of(part, ids[side], points[side])
    return out


def highest_products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Largest product of each query with any point in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def exact_type(*parts: np.ndarray) -> type:
    """Floating point where it holds every sum of products exactly, else 64-bit integers."""
    largest = np.prod([float(np.abs(part).max(initial=1)) for part in parts])
    return np.float64 if largest * parts[0].shape[1] < 2 ** 52 else np.int64


class Tree:
    """KD-tree of one shard, split at medians of the widest axis, with tight boxes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.ranges, self.children, low, high, least = [(0, len(ids))], [], [], [], []
        for start, end in self.ranges:  # grows while it is read
            part, numbers = points[start:end], ids[start:end]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            least.append(int(numbers.min()))
            if end - start <= LEAF:
                self.children.append(0)
                continue
            spread = high[-1].astype(np.int64) - low[-1]
            # Equal vectors are split by id: ties go to the smaller one.
            order = np.argpartition(part[:, spread.argmax()] if spread.any() else numbers, (end - start) // 2)
            points[start:end], ids[start:end] = part[order], numbers[order]
            self.children.append(len(self.ranges))
            middle = start + (end - start) // 2
            self.ranges += [(start, middle), (middle, end)]
        self.low, self.high, self.least = np.array(low), np.array(high), least

    def best(self, query: int, vector: np.ndarray, bounds: list, k: int, floor: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors that beat ``floor`` (score, id), best first.

        Vectors with the query's own id don't count; of several with one id, the best does.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = [(-bounds[0], self.least[0], 0)]
        while waiting:
            bound, least, node = heapq.heappop(waiting)
            if (bound, least) > (-floor[0], floor[1]):
                break
            child = self.children[node]
            if child:
                for part in (child, child + 1):
                    heapq.heappush(waiting, (-bounds[part], self.least[part], part))
                continue
            start, end = self.ranges[node]
            found = self.points[start:end].astype(vector.dtype) @ vector
            near = np.flatnonzero(found >= floor[0])
            near = near[self.ids[start:end][near] != query]
            if not len(near):
                continue
            ids = np.concatenate([ids, self.ids[start:end][near]])
            scores = np.concatenate([scores, found[near].astype(np.int64)])
            order = np.lexsort((ids, -scores))
            _, first = np.unique(ids[order], return_index=True)
            order = order[np.sort(first)[:k]]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                floor = min((floor, (int(scores[-1]), int(ids[-1]))), key=lambda f: (-f[0], f[1]))
        return ids, scores


#: Every vector beats this (score, id).
NO_FLOOR = (-(1 << 63) + 1, (1 << 63) - 1)


def _points(column: pa.BinaryArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width)


def _rows(names: str, *columns: list) -> pa.RecordBatch:
    """A batch with the columns of a schema such as DEALT or FOUND; missing columns are null."""
    kinds = {"int": pa.int32(), "boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in names.split(", ")]
    padded = [*columns, *[[None] * len(columns[0])] * (len(fields) - len(columns))]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(padded, fields)],
                                      names=[name for name, _ in fields])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Pieces of the batches that hold one shard's vectors or one shard's queries."""
    for batch in batches:
        kind = np.asarray(batch.column(0)).astype(np.int64) * 2 + np.asarray(batch.column(1).cast(pa.int8()))
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(kind[start]) // 2, bool(kind[start] % 2), batch.slice(start, end - start)


def _search_shards(dealt: DataFrame, shards: int, width: int, k: int) -> DataFrame:
    """Answer every query within the shard it was dealt to; one more row per shard has its box."""
    def answer(tree: Tree, shard: int, asked: pa.RecordBatch) -> pa.RecordBatch:
        queries = _points(asked.column(3), width)
        queries = queries.astype(exact_type(queries, np.stack([tree.low[0], tree.high[0]])))
        bounds = highest_products(queries, tree.low, tree.high)
        numbers = [asked.column(i).to_pylist() for i in (2, 4, 5)]
        hits = [tree.best(query, vector, bound.tolist(), k, (floor, floor_id))
                for query, floor, floor_id, vector, bound in zip(*numbers, queries, bounds)]
        return _rows(FOUND, [shard] * len(hits), numbers[0], asked.column(3).to_pylist(), *zip(*hits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, pieces in groupby(_in_order(batches), key=lambda piece: piece[0]):
            held, tree = [], None
            for _, asks, piece in pieces:  # a shard's vectors come before its queries
                if not asks:
                    held.append((np.asarray(piece.column(2)), _points(piece.column(3), width)))
                    continue
                tree = tree or Tree(*map(np.concatenate, zip(*held)))
                for at in range(0, len(piece), BLOCK):
                    yield answer(tree, shard, piece.slice(at, BLOCK))
            low = np.min([points.min(axis=0) for _, points in held], axis=0)
            high = np.max([points.max(axis=0) for _, points in held], axis=0)
            yield _rows(FOUND, [shard], [None], [None], [None], [None], [low.tobytes()], [high.tobytes()])

    return (dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
            .mapInArrow(run, FOUND))


def highest_scores(df: DataFrame, asks: Column, key: str = "vec_id", vector: str = "embedding", k: int = K) -> DataFrame:
    """The k vectors with the highest inner product for every row where ``asks`` is true.

    Returns ``query_id``, ``rank`` (from 1), the key and ``score``: the product of the
    vectors' components, each floor(1024 * component).  Ties go to the smaller key.

    Rows with a null key or vector, or with null or non-finite components, take no part.
    Shorter vectors are filled up with zeros, and components beyond 65,536 count as that.
    Rows that share a key are one item, which is as good as its best row and never
    finds itself.
    """
    spark = df.sparkSession
    vectors = usable_vectors(df, key, vector, asks=F.coalesce(asks, F.lit(False)))
    count, width = vectors.agg(F.count("id"), F.max(F.size("vector"))).first()
    schema = f"query_id long, rank int, `{key}` long, score long"
    if not count:
        return spark.createDataFrame([], schema)
    width = max(width, 1)
    sample = vectors.select("vector").sample(min(1.0, SAMPLE / count), seed=1).toArrow().column(0).combine_chunks()
    shards = max(ceil(count * width / SHARD_COMPONENTS), min(spark.sparkContext.defaultParallelism, MIN_SHARDS))
    plan = plan_shards(scaled(sample, width), shards)

    def dealt(ask: bool) -> DataFrame:
        """All vectors with their shards and, if ``ask``, the queries among them once more."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, points = np.asarray(batch.column(0)), scaled(batch.column(1), width)
                shard, asking = shard_of(plan, ids, points), np.asarray(batch.column(2).cast(pa.int8())) * ask
                for role, chosen in ((False, slice(None)), (True, asking > 0)):
                    size = len(ids[chosen])
                    yield _rows(DEALT, shard[chosen], np.full(size, role), ids[chosen], [p.tobytes() for p in points[chosen]],
                                np.full(size, NO_FLOOR[0]), np.full(size, NO_FLOOR[1]))
        return vectors.mapInArrow(run, DEALT)

    found = checkpointed(_search_shards(dealt(ask=True), shards, width, k))
    boxes = found.where("query IS NULL").select("shard", "low", "high").collect()
    low, high = (np.frombuffer(b"".join(box[side] for box in boxes), np.int32).reshape(-1, width) for side in ("low", "high"))
    numbers = np.array([box.shard for box in boxes])

    def send_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                shard, ids, vector_bytes, hits, scores = batch.slice(at, BLOCK).columns[:5]
                queries = _points(vector_bytes, width)
                queries = queries.astype(exact_type(queries, np.concatenate([low, high])))
                floors = np.array([(s[-1], i[-1]) if len(i) == k else NO_FLOOR
                                   for s, i in zip(scores.to_pylist(), hits.to_pylist())], np.int64)
                worth = highest_products(queries, low, high) >= floors[:, :1]
                asked, target = np.nonzero(worth & (numbers != np.asarray(shard)[:, None]))
                yield _rows(DEALT, numbers[target], np.ones(len(asked), bool), np.asarray(ids)[asked],
                            vector_bytes.take(pa.array(asked)), *floors[asked].T)

    if len(boxes) > 1:
        elsewhere = found.where("query IS NOT NULL").mapInArrow(send_on, DEALT)
        found = found.unionByName(_search_shards(dealt(ask=False).unionByName(elsewhere), shards, width, k))
    pairs = (found.where("query IS NOT NULL").select(F.col("query").alias("query_id"),
                                                     F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
             .groupBy("query_id", F.col("hit.ids").alias(key)).agg(F.max("hit.scores").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
