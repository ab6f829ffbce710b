"""Operators on vectors and ranked search against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmood.llm import ranked_search, vector_search, whitening
from postmood.llm.vectors import LIMIT

VECTORS = "vec_id long, embedding array<float>, score string, rank int"


def made_up_vectors() -> list[tuple]:
    """Clusters, many copies of one vector, ties, short, huge and unusable vectors."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [centres[i % 4] + draw.normal(size=6) * 0.1 for i in range(500)] + [np.ones(6) * 0.5] * 700
    rows += [draw.integers(-1, 2, 6) / 2 for _ in range(200)]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [[1.0, 2.0], [], [3e30, 0.0, -3e30], [float("nan")] * 6, [float("inf"), 1.0], [None, 1.0], None]
    order = draw.permutation(len(vectors) + len(odd))
    return [(int(i), vector, "kept", 1) for i, vector in zip(order, vectors + odd)] + [(None, [1.0] * 6, None, None)]


def usable(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    kept = [(row[0], row[1]) for row in rows if row[0] is not None and row[1] is not None
            and all(x is not None and math.isfinite(x) for x in row[1])]
    scaled = [[min(max(math.floor(1024 * x), -LIMIT), LIMIT) for x in v] + [0] * (6 - len(v)) for _, v in kept]
    return np.array([i for i, _ in kept]), np.array(scaled, np.int64)


@pytest.mark.parametrize("leaf,shard", [(256, 1 << 25), (8, 400)])
def test_highest_scores_match_all_products(spark, monkeypatch, leaf, shard):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", shard)
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    rows = made_up_vectors()
    ids, points = usable(rows)
    expected = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
        expected |= {(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)}
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = vector_search.highest_scores(df, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)


def test_rows_that_share_a_key_are_one_item(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [0.5, 0.0]), (3, [1.0, 1.0]), (1, [1.0, 0.0])]
    got = vector_search.highest_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1)
    assert [tuple(row) for row in got.orderBy("rank").collect()] == [(1, 1, 2, 2 * 1024 ** 2), (1, 2, 3, 1024 ** 2)]


def test_whitened_rows_match_numpy(spark):
    rows = [row for row in made_up_vectors() if row[1] is None or max(map(abs, filter(None, row[1])), default=0) != np.float32(3e30)]
    ids, points = usable(rows)
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3), components=4).toPandas()
    assert len(got) == 4 * len(ids) and got.identity_error.max() < 1e-9
    centred = points - points.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(ids))
    for component, rows_of in got.groupby("component"):
        rows_of = rows_of.set_index("vec_id").loc[ids]
        expected = centred @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(rows_of.whitened @ expected), len(ids))
        assert np.allclose(rows_of.explained, values[-component] / values.sum())
        assert (rows_of.deviation == ((len(ids) * points - points.sum(axis=0)) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("spread", [np.ones(9), np.r_[5.0, 5, 5, 5, 1, 1, 0, 0, 0], np.arange(9.0), np.zeros(9), np.ones(1), np.r_[1, 1e-9]])
def test_eigenvectors_of_equal_and_missing_eigenvalues(spread):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spread),) * 2))[0]
    matrix = turn * spread @ turn.T
    values, vectors = whitening.leading_eigenvectors(matrix, len(spread))
    assert np.allclose(values, np.sort(spread)[::-1], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(spread)), atol=1e-12)


def test_vectors_without_spread_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(row.whitened, row.deviation, row.explained) for row in whitening.whiten(same).collect()} == {(None, 0, 0.0)}
    for rows in (same.limit(0), same.select("vec_id", F.lit(None).cast("array<float>").alias("embedding"))):
        assert whitening.whiten(rows).count() == 0
        assert vector_search.highest_scores(rows, F.lit(True)).count() == 0


WORDS = "the The of river42 stone ÉTÉ été cloud, window.light sun's 日本語 x".split()


def made_up_documents() -> list[tuple]:
    draw = np.random.default_rng(7)
    text = lambda n: " ".join(f"{draw.choice(WORDS)}{'' if draw.random() < 0.5 else draw.integers(80)}" for _ in range(n))
    texts = [text(int(draw.integers(1, 60))) for _ in range(300)] + [text(40)] * 50 + [text(30_000), None, "", " .,! ", "river42"]
    return [(i * 37 % 1009, words, 1.0) for i, words in enumerate(texts)]


@pytest.mark.parametrize("group,part,run", [(256, 10 ** 6, 4096), (5, 300, 40)])
def test_ranked_documents_match_brute_force(spark, monkeypatch, group, part, run):
    for name, value in (("GROUP_ITEMS", group), ("PART_CHARS", part), ("RUN_DOCS", run)):
        monkeypatch.setattr(ranked_search, name, value)
    docs = made_up_documents()
    items = [(i, docs[5 * i][1]) for i in range(30)] + [(30, None), (31, ""), (32, "nowhere"), (33, "the the of"), (33, "sun 日本語")]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(text)) for i, text, _ in docs}
    holding = Counter(term for found in counts.values() for term in found)
    documents, length = sum(map(bool, counts.values())), sum(found.total() for found in counts.values())
    wanted: dict[int, set] = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    expected = set()
    for item, words in wanted.items():
        scores = []
        for i, found in counts.items():
            norm = 10 + 90 * found.total() * documents // length
            scores.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[word] + 1)))
                                * (10 ** 9 * found[word] // (1000 * found[word] + 8 * norm)) for word in words), i))
        expected |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1) if score}
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(4),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)


def test_ranking_without_documents_or_items(spark):
    docs = spark.createDataFrame(made_up_documents()[:9], "doc_id long, text string, score double")
    items = spark.createDataFrame([(1, "the river42")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
