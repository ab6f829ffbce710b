"""Operators on documents against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postmood.llm import bpe, decontamination, ngram_join, repeats, spotsigs
from postmood.llm.components import connected_components
from postmood.llm.queries import tokenizer_path

WORDS = "the of and ein la über straße river stone cloud window 12 345 paper's light, dark. moon sun tree".split()


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(n))
    base, passage = text(120), text(25)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in (3, 60, 119)]
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(words))
    return [None, "", "  \n\t", "one", "two words", "One", base, base, *near, far, text(30) + " " + passage, passage,
            "é" * 120, "x" * 3000, "x" * 60, text(5000), text(90) + "\n" + passage + " " + text(4), "a\x00b 日本語 🇺🇦 <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 101, text, "kept", -1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_tokens int").repartition(3)


def by_id(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_repeats_match_brute_force(docs):
    texts, first = {i: t.encode() for i, t in by_id(docs).items()}, {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(texts[i][p:p + 50], i)
    for row in repeats.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < row.doc_id:
                gone[p:p + 50] = True
        assert row.kept == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(span.end - span.start for span in row.removed) == gone.sum()


def test_parts_of_repeats_grow_in_number_with_the_texts(spark, docs, monkeypatch):
    whole = {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "PART_BYTES", sum(len(t.encode()) for t in by_id(docs).values()) // 40)
    monkeypatch.setattr(repeats, "MARKS", 10)
    cut = repeats.remove_repeats(docs.withColumn("doc_id", F.col("doc_id") * 40))  # evenly spaced keys
    sizes = [len(part) for part in cut.select("doc_id", "kept").rdd.glom().collect()]
    assert len(sizes) >= 40 and max(sizes) < sum(sizes) / 4
    assert {row.doc_id // 40: row.kept for row in cut.collect()} == whole


def test_repeats_are_found_anywhere_in_a_very_long_text(spark):
    made = np.random.default_rng(5).integers(97, 123, 17_500_000, np.uint8).tobytes().decode()
    copied = [made[at:at + 80] for at in (5, (1 << 22) - 40, (1 << 24) - 40, 17_400_000)]
    long = spark.createDataFrame([(1, made), *((i, f"<{text}>") for i, text in enumerate(copied, 2))], "doc_id long, text string")
    rows = {row.doc_id: row.kept for row in repeats.remove_repeats(long).where("doc_id > 1").collect()}
    assert rows == {i: b"<>" for i in range(2, 6)}


def ngrams(text: str, n: int) -> set:
    words = text.encode().lower().split()
    return set(zip(*(words[i:] for i in range(n)))) if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_ngram_join_matches_brute_force(docs, n, percent):
    sets = {i: ngrams(t, n) for i, t in by_id(docs).items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_ngram_blocks_keep_groups_together(docs, monkeypatch):
    whole = set(ngram_join.near_duplicates(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 150)
    monkeypatch.setattr(ngram_join, "PAIRED", 2)
    assert set(ngram_join.near_duplicates(docs).collect()) == whole


def test_blocks_hold_few_documents_however_short(spark, monkeypatch):
    sizes, links = spark.range(900).selectExpr("id", "0L as component", "10L as n"), ngram_join.Threshold(90)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 100)
    blocks = ngram_join._blocks(sizes, links).groupBy("first", "second").count().collect()
    assert len(blocks) > 9 and max(row["count"] for row in blocks) <= 202


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (98, 99), (5, 5)], "u long, v long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_encoding_equals_the_tokenizer_library(docs):
    own, texts = Tokenizer.from_file(tokenizer_path()), by_id(docs)
    encoded = bpe.encode_documents(docs, tokenizer_path())
    assert encoded.columns == ["doc_id", "text", "component_id", "token_ids", "n_tokens"]
    for row in bpe.decode_documents(encoded, tokenizer_path()).collect():
        assert row.token_ids == own.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.decoded, row.n_tokens) == (texts[row.doc_id], len(row.token_ids))
    for row in bpe.encoding_digests(docs, tokenizer_path()).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_benchmark_items_are_found_whole_and_nothing_else(spark, docs):
    passage = made_up_texts()[13]
    items = spark.createDataFrame([(1, passage), (2, None), (3, " "), (4, "words that no text has in this order at all " * 3)],
                                  "item_id long, text string")
    holders = {i for i, t in by_id(docs).items() if passage in t}
    assert {(row.doc_id, row.item_id) for row in decontamination.contaminated(docs, items).collect()} == {(i, 1) for i in holders}
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == by_id(docs).keys() - holders


def leaks(text: str, item: str) -> bool:
    """Whether an item is found in a text, among other items made up for the test."""
    items = [(1, item), *((i, " ".join(f"word{i}x{k}" for k in range(20))) for i in range(2, 9))]
    return any(min(row[3:]) >= 0.8 for row in decontamination.BenchmarkIndex(items, 0.6).search([text]))


def test_benchmark_items_are_found_despite_signs_case_and_a_changed_word():
    item = "which river flows past the old stone mill near señora Óscar before it reaches the wide northern sea"
    words = item.split()
    for text in (item + ".!!", item.upper(), item.replace("northern", "(northern)"), item.replace("wide", "cold")):
        assert leaks(f"Some text before: {text} and some after", item)
    assert not leaks(" ".join(words[:12] + ["but", "nobody", "knows", "where", "it", "ends"]), item)
    assert not leaks(" ".join(words[:-4] + ["a", "lake", "far", "away"]), item)


def test_long_benchmark_items_are_found():
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioumnrst", k=7)) for _ in range(900)]
    for n in (64, 65, 300, 900):
        item = " ".join(words[:n])
        assert leaks("a few words before " * 9 + item + " and after" * 40, item)
        assert not leaks("a few words before " * 9 + " ".join(words[:n // 2]) + " and after" * 40, item)


def test_only_passages_that_may_hold_a_benchmark_item_are_scored(monkeypatch):
    """Items and texts are made up of the same words, so every passage holds words of many items."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioumnrst", k=6)) for _ in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=30))) for i in range(200)]
    texts = [" ".join(draw.choices(words, k=2000)) for _ in range(5)]
    texts[3] += f" {items[7][1]} and after"
    scored, scores = [], decontamination.BenchmarkIndex.scores
    monkeypatch.setattr(decontamination.BenchmarkIndex, "scores", lambda *args: scored.append(1) or scores(*args))
    found = decontamination.BenchmarkIndex(items, 0.6).search(texts)
    assert [row[:2] for row in found if min(row[3:]) >= 0.8] == [(3, 7)]
    assert len(scored) < 15  # of some 150 passages


def test_fingerprints_follow_edits(docs):
    texts = by_id(docs)
    order = sorted(texts, reverse=True)
    rows = {row.doc_id: row for row in spotsigs.compare_with_edits(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == spotsigs.fingerprint(text)
        assert 0 <= rows[i].near_next <= 1 and rows[i].near_edited == spotsigs.likeness(
            spotsigs.fingerprint(text), spotsigs.fingerprint(edited))


def test_likeness_does_not_depend_on_text_length():
    draw = random.Random(6)
    words = [draw.choice(["the", "of", "and"]) if i % 4 == 0 else "".join(draw.choices("aeioumnrst", k=6)) for i in range(400)]
    for n in range(20, 400, 20):
        text = " ".join(words[:n])
        assert spotsigs.likeness(spotsigs.fingerprint(text), spotsigs.fingerprint(f"{text} {words[n]}")) > 0.7
    table = [word for i, word in enumerate(words) if i % 4]
    one = spotsigs.fingerprint(" ".join(table))
    assert spotsigs.likeness(one, spotsigs.fingerprint(" ".join([*table[:90], "the", *table[90:]]))) > 0.7


def test_similar_fingerprints_match_all_pairs(spark, docs):
    prints = {i: spotsigs.fingerprint(t) for i, t in by_id(docs).items()}
    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
    wanted = {(min(a, b), max(a, b)) for x, a in first.items() for y, b in first.items()
              if a != b and spotsigs.likeness(x, y) >= 0.8}
    frame = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint string")
    assert {(row.first_id, row.second_id) for row in spotsigs.similar_pairs(frame).collect()} == wanted and wanted


@pytest.mark.parametrize("work", [
    repeats.remove_repeats, ngram_join.near_duplicates, spotsigs.compare_with_edits,
    lambda docs: bpe.encode_documents(docs, tokenizer_path())])
def test_empty_tables_give_no_rows(docs, work):
    assert work(docs.where("doc_id < 0")).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_path())
