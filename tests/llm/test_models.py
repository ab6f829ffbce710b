"""Operators with trained parts, and web archives, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postmood.llm import decontamination, language_model, pii, toxicity, url_filter, warc
from postmood.llm.common import most_frequent
from postmood.llm.queries import URL_RULES

PLAIN = "the river runs past old stone houses and every window shows another garden in the sun".split()


@pytest.fixture(scope="module")
def texts(spark):
    """Ordered made-up sentences; every fourth has an insult invented for the test."""
    draw, rows = random.Random(2), []
    for i in range(240):
        start = draw.randrange(len(PLAIN))
        words = (PLAIN[start:] + PLAIN[:start]) * 3 + ["".join(draw.choices("aeioumnrst", k=7)) for _ in range(40)]
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice(["blorpface", "blorpish", "snargle"])
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    return spark.createDataFrame(rows + [(900, None, None, "x"), (901, "", 0, "x")], "doc_id long, text string, toxic int, score string")


def test_language_model_scores_whole_texts(texts):
    texts = texts.withColumn("text", F.substring_index("text", " ", 50))
    train = texts.where("doc_id % 5 != 0")
    counts = Counter(w for row in train.collect() for w in language_model.tokens(row.text or ""))
    total = sum(counts.values())
    rows = {row.doc_id: row for row in language_model.score_documents(texts, train).collect()}
    assert len(rows) == texts.count()
    for row in texts.collect():
        words, got = language_model.tokens(row.text or ""), rows[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got.base_score == pytest.approx(base) and got.train_tokens == total
        assert (got.n_tokens, got.n_known) == (len(words), sum(counts[w] > 0 for w in words))
    held = [row for row in rows.values() if row.doc_id % 5 == 0 and row.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held), "context must help on unseen texts"


def test_a_text_scores_alike_alone_and_among_others():
    network = language_model.RecurrentNetwork()
    draw = random.Random(1)
    made = [language_model.np.array([draw.randrange(900) for _ in range(n)], "i4") for n in (1, 300, 77, 5)]
    together = network.read(made)
    assert together == pytest.approx([network.read([one])[0] for one in made], rel=1e-4)


def test_toxicity_on_held_out_texts(texts):
    model = toxicity.learn_toxicity(texts, texts.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scored = texts.where("doc_id % 3 = 1").withColumn("score", toxicity.toxicity(model, texts.text)).collect()
    assert [row for row in scored if (row.score >= 0.7) != bool(row.toxic)] == []
    assert model.score("what a BL0RPFACE") >= 0.7 and model.score("blоrpface said it") >= 0.7  # Cyrillic o
    assert model.score("") < 0.7 and model.score("a river " * 20_000) < 0.7
    assert toxicity.learn_toxicity(texts, texts.where("false").select("doc_id", "toxic")).score("anything") < 0.7


def test_short_toxic_words_are_learned(texts):
    short = texts.withColumn("text", F.regexp_replace("text", "blorpface|blorpish|snargle", "zug"))  # an invented insult
    model = toxicity.learn_toxicity(short, short.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scored = short.where("doc_id % 3 = 1").withColumn("score", toxicity.toxicity(model, short.text)).collect()
    assert [row for row in scored if (row.score >= 0.7) != bool(row.toxic)] == []
    assert model.hits("zug, zugs and azug") == [(0, "zug ")]


def test_many_labelled_texts_take_no_more_memory_than_a_few():
    draw, peaks = random.Random(3), []
    made = [" ".join("".join(draw.choices("aeioumnrst", k=9)) for _ in range(200)) for _ in range(500)]
    for some in (made[:100], made):
        batch = pa.RecordBatch.from_arrays([pa.array(some), pa.array([0] * len(some), pa.int32())], names=["text", "toxic"])
        tracemalloc.start()
        for _ in toxicity._stem_counts(iter([batch])):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
    stems = {stem for part in toxicity._stem_counts(iter([batch])) for stem in part.column(0).to_pylist()}
    assert stems == {word[:n] for text in made for word in text.split() for n in range(4, 10)}


def test_exception_phrases_cover_their_hits():
    model = toxicity.ToxicityModel({"trash": 3.0}, {("white", "trash")})
    assert [stem for _, stem in model.hits("trash talk, unwhite trash, white trash, rubtrash")] == ["trash", "trash"]


URLS = {"https://A.example.ORG/es/1": "example.org/es/", "http://example.org/en/12": "example.org/en/1",
        "http://example.org/en/2?x": "org/", "https://www.shop.com/fr/7#top": "com/fr/", "ftp://com/de/": "com/de/",
        "http://example.org": None, "http://notcom/fr/": None, "no scheme": None, "": None, None: None}


def test_url_rules_and_models(spark):
    rows = [(i, url, "x") for i, url in enumerate(URLS)]
    rows += [(100 + i, f"http://{'good' if i % 2 else 'bad'}{i}.com/{'fr' if i % 2 else 'de'}/page", "x") for i in range(80)]
    rows += [(500, "http://good1000.net/fr/page", "x"), (501, "http://bad1000.net/de/page", "x")]
    got = {row.page_id: row for row in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, verdict string"), URL_RULES).collect()}
    assert [got[i].rule for i in range(len(URLS))] == list(URLS.values())
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/1") and got[9].host == ""
    assert (got[500].verdict, got[501].verdict) == ("allow", "block")


@pytest.mark.parametrize("segment_bytes", [48_000, 700])
def test_archives_return_every_page(spark, tmp_path, monkeypatch, segment_bytes):
    monkeypatch.setattr(warc.page_records, "__defaults__", (segment_bytes,))
    pages = [(1, "http://a/", "<p>one</p>"), (2, None, None), (3, "http://b/\r\nX: y", ""), (4, "u", "WARC/1.1\r\n\r\n" * 9000),
             (5, "u", "<p>one</p>"), (6, "u", "é\r\n" * 40_000)]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    rows = {row.page_id: row for row in warc.round_trip(frame).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        newest = max(i for i, _, other in pages if (other or "") == (html or ""))
        assert row.refers_to == (None if newest == page_id else newest)
        assert row.payload is None if newest != page_id else bytes(row.payload) == payload


def test_a_missing_segment_is_an_error():
    records = list(warc.page_records(1, "u", b"x" * 5000, None, 700))
    assert len(records) > 5
    parsed = [next(warc.parse_records(record + warc.END)) for record in records]
    assert [int(h["warc-segment-number"]) for h, _ in parsed] == list(range(1, len(records) + 1))
    assert warc.dechunked(b"".join(block for _, block in parsed).partition(warc.END)[2]) == b"x" * 5000
    with pytest.raises(ValueError):
        warc.dechunked(warc.chunked(b"x" * 50)[:20] + b"\r\n0\r\n\r\n")


# Invented personal data; the card numbers only pass the checksum.
PRIVATE = ["mail a.b+c@ex-1.example.com now", "a@b.c.d%x@y.z and x@y, @@", "at 10.0.255.1.7 or 300.1.1.1 or 1.2.3", "card 4111 1111 1111 1111.",
           "4111111111111112", "call +1 (644) 555-0100 or +12", "+1 (843) 555-0172 170.106.4.9", "9" * 5000, "a" * 20_000, "1.1." * 3000, "", None]


def plain_patterns(text: str) -> str:
    """The fixed patterns as plain regular expressions, for comparison."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return pii.written(found)


def test_personal_data(spark):
    short = [text for text in PRIVATE if text is None or len(text) < 12_001]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(short * 8)], "doc_id long, text string, spans string")
    field = pii.learn_field(docs)
    for row in pii.personal_data(docs, field).collect():
        base = plain_patterns(short[row.doc_id % len(short)] or "")
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) - {""} <= set(row.spans.split(","))
    masked = [row.text for row in docs.withColumn("text", pii.masked(field, docs.text)).orderBy("doc_id").limit(len(short)).collect()]
    assert masked[0] == "mail <EMAIL> now" and masked[3] == "card <CARD>." and masked[-1] is None


def test_addresses_with_spaces_are_found_in_whole_texts(spark):
    draw = random.Random(3)  # all addresses are invented
    name = lambda: "".join(draw.choices("aeioumnrst", k=6))
    docs = spark.createDataFrame([(i, f"{name()} wrote from {name()}.{i}@mail{i % 9}.example.com on day {name()}") for i in range(200)],
                                 "doc_id long, text string")
    field = pii.learn_field(docs)
    for address in ("john.doe @ example.com", "maria77 @ mail.example.org", "anna @example.net"):
        text = f"Please write to {address} before noon"
        assert [text[a:b] for _, a, b in pii.find_spans(text, field)[1]] == [address]
    row = pii.personal_data(spark.createDataFrame([(1, "write to john.doe @ example.com, or to a@b.cd")], docs.schema), field).first()
    assert row.n_email == 1 and row.spans.count("email") == 2  # only pattern matches are counted
    for text in ("let us meet @ noon", "a lone @", "@", "follow @someone there"):
        assert pii.find_spans(text, field)[1] == []


def test_benchmark_search_matches_brute_force(spark, monkeypatch):
    """Items and texts are made up; items have 1 to 200 words, so some are short and some are cut into pieces."""
    monkeypatch.setattr(decontamination, "PART_CHARS", 4_000)  # several indexes
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("aeioumnrst", k=draw.randrange(3, 8)))
    items = {i: " ".join(word() for _ in range(n)) for i, n in enumerate([1, 2, 3, 4, 4, 5, 9, 18, 40, 59, 200, 200])}
    filler = lambda n: " ".join(word() for _ in range(n))
    docs = {i: f"{filler(i * 9)} {items[i].upper()}! {filler(150)}" for i in items} | {20: filler(900), 21: "", 22: None, 23: items[0]}
    found = decontamination.contaminated(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                         spark.createDataFrame([*items.items(), (90, None), (91, " ")], "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(i, i) for i in items if i > 1} | {(23, 0)}

    index = decontamination.BenchmarkIndex(list(items.items()), 0.3)
    for text in filter(None, docs.values()):
        codes = index.codes(decontamination.words_of(text))
        best: dict[int, float] = {}
        for start in range(0, max(1, len(codes) - 64), 64):
            held = set(codes[start:start + 128].tolist())
            sums = Counter()
            for key, a, b in zip(index.held.tolist(), index.starts, index.starts[1:]):
                if key >> 32 in held:
                    for piece, impact in zip(index.piece[a:b].tolist(), index.impact[a:b].tolist()):
                        sums[piece] += impact
            for piece, score in sums.items():
                if score >= index.thresholds[piece]:
                    best[index.owner[piece]] = max(best.get(index.owner[piece], 0), score)
        assert index.candidates(codes) == pytest.approx(best)


def test_folding_sees_through_disguises():
    """Disguised spellings of one invented insult."""
    for text in ("blörpfàce", "bl​orp­face", "\U0001d41bl\U0001d428rpface", "ｂｌｏｒｐｆａｃｅ", "BL0RPF4CE", "blоrpfаce"):
        assert toxicity.fold(text) == "blorpface"


def test_most_frequent_words_stop_at_a_cut_off(spark):
    counts = spark.createDataFrame([(f"w{i}", n) for i, n in enumerate([900, 500, 500, 30, 2, 2, 2, 1, 1, 1, 1])], "word string, n long")
    held = lambda limit: {row.word for row in most_frequent(counts, limit).collect()}
    assert held(100) == {f"w{i}" for i in range(11)} and held(8) == {f"w{i}" for i in range(7)}
    assert held(2) == {"w0"} and held(0) == set() and most_frequent(counts.limit(0), 5).count() == 0
