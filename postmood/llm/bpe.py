"""Byte-level BPE encoding and decoding of whole texts.

The corpus's frequent words are encoded once and compiled into a transducer
(see ``lexicon_automaton``) that Spark ships to every executor, where tasks map
it into memory.  A word that the transducer lacks is merged exactly by the
tokenizer's own merge ranks, so the lexicon changes the cost and never the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm import lexicon_automaton
from postmood.llm.common import append_columns, chunks, count_words, most_frequent, texts_of
from postmood.operators.materialize import checkpointed

#: The split pattern of byte-level BPE: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts below U+0250, where the classes are short enough to spell out.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{DIGITS}]+"
                         f"| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
#: Words in the compiled lexicon; bounds the file that is shipped to executors.
LEXICON_WORDS = 100_000
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        if split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError(f"{path} splits words in another way")
        char = printable_bytes()
        vocab = model["vocab"]
        self.pieces = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(char[c] for c in token)
        self.byte_ids = [0] * 256
        for c, byte in char.items():
            self.byte_ids[byte] = vocab[c]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.added.items():
            self.pieces[i] = content.encode()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the adjacent pair of lowest rank merges first, leftmost on a tie."""
        ids = [self.byte_ids[byte] for byte in word]
        if len(ids) < 2:
            return ids
        merges, n = self.merges, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[pair], i, pair) for i in range(n - 1) if (pair := (ids[i], ids[i + 1])) in merges]
        heap = [(rank, i, new, pair) for rank, new, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue  # one of the two has merged with another neighbour
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (new, ids[k])) in merges:
                    rank, merged = merges[pair]
                    heapq.heappush(heap, (rank, i, merged, pair))
            if (h := before[i]) >= 0 and (pair := (ids[h], new)) in merges:
                rank, merged = merges[pair]
                heapq.heappush(heap, (rank, h, merged, pair))
        return [i for i in ids if i >= 0]


def split_words(text: str) -> list[str]:
    """Words of a text by the split pattern; joined they give the text again."""
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


class Merger:
    """Merges many words at once; each word's steps are those of ``Tokenizer.merge``."""

    NONE = 1 << 30
    LONGEST = 24

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        pairs = np.array(list(tokenizer.merges), np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0] << 32 | pairs[:, 1])
        self.keys = (pairs[:, 0] << 32 | pairs[:, 1])[order]
        ranks = np.array(list(tokenizer.merges.values()), np.int64).reshape(-1, 2)
        self.ranks, self.merged = ranks[order, 0], ranks[np.argsort(ranks[:, 0]), 1]
        self.byte_ids = np.array(tokenizer.byte_ids, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or NONE; -1 marks a place behind a word's end."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (right >= 0), self.ranks[at], self.NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, rows in by_length.items():
            if length > self.LONGEST or not len(self.keys):
                for i in rows:
                    out[i] = np.array(self.tokenizer.merge(words[i]), "<u4").tobytes()
            elif length:
                text = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
                self._merge_equal(self.byte_ids[text].reshape(-1, length), np.array(rows), out)
        return out

    def _merge_equal(self, ids: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        """Merge words of equal length: one step for all unfinished words at a time."""
        places = np.arange(ids.shape[1])
        ranks = np.full(ids.shape, self.NONE)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == self.NONE
            if done.any():
                lengths = (ids[done] >= 0).sum(axis=1)
                for i, packed, n in zip(rows[done].tolist(), ids[done].astype("<u4"), lengths.tolist()):
                    out[i] = packed[:n].tobytes()
                ids, ranks, rows, at, best = (x[~done] for x in (ids, ranks, rows, at, best))
                every = every[:len(rows)]
            if not len(rows):
                break
            source = np.minimum(places + (places > at[:, None]), len(places) - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, -1], ranks[:, -1] = -1, self.NONE
            ids[every, at] = self.merged[best]
            after = np.where(at + 1 < len(places), ids[every, np.minimum(at + 1, len(places) - 1)], -1)
            ranks[every, at] = self.rank(ids[every, at], after)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.rank(ids[inner, at[inner] - 1], ids[inner, at[inner]])


class Codec:
    """Encodes runs of texts in a task, through the lexicon and the merge ranks."""

    def __init__(self, tokenizer: Tokenizer, lexicon: lexicon_automaton.Lexicon) -> None:
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self.merger = Merger(tokenizer)
        self.known: dict[str, bytes] = {}
        self.added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(tokenizer.added, key=len, reverse=True)) + ")")

    def split(self, text: str) -> list[str]:
        """Words of a text; an added token is a word of its own."""
        if not any(token in text for token in self.tokenizer.added):
            return split_words(text)
        parts = self.added.split(text)
        return [w for i, part in enumerate(parts)
                for w in ([part] if i % 2 else split_words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [self.split(text) for text in texts]
        self.learn(list(set().union(*words) - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), "<u4") for x in words]

    def learn(self, words: list[str]) -> None:
        """Look words up in the lexicon; merge those that it lacks."""
        spelt = [word.encode() for word in words]
        positions = self.lexicon.positions(spelt).tolist()
        unseen = [word for word, position in zip(spelt, positions) if position < 0]
        merged = iter(self.merger.merge(unseen))
        for word, position in zip(words, positions):
            self.known[word] = (next(merged) if position < 0
                                else self.lexicon.packed_ids(position))
        for token, i in self.tokenizer.added.items():
            if token in self.known:
                self.known[token] = np.array([i], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokenizer.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, limit: int, text: str = "text") -> list[str]:
    """The words of the split pattern that occur most, from counts over all texts.

    Words between white space are counted on the executors; the most frequent of
    them, with the blank before them, are then split further here.
    """
    counts: Counter = Counter()
    for row in most_frequent(checkpointed(count_words(docs, str.split, text)), limit).collect():
        for word in split_words(" " + row.word):
            counts[word] += row.n
    return sorted(counts, key=lambda word: (-counts[word], word))[:limit]


def ship_lexicon(spark: SparkSession, words: list[str], tokenizer: Tokenizer) -> str:
    """Compile words into a transducer file that Spark copies to every executor; its name."""
    ordered = sorted(word.encode() for word in words if word and word not in tokenizer.added)
    table = lexicon_automaton.build(ordered, [tokenizer.merge(word) for word in ordered])
    name = f"lexicon-{hashlib.sha256(table.tobytes()).hexdigest()[:16]}.npy"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
        np.save(path, table)
        spark.sparkContext.addFile(path)
    return name


class SharedCodec:
    """Gives each Python worker one codec, built from what Spark has shipped to it."""

    _built: dict[str, Codec] = {}

    def __init__(self, tokenizer: Broadcast, lexicon: str) -> None:
        self.tokenizer, self.lexicon = tokenizer, lexicon

    def get(self) -> Codec:
        if self.lexicon not in self._built:
            table = np.load(SparkFiles.get(self.lexicon), mmap_mode="r")
            self._built.clear()
            self._built[self.lexicon] = Codec(self.tokenizer.value, lexicon_automaton.Lexicon(table))
        return self._built[self.lexicon]


def shared_codec(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> SharedCodec:
    """Compile the lexicon of a corpus and ship it with the tokenizer."""
    spark, tokenizer = docs.sparkSession, Tokenizer(tokenizer_path)
    name = ship_lexicon(spark, frequent_words(docs, lexicon_words, text), tokenizer)
    return SharedCodec(spark.sparkContext.broadcast(tokenizer), name)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` to every row.

    A null or empty text has no tokens.  Repeated rows are encoded alike; other
    columns stay, except old ones called ``token_ids`` or ``n_tokens``.
    """
    codec = shared_codec(docs, tokenizer_path, text)

    def compute(texts: list[str]) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        lengths = np.array([len(x) for x in ids], np.int64)
        offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
        values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(lengths)]

    return append_columns(docs, [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                                 T.StructField("n_tokens", T.LongType())], compute, text)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turn ``token_ids`` back into text, as a new column ``decoded``; null ids give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path).pieces)

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: b"".join(pieces.value[i] for i in x).decode("utf-8", "replace")
                       if x is not None else "")

    return encoded.withColumn("decoded", decode("token_ids"))


def encoding_digests(docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return digests of both, one row per document.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    codec = shared_codec(docs, tokenizer_path, text)
    schema = T.StructType([docs.schema[key], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, end in chunks(texts):
                ids = codec.get().encode(texts[start:end])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(codec.get().decode(x).encode()).hexdigest() for x in ids],
                             pa.string())], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
