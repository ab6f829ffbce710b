"""Remove byte strings that an earlier document already holds, by prefix-free parsing.

A rolling hash of six bytes places triggers in every text.  Each trigger owns
the strings in whose window it is the smallest, and the phrase around it holds
them all; equal strings therefore always lie in phrases with the same trigger.
Phrases are dealt to buckets by trigger.  A bucket keeps its distinct phrases as a
dictionary with the first document of each, and orders the dictionary's suffixes;
suffixes that agree on the wanted length stand side by side.  The parse - which
phrases make up which document, and where - carries the result back to the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.llm.common import chunks, texts_of

#: Bytes in a trigger, eight at most.
TRIGGER = 6
#: Bytes of phrases in a bucket, about; bounds what a task holds at a time.
BUCKET_BYTES = 24_000_000
#: Bytes of text whose marks are held together, about, when the repeats are cut out.
PART_BYTES = 32_000_000
#: Marked phrases that a task gathers before it hands them on.
MARKS = 1_000_000
_PLACE = np.uint64((1 << 24) - 1)
#: Bytes of a text that are parsed at a time, at most; two such pieces have fewer places than ``_PLACE`` holds.
PIECE_BYTES = 1 << 22


def _steps(size: int) -> list[int]:
    """Where to read eight bytes at a time, so as to read all of a string of this size."""
    return [*range(0, size - 8, 8), size - 8]


def _eights(data: np.ndarray) -> np.ndarray:
    """Each position's next eight bytes as a number that sorts like the bytes."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _rolled(eights: np.ndarray) -> np.ndarray:
    x = (eights ^ (eights >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    n = len(values)
    filled = np.full(-(-(n + width) // width) * width, ~np.uint64(0))
    filled[:n] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of several ranges, one after another."""
    shift = np.repeat(starts - (lengths.cumsum() - lengths), lengths)
    return data[np.arange(len(shift)) + shift]


def pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Runs of pieces with each one's text and place in it; long texts are cut.

    Pieces of a text overlap so that every string of ``length`` bytes lies in just one.
    """
    run, size = [], 0
    for number, text in enumerate(texts):
        for place in range(0, max(1, len(text) - length + 1), PIECE_BYTES):
            run.append((number, place, text[place:place + PIECE_BYTES + length - 1]))
            size += len(run[-1][2])
            if size >= PIECE_BYTES:
                yield run
                run, size = [], 0
    if run:
        yield run


def phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Triggers of all strings of ``length`` bytes in some texts.

    Returns the joined texts and, for each phrase, its trigger's hash, its text's
    number, its place in that text, how many strings begin in it, and how many bytes
    before its trigger it begins.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = sizes.cumsum()
    if not len(data):
        return data, *(np.zeros(0, np.int64) for _ in range(5))
    hashes = _rolled(_eights(data) >> np.uint64(64 - 8 * TRIGGER))
    places = np.arange(len(data), dtype=np.uint64)
    smallest = (_window_minimum((hashes & ~_PLACE) | places, length - TRIGGER + 1) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    valid = np.arange(len(data)) + length <= ends[text]
    fresh = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])])
    starts = np.flatnonzero(fresh & valid)
    # strings beyond a text's last whole one begin no phrase, and end the one before
    stops = np.flatnonzero(np.concatenate([fresh[1:] | ~valid[1:], [True]]) & valid) + 1
    return (data, hashes[smallest[starts]], text[starts], starts - (ends - sizes)[text[starts]], stops - starts,
            smallest[starts] - starts)


def first_documents(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray,
                    length: int) -> np.ndarray:
    """Smallest document of each string that begins in some phrases, in order of the phrases.

    Orders the suffixes eight bytes at a time.  Suffixes whose equals all come
    from one document need no further comparison.
    """
    suffix = np.arange(counts.sum()) + np.repeat(starts - (counts.cumsum() - counts), counts)
    owner = np.repeat(docs, counts)
    result = owner.copy()
    eights = _eights(data)
    alive = np.arange(len(suffix))
    group = np.zeros(len(suffix), np.int64)
    for step in _steps(length):
        key = eights[suffix[alive] + step]
        order = np.argsort(key) if not step else np.lexsort((key, group))
        alive, key, group = alive[order], key[order], group[order]
        edge = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        heads = np.flatnonzero(edge)
        mine = owner[alive]
        low, high = np.minimum.reduceat(mine, heads), np.maximum.reduceat(mine, heads)
        number = edge.cumsum() - 1
        kept = (low != high)[number]
        alive, group = alive[kept], number[kept]
        if not len(alive):
            return result
    result[alive] = low[group]
    return result


def _packed(*columns: np.ndarray) -> bytes:
    """Columns as one compressed value; numbers are laid out byte by byte, which packs better."""
    planes = [c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in map(np.ascontiguousarray, columns)]
    return zstandard.compress(np.array([len(p) for p in planes], np.int64).tobytes() + b"".join(planes), 5)


def _unpacked(blob: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.decompress(blob)
    sizes = np.frombuffer(data, np.int64, len(kinds))
    ends = 8 * len(kinds) + sizes.cumsum()
    planes = (np.frombuffer(data[end - size:end], np.uint8).reshape(np.dtype(kind).itemsize, -1)
              for kind, size, end in zip(kinds, sizes, ends))
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p, kind in zip(planes, kinds)]


def _bucketed(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Phrases of all texts, packed by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = texts_of(batch.column(1)), batch.column(0).to_numpy()
            for start, end in chunks(texts):
                for together in pieces([t.encode() for t in texts[start:end]], length):
                    number, places, parts = zip(*together)
                    yield _pack_phrases(list(parts), ids[start:end][list(number)], np.array(places), length, buckets)

    return docs.mapInArrow(run, "bucket long, packed binary")


def _pack_phrases(texts: list[bytes], ids: np.ndarray, offsets: np.ndarray, length: int, buckets: int) -> pa.RecordBatch:
    data, trigger, text, place, count, before = phrases(texts, length)
    bucket = (trigger >> np.uint64(24)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")  # in order of the texts, documents and places pack best
    bucket = bucket[order]
    begin = np.array([len(t) for t in texts], np.int64).cumsum() - [len(t) for t in texts]
    heads = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
    packed = []
    for a, b in zip(heads, [*heads[1:], len(bucket)]):
        mine = order[a:b]
        bytes_ = gather(data, begin[text[mine]] + place[mine], count[mine] + length - 1)
        packed.append(_packed(np.diff(ids[text[mine]].astype(np.int64), prepend=0), (offsets[text[mine]] + place[mine]).astype(np.int64),
                              count[mine].astype(np.uint8), before[mine].astype(np.uint8), bytes_))
    return pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int64) if len(bucket) else [], pa.int64()),
                                       pa.array(packed, pa.binary())], names=["bucket", "packed"])


def _alike(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """Whether another phrase has the same trigger and the same bytes on one side of it.

    Each string reaches at least half of the way that it can on one side, so phrases
    with equal strings agree on that half.
    """
    reach = (length - TRIGGER) // 2
    eights = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    found = np.zeros(len(starts), bool)
    for fits, begin in ((before >= reach, before - reach), (sizes - before >= reach + TRIGGER, before)):
        held, key = np.flatnonzero(fits), np.zeros(int(fits.sum()), np.uint64)
        for step in _steps(reach + TRIGGER):
            key = _rolled(key ^ eights[(starts + begin)[held] + step]) + key
        _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
        found[held[times[inverse] > 1]] = True
    return found


def _repeated(blobs: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place and marked strings (a bit each) of a bucket's phrases that hold repeats.

    Bytes are kept once for each distinct phrase, so copies of a passage cost only
    their numbers.
    """
    entries: dict[bytes, int] = {}
    found, seen = [], []
    for blob in blobs:
        doc, place, count, before, data = _unpacked(blob, "i8", "i8", "u1", "u1", "u1")
        doc, text, sizes = doc.cumsum(), data.tobytes(), count + np.int64(length - 1)
        ends = sizes.cumsum()
        entry = np.fromiter((entries.setdefault(text[end - size:end], len(entries))
                             for end, size in zip(ends.tolist(), sizes.tolist())), np.int64, len(ends))
        order = np.lexsort((doc, entry))
        heads = order[np.flatnonzero(np.diff(entry[order], prepend=-1))]
        seen.append((entry[heads], doc[heads], before[heads]))
        found.append((doc, place, entry.astype(np.int32)))
    first, before = np.full(len(entries), np.iinfo(np.int64).max), np.zeros(len(entries), np.int64)
    for entry, doc, offset in seen:
        first[entry], before[entry] = np.minimum(first[entry], doc), offset
    sizes = np.fromiter(map(len, entries), np.int64, len(entries))
    data, counts, starts = np.frombuffer(b"".join(entries), np.uint8), sizes - length + 1, sizes.cumsum() - sizes
    del entries
    # Only phrases that are alike around their triggers can share strings with each other.
    earliest, alike = np.repeat(first, counts), _alike(data, starts, sizes, before, length)
    if alike.any():
        earliest[np.repeat(alike, counts)] = first_documents(data, starts[alike], counts[alike], first[alike], length)
    begins = counts.cumsum() - counts
    # Phrases without any string from an earlier document are done.
    lowest = np.minimum.reduceat(earliest, begins) if len(begins) else first
    marks = []
    for doc, place, entry in found:
        held = np.flatnonzero(lowest[entry] < doc)
        if not len(held):
            continue
        doc, place, count = doc[held], place[held], counts[entry[held]]
        inner = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        marked = earliest[np.repeat(begins[entry[held]], count) + inner] < np.repeat(doc, count)
        marks.append((doc, place, np.bitwise_or.reduceat(marked.astype(np.uint64) << inner.astype(np.uint64), count.cumsum() - count)))
    if not marks:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*marks))


def _mixed(ids, shift):
    """Ids, as a column or an array, with their bits mixed so that evenly spaced ones are dealt to all parts."""
    for bits in (7, 17):
        ids = ids.bitwiseXOR(shift(ids, bits)) if isinstance(ids, Column) else ids ^ shift(ids, bits)
    return ids


def _pack_marks(found: list[tuple[np.ndarray, ...]], parts: int) -> pa.RecordBatch:
    """Marked phrases of some buckets, packed by the part that their documents are dealt to."""
    doc, place, bits = (np.concatenate(column) for column in zip(*found))
    part = _mixed(doc, np.right_shift) % parts
    order = np.lexsort((place, doc, part))
    heads = np.flatnonzero(np.diff(part[order], prepend=-1))
    packed = [_packed(*(x[order[a:b]] for x in (doc, place, bits))) for a, b in zip(heads, [*heads[1:], len(order)])]
    return pa.RecordBatch.from_arrays([pa.array(part[order[heads]], pa.int64()), pa.array(packed, pa.binary())],
                                      names=["part", "packed"])


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string that also starts in a document with a smaller key.

    Strings have ``length`` bytes of UTF-8 (16 to 70) and lie within one text; they are
    judged on the input, not on what is left of it.  Returns one row per document: the
    key, ``n_bytes``, ``removed`` (ranges of bytes, end exclusive) and ``kept`` (the
    remaining bytes).  Null texts count as empty.  Keys must be distinct integers.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Tasks and parts grow in number with the texts, not in size.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    buckets = max(parts, 4 * size // BUCKET_BYTES)
    dealt = _bucketed(plain, length, buckets).repartition(parts, "bucket").sortWithinPartitions("bucket")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket.as_py(), blob) for batch in batches for bucket, blob in zip(batch.column(0), batch.column(1)))
        held, size = [], 0
        for _, bucket in itertools.groupby(rows, key=lambda row: row[0]):
            held.append(_repeated([blob.as_py() for _, blob in bucket], length))
            size += len(held[-1][0])
            if size >= MARKS:
                yield _pack_marks(held, parts)
                held, size = [], 0
        if size:
            yield _pack_marks(held, parts)

    marks = dealt.mapInArrow(find, "part long, packed binary").select(
        "part", "packed", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("text"))
    texts = plain.select(F.pmod(_mixed(F.col("id"), F.shiftright), F.lit(parts)).alias("part"), F.lit(None).cast("binary").alias("packed"), "id", "text")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", span), T.StructField("kept", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blobs, table = None, [], None
        for batch in batches:
            rows = []
            for number, packed, name, value in zip(batch.column(0).to_pylist(), *(batch.column(i) for i in (1, 2, 3))):
                if number != part:
                    part, blobs, table = number, [], None
                if packed.is_valid:
                    blobs.append(packed.as_py())
                    continue
                if table is None:
                    table, blobs = _by_document(blobs), []
                rows.append(dict(zip(schema.names, (name.as_py(), *_cut(value.as_py().encode(), name.as_py(), table, length)))))
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return (marks.unionByName(texts).repartition(parts, "part")
            .sortWithinPartitions("part", F.col("packed").isNull()).mapInArrow(cut, schema))


def _by_document(blobs: list[bytes]) -> tuple[np.ndarray, ...]:
    """Marks of a partition's documents in order of document."""
    if not blobs:
        return tuple(np.zeros(0, kind) for kind in ("i8", "i8", "u8"))
    columns = [np.concatenate(c) for c in zip(*(_unpacked(blob, "i8", "i8", "u8") for blob in blobs))]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def _cut(text: bytes, name: int, table: tuple[np.ndarray, ...], length: int) -> tuple[int, list[dict], bytes]:
    """Size, removed ranges and kept bytes of one text."""
    doc, place, bits = table
    a, b = np.searchsorted(doc, [name, name + 1])
    if a == b:
        return len(text), [], text
    marked = np.unpackbits(bits[a:b].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    starts = (place[a:b, None] + np.arange(64))[marked]
    change = np.zeros(len(text) + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    covered = change.cumsum()[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    ranges = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
    return len(text), ranges, np.frombuffer(text, np.uint8)[~covered].tobytes()
