"""SpotSigs fingerprints: chains of content words that follow common words.

Common words occur throughout prose but seldom in page furniture, so the chains
that begin at them describe a text's own content.  A fingerprint keeps the
smallest hashes of a text's chains.  Near duplicates are searched among
fingerprints of similar set length only, and compared through Jaccard bounds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.llm.common import texts_of

#: Very common words of English, French, German and Spanish; chains start at them.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on that the this to was with
    au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
    auf das dem den der die ein eine für ist mit nicht sich und von zu
    como con del el las los no para se su una y
""".split())
WORDS = re.compile(r"[^\W_]+")
#: Content words in a chain.
CHAIN = 2
#: Hashes in a fingerprint; sets up to this size are compared exactly.
KEPT = 128
#: Words after a common one until others start chains too, as in tables, lists and code.
REACH = 20


def spot_hashes(text: str) -> np.ndarray:
    """Distinct hashes of a text's chains, in order; a text without words has none.

    A chain starts at each common word, and at each word that has none among the
    ``REACH`` words before it.  So an edit changes only the chains around it,
    whatever the length of the text.
    """
    words = WORDS.findall(text.lower())
    content = [word for word in words if word not in ANCHORS]
    chains, at, last = set(), 0, -REACH - 1
    for i, word in enumerate(words):
        if word in ANCHORS:
            chains.add(f"{word} {' '.join(content[at:at + CHAIN])}")
            last = i
        else:
            at += 1
            if i - last > REACH and (i + CHAIN < len(words) or not i):
                chains.add(" ".join(words[i:i + CHAIN + 1]))
    return np.sort(np.fromiter(map(xxhash.xxh32_intdigest, chains), np.uint32, len(chains)))


def fingerprint(text: str) -> str:
    """The number of chains and the smallest of their hashes, in hexadecimal."""
    hashes = np.unique(spot_hashes(text))
    return f"{len(hashes)}:{hashes[:KEPT].astype('>u4').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Jaccard similarity of two fingerprints: exact for small sets, else estimated.

    Two texts without words are alike (1), a text with and one without are not (0).
    """
    if a == b:
        return 1.0
    (n, x), (m, y) = ((int(size), np.frombuffer(bytes.fromhex(hashes), ">u4"))
                      for size, hashes in (a.split(":"), b.split(":")))
    if not n or not m:
        return 0.0
    union = np.union1d(x, y)
    if max(n, m) > KEPT:
        union = union[:KEPT]
    return float(np.isin(union, np.intersect1d(x, y, True), True).sum() / len(union))


def similar_pairs(prints: DataFrame, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """Pairs of different fingerprints at least ``threshold`` alike, with the members of each.

    ``prints`` has the key and ``fingerprint``.  Equal fingerprints form one
    class, named by its smallest key.  Classes are partitioned by set length:
    two can only be alike if the shorter has at least ``threshold`` times the
    hashes of the longer, and if they share one of the first hashes that the
    bound leaves over.  Returns ``members``: one row per key with its class; and
    pairs of classes with their likeness.
    """
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("class_id"))
    step = float(np.log(1 / threshold))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for class_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                size, hashes = text.split(":")
                values = np.frombuffer(bytes.fromhex(hashes), ">u4").tolist()
                if int(size):
                    length = int(np.log(int(size)) / step)
                    first = len(values) - int(np.ceil(threshold * len(values))) + 1
                    rows += [(class_id, text, length + d, d, h) for h in values[:first] for d in (0, 1)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int64())],
                names=["class_id", "fingerprint", "length", "moved", "hash"])

    spots = classes.select("class_id", "fingerprint").mapInArrow(
        rare, "class_id long, fingerprint string, length int, moved int, hash long")
    a, b = spots.alias("a"), spots.where("moved = 0").alias("b")
    compare = F.udf(likeness, "double")
    pairs = (a.join(b, ["length", "hash"]).where("a.class_id < b.class_id or (a.class_id > b.class_id and a.moved = 1)")
             .select(F.least("a.class_id", "b.class_id").alias("first_id"), F.greatest("a.class_id", "b.class_id").alias("second_id"),
                     F.when(F.col("a.class_id") < F.col("b.class_id"), F.col("a.fingerprint")).otherwise(F.col("b.fingerprint")).alias("x"),
                     F.when(F.col("a.class_id") < F.col("b.class_id"), F.col("b.fingerprint")).otherwise(F.col("a.fingerprint")).alias("y"))
             .distinct())
    return pairs.select("first_id", "second_id", compare("x", "y").alias("likeness")).where(F.col("likeness") >= threshold)


def neighbour_rows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents in descending order of their keys, each range with the document after it.

    Ranges of keys are dealt to partitions by quantiles.  The first document of
    each range is also sent to the range before it (``last`` is true there), and
    the overall first one follows the last.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted({int(e) for e in docs.approxQuantile(key, [i / n for i in range(1, n)], 0.1 / n)})
    part = F.lit(0) if not edges else F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col(key)))
    plain = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), part.alias("part"))
    tops = {row.part: row.top for row in plain.groupBy("part").agg(F.max("key").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    follows = {tops[after]: before for before, after in zip(order, order[1:] + order[:1])}
    if not follows:
        return plain.withColumn("last", F.lit(False))
    sent = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))
    own = F.struct("part", F.lit(False).alias("last"))
    extra = F.struct(F.element_at(sent, F.col("key")).alias("part"), F.lit(True).alias("last"))
    return (plain.withColumn("to", F.explode(F.when(F.element_at(sent, F.col("key")).isNotNull(), F.array(own, extra))
                                             .otherwise(F.array(own))))
            .select("key", "text", "to.*").repartitionByRange(n, "part")
            .sortWithinPartitions("part", "last", F.desc("key")))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, to show how likeness follows change.

    The edited copy's second half is replaced by the start of the next document
    in descending order of keys (after the last comes the first).  One row per
    document; null texts count as empty.
    """
    schema = T.StructType([
        T.StructField(key, T.LongType()), T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])

    def compare(own: tuple, following: tuple) -> tuple:
        name, value, mark = own
        half = len(value) // 2
        edited = value[:len(value) - half] + following[1][:half]
        other = fingerprint(edited)
        return (name, len(value), hashlib.sha256(edited.encode()).hexdigest(), mark, other,
                likeness(mark, other), likeness(mark, following[2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            rows = []
            for name, value, last in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(3).to_pylist()):
                following = (name, value, fingerprint(value))
                if own:
                    rows.append(compare(own, following))
                own = None if last else following
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * len(schema), to_arrow_schema(schema).types)], names=schema.names)

    return neighbour_rows(docs, key, text).mapInArrow(run, schema)
