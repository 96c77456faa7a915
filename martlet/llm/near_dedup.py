"""Near duplicates: documents whose sets of word shingles overlap by a given Jaccard similarity.

Two sets of sizes n and m need an overlap of T = s / (1 + s) * (n + m). A prefix
filter finds candidates: documents are joined on their rarest shingles, one more
than may be missing from a similar set, so no pair is lost. The smaller set of a
pair needs fewer: one more than an equally large partner may lack. Who meets
there, at places from which T can still be reached, is a candidate.

A sketch of each set, one bit for every shingle or so, bounds from below how many
shingles a pair does not share. A short one of fixed size does so where documents
meet, before pairs are dealt out. Only the texts of pairs within that bound travel;
their whole sets are intersected for the exact overlap.

Equal sets are one class and take part once. Groups of near copies stay linear:
each document is first compared with one leader of its lists, and only
documents that this leaves in different components are paired.

White space separates words, A-Z are lower-cased. A text with fewer words than
a shingle has one shingle of all its words; null and empty texts have none and
are linked with nothing. Rows that repeat a document id are one document and must
have equal texts; number the rows first where they may not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.staging import staged
from martlet.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
SHORT_SKETCH = 4  # numbers of 64 bits
COMMON_SHINGLES = 1 << 17  # whose frequencies order the lists; the rest count as equally rare
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(width, len(words))):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def parity_sketch(own: np.ndarray, bits: int | None = None) -> bytes:
    """For each value of the hashes' last bits, whether an odd number of shingles has it; by default about a bit per shingle."""
    bits = bits or max(64, 1 << max(0, len(own) - 1).bit_length())
    return np.packbits(np.bincount(own & (bits - 1), minlength=bits) & 1).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """How many shingles at least are in only one of two sets, by their sketches."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, documents) of shingles that documents of one batch share, the most frequent ones of all batches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(0).to_pylist()]
            found, times = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.int64), return_counts=True)
            again = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[again]), pa.array(times[again])], names=["shingle", "n"])

    total = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = total.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas().sort_values("shingle")
    return top["shingle"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def rare_shingles(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, identity, sketch, short, rare): size, digest and sketches of every document's set, and its rarest shingles in order."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, times = common.value
        for batch in batches:
            sizes, digests, sketches, short, rare = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text)
                frequency = np.zeros(len(own), np.int64)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    frequency = np.where(hashes[at] == own, times[at], 0)
                missing = len(own) - -(-percent * len(own) // 100)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                sketches.append(parity_sketch(own))
                short.append(np.frombuffer(parity_sketch(own, 64 * SHORT_SKETCH), np.int64))
                rare.append(own[np.lexsort((own, frequency))[: missing + 1]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()), pa.array(short, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, rare)]).astype(np.int32)),
                        pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)),
                    ),
                ],
                names=["doc_id", "n_shingles", "identity", "sketch", "short", "rare"],
            )

    schema = "doc_id long, n_shingles long, identity binary, sketch binary, short array<long>, rare array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _reachable(a: str, b: str, percent: int):
    """Whether sets that first meet at places ``at`` of their orders can still overlap enough."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return ((100 + percent) * most >= percent * (n + m)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _close(a: str, b: str, percent: int):
    """Whether short sketches leave it possible that two sets are similar."""
    differing = sum(F.bit_count(F.col(f"{a}.short")[i].bitwiseXOR(F.col(f"{b}.short")[i])) for i in range(SHORT_SKETCH))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _with_sides(pairs: DataFrame, docs: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with the ``columns`` of both documents, as <column>_a and <column>_b."""
    for side in "ab":
        pairs = pairs.join(docs.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def similar_pairs(pairs: DataFrame, signed: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are similar: sketches rule most others out, texts decide."""

    @F.pandas_udf("long")
    def apart(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([least_difference(a, b) for a, b in zip(left, right)], dtype="int64")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        sets, found = {}, []
        for pair in zip(left, right):
            one, other = sorted((sets[t] if t in sets else sets.setdefault(t, shingles(t)) for t in pair), key=len)
            at = np.minimum(np.searchsorted(other, one), len(other) - 1)
            overlap = int((other[at] == one).sum())
            found.append(100 * overlap >= percent * (len(one) + len(other) - overlap))
        return pd.Series(found, dtype=bool)

    # An overlap of T leaves (1 - s) / (1 + s) * (n + m) shingles that only one set has.
    sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
    near = _with_sides(pairs, signed.dropDuplicates(["doc_id"]), ["n_shingles", "sketch"]).where(
        (100 + percent) * apart("sketch_a", "sketch_b") <= (100 - percent) * sizes
    )
    near = staged(near.select("a", "b"), "near-pairs")
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _with_sides(near, staged(texts, "near-texts"), ["text"]).where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text); a component is named by its smallest id."""
    signed = staged(rare_shingles(docs, percent), "shingles")
    classes = staged(
        signed.where("n_shingles > 0").groupBy("identity").agg(F.min("doc_id").alias("class")), "shingle-classes"
    )
    places = (
        signed.join(classes, "identity").where("doc_id = class")
        .select(F.col("class").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("rare").alias("at", "shingle"))
    )
    # Whether a document can be the smaller one of a similar pair that first meets here.
    places = places.withColumn("early", (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n"))
    lists = places.groupBy("shingle").agg(F.count("*").alias("count"), F.max("early").alias("early"))
    met = staged(places.join(staged(lists.where("count > 1 and early").select("shingle"), "shared-shingles"), "shingle"), "short-lists")

    leaders = staged(met.groupBy("shingle").agg(F.min(F.struct("at", "id", "n")).alias("leader")), "leaders")
    led = met.alias("x").join(leaders, "shingle").where(
        (F.col("x.id") != F.col("leader.id")) & _reachable("x", "leader", percent)
    )
    stars = led.groupBy(F.col("x.id").alias("a")).agg(F.min("leader").alias("l")).select("a", F.col("l.id").alias("b"))
    links = staged(similar_pairs(staged(stars, "led"), signed, docs, percent), "links")

    nodes, edges = staged(met.select(F.col("id").alias("node")).distinct(), "met"), links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    parts = staged(connected_components(nodes, edges), "parts")
    parts = parts.join(signed.select(F.col("doc_id").alias("node"), "short").dropDuplicates(["node"]), "node")
    placed = staged(met.join(parts, met["id"] == parts["node"]).drop("node"), "placed-lists")
    apart = placed.where("early").alias("x").join(
        placed.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
        & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id")) & _reachable("x", "y", percent) & _close("x", "y", percent),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = similar_pairs(staged(apart.distinct(), "candidates"), signed, docs, percent)
    edges = edges.unionByName(staged(more, "links").select(F.col("a").alias("src"), F.col("b").alias("dst")))

    merged = staged(connected_components(nodes, edges), "parts").withColumnRenamed("node", "class")
    # A class keeps its name where it met no other.
    named = staged(
        classes.join(merged, "class", "left").select("identity", F.coalesce("component", "class").alias("component_id")), "named"
    )
    return signed.drop("rare", "sketch", "short").join(named, "identity", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
