"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size and equal blocks get one integer
name. Then the names of adjacent blocks are named in pairs, again and again,
until each document is left with one name. Equal names mean equal texts: names
are given by comparing contents, never digests.

Naming sorts equal keys together. The few most repeated keys would gather in
one task, so they are named first and looked up from a small table.

White space (space and the characters 9 to 13) does not count; null text is
empty, and all empty texts are equal. Rows need a document id; rows that repeat
one are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.staging import staged

BLOCK = 4096
FREQUENT = 1024  # most repeated keys named by lookup; any other has less than 1/1024 of the rows


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def with_names(rows: DataFrame, key: str, unique: str) -> DataFrame:
    """``rows`` with ``name`` in place of ``key``: one integer per distinct key, taken from ``unique``.

    ``rows`` must give the same rows each time it is read, as tables in files do.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    frequent = (
        hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").orderBy(F.desc("_n"), "_hash").limit(FREQUENT)
    )
    common = hashed.join(F.broadcast(frequent.select("_hash")), "_hash", "left_semi").groupBy(key).count()
    # At most FREQUENT rows, but for hashes that collide.
    lookup = staged(common.select(key, (-F.row_number().over(Window.orderBy(key))).cast("long").alias("_common")), "names")
    marked = rows.join(F.broadcast(lookup), key, "left")
    rare = marked.where("_common is null").withColumn("name", F.min(unique).over(Window.partitionBy(key)))
    return rare.unionByName(marked.where("_common is not null").withColumn("name", F.col("_common"))).drop(key, "_common")


def name_documents(docs: DataFrame, text: str = "text", block: int = BLOCK) -> DataFrame:
    """(row, doc_id, n_chars, text_sha256, level, name); equal (level, name) means equal text.

    ``n_chars`` counts the original text's characters, ``text_sha256`` is the digest of the normalised text.
    """
    source = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
        normalised(F.col(text)).alias("_norm"),
    )
    pieces = F.regexp_extract_all("_norm", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    blocks = source.select(
        "row", "doc_id", "n_chars", F.sha2(F.col("_norm").cast("binary"), 256).alias("text_sha256"),
        F.greatest(F.size(pieces), F.lit(1)).alias("width"), F.posexplode_outer(pieces).alias("place", "key"),
    ).select(
        "row", "width", F.coalesce("place", F.lit(0)).alias("place"), F.coalesce("key", F.lit("")).alias("key"),
        *[F.when(F.coalesce("place", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("doc_id", "n_chars", "text_sha256")],
    )
    keep = ["row", "doc_id", "n_chars", "text_sha256"]
    unique = F.monotonically_increasing_id().alias("unique")
    current = staged(with_names(blocks.select("*", unique), "key", "unique").drop("unique"), "blocks")
    level, done = 0, []
    while True:
        done.append(current.where("width = 1").select(*keep, F.lit(level).alias("level"), "name"))
        current = current.where("width > 1")
        if current.isEmpty():
            break
        pairs = current.groupBy("row", "width", F.expr("place div 2").alias("place")).agg(
            F.struct(
                F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.min(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
            ).alias("key"),
            *[F.min(c).alias(c) for c in keep[1:]],
        ).withColumn("width", F.expr("(width + 1) div 2"))
        pairs = staged(pairs.select("*", unique), "pairs")
        current = staged(with_names(pairs, "key", "unique").drop("unique"), "blocks")
        level += 1
    named = done[0]
    for part in done[1:]:
        named = named.unionByName(part)
    return named


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most original characters stays, then the smallest id.
    """
    named = name_documents(docs, text)
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id", "row"))
    groups = staged(named.groupBy("level", "name").agg(F.count("*").alias("group_size"), best.alias("best")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )
