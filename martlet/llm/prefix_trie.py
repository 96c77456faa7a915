"""The trie of conversation beginnings, and what sharing them would save.

A node is a distinct sequence of first turns; the root is the empty sequence.
Every conversation is cut into blocks of a fixed number of turns, each named by
a digest of everything up to its end. Conversations are grouped by these
digests first. Where all that follow a block go on with the same next block,
its turns are nodes as they stand; only blocks whose siblings diverge are taken
apart and grouped turn by turn.

Sums over a node's subtree are sums over its member conversations. Let a
conversation's tail be the turns in which no smaller conversation shares its
beginning. The words that sharing saves below a node are those before its
members' tails, less what lies above the node, so two groupings give all
results and no step follows the depth of the trie.

Conversations are ordered by turn (null first, ties by role, then by a digest
of the text); null roles and texts count as empty. Repeated rows are repeated turns. A table
without conversations has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.staging import staged

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = "conv_id long, start binary, depth long, nodes array<binary>, before array<long>, end binary, total long, last boolean"
NO_NODE = b""


def cut_blocks(turns: DataFrame, conversations: DataFrame | None = None, size: int = BLOCK_TURNS) -> DataFrame:
    """One row per block: its place, the digest and the words before every turn, and whether the conversation ends.

    Every conversation opens with an empty turn, the root. ``conversations``
    (conv_id) may name some that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    rows = turns.select("conv_id", "turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, block, done = None, None, []  # block: start, depth, nodes, words before each, digest so far, words so far

        def close(last: bool) -> None:
            start, depth, nodes, before, end, total = block
            done.append((conv, start, depth, nodes, before, end, total, last))

        for batch in batches:
            for key, digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
                if key != conv or block is None:
                    if block:
                        close(True)
                    root = blake2b(digest_size=16).digest()
                    conv, block = key, [NO_NODE, 0, [root], [0], root, 0]
                if digest is None:
                    continue
                if len(block[2]) == size:
                    close(False)
                    block = [block[4], block[1] + size, [], [], block[4], block[5]]
                block[4] = blake2b(block[4] + digest, digest_size=16).digest()
                block[2].append(block[4])
                block[3].append(block[5])
                block[5] += words
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done.clear()
        if block:
            close(True)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)

    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.bool_()]
    schema = pa.schema(list(zip([field.split()[0] for field in BLOCK.split(", ")], kinds)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.select("conv_id", "digest", "words").mapInArrow(cut, BLOCK)


def by_turn(blocks: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """(node, parent, depth, before, *sums) from grouped blocks; only where ``siblings`` diverge are turns grouped again."""
    at = F.posexplode(F.arrays_zip("nodes", "before")).alias("at", "turn")
    place = ["node", "parent", "depth", "before"]
    turns = blocks.select("*", at).select(
        F.col("turn.nodes").alias("node"),
        F.when(F.col("at") == 0, F.col("start")).otherwise(F.get("nodes", F.col("at") - 1)).alias("parent"),
        (F.col("depth") + F.col("at")).alias("depth"), F.col("turn.before").alias("before"), "siblings", *sums,
    )
    alone = turns.where("siblings = 1").select(*place, *sums)
    return alone.unionByName(turns.where("siblings > 1").groupBy(*place).agg(*[total.alias(name) for name, total in sums.items()]))


def prefix_nodes(blocks: DataFrame) -> DataFrame:
    """Every node of the trie over ``blocks`` (a written table, see ``cut_blocks``).

    node and parent (digests), conv_id (the smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens.
    """
    shared = ["start", "depth", "nodes", "before"]  # equal in all rows of one block
    grouped = blocks.groupBy("end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min(F.struct(*shared)).alias("b")
    )
    grouped = staged(grouped.select("end", "n_convs", "conv_id", "b.*"), "conversation-blocks")
    siblings = grouped.groupBy("start").agg(F.count("*").alias("siblings"))
    grouped = staged(grouped.join(siblings, "start"), "conversation-blocks")

    nodes = staged(by_turn(grouped, {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}), "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation-nodes"
    )
    # Where a conversation's own tail begins, in words, and whether it ends in a leaf. Mere copies have no tail.
    tails = nodes.groupBy("conv_id").agg(F.min("before").alias("tail"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    totals = blocks.where("last").select("conv_id", "total")
    tails = staged(
        totals.join(tails, "conv_id", "left").select(
            "conv_id", F.coalesce("tail", "total").alias("tail"), F.coalesce("leaf", F.lit(0)).alias("leaf")
        ),
        "conversation-tails",
    )
    sums = {"n_leaves": F.sum("n_leaves"), "tails": F.sum("tails")}
    below = blocks.select("conv_id", "end").join(tails, "conv_id").groupBy("end").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("tail").alias("tails")
    )
    below = by_turn(grouped.drop("n_convs", "conv_id").join(below, "end"), sums).select("node", *sums)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("tails") - F.col("tail") - (F.col("n_convs") - 1) * F.col("before")
    return (
        nodes.join(below, "node").join(tails.select("conv_id", "tail"), "conv_id").join(parents, "parent", "left")
        .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"))
    )


def end_digests(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids pass by one at a time, so a node at which very many end needs no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for end, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if end != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = end, sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    ends = blocks.where("last").select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return ends.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``turns`` (conv_id, turn, role, text) with a digest of who ends at each."""
    blocks = staged(cut_blocks(turns, conversations), "turn-blocks")
    nobody = F.lit(sha256().hexdigest())
    return prefix_nodes(blocks).join(end_digests(blocks), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", nobody)
    )
