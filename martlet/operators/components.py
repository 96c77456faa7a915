"""Connected components of an undirected graph, as DataFrames.

Edges are rewired towards each component's smallest node by alternating two
steps until nothing changes: every node links its larger neighbours to its
smallest one (large star), then its smaller neighbours and itself (small star).
Components stay intact in every step, and a path shortens by a constant factor
each time, so the number of passes grows with the logarithm of its length.

Every step is written to the shared working folder, so a lost executor repeats
one step. The smallest neighbours are joined back from such a table, which lets
adaptive execution split the rows of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import fresh_path


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This connects each group with one edge per member instead of one per pair,
    so a group holding a large share of the rows stays linear.
    """
    m = members.where(F.col(group).isNotNull() & F.col(node).isNotNull()).select(group, node).distinct()
    hubs = m.groupBy(group).agg(F.min(node).alias("_hub"))
    return (
        m.join(hubs, group)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def _written(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = _written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = _written(edges.groupBy("high").agg(F.min("low").alias("least")))
    smaller = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node id in ``nodes`` (column ``node``); edges are (src, dst).

    ``component`` is the smallest node id of the component. Null ids link nothing.
    """
    current = _written(
        edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    )
    state = None
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
        current = _written(_small_star(_written(_large_star(current).distinct())).distinct())
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("_root"))
    return (
        nodes.select("node").distinct().join(roots, "node", "left")
        .select("node", F.coalesce("_root", "node").alias("component"))
    )
