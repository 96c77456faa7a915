"""Identity clusters against union-find; stored loads, replay and the daily table against full recomputation."""

import re
import tempfile

from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators.components import connected_components
from martlet.sources.tables import read_tables


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_a_chain_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (200, 200)]
    nodes = sorted({x for e in edges for x in e} | {300})
    got = dict(connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    ).collect())
    assert got == _union_find(edges, nodes)


def test_identity_clusters_match_union_find(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/customers.parquet").collect()
        ids = sorted({r.customer_id for r in rows if r.customer_id is not None})
        keys = {}
        for r in rows:
            if r.customer_id is None:
                continue
            if r.email is not None:
                keys.setdefault(("e", r.email.strip().lower()), set()).add(r.customer_id)
            digits = re.sub(r"[^0-9]", "", r.phone or "")[-10:]
            last = (r.last_name or "").strip().lower()
            if digits and last and r.last_name is not None:
                keys.setdefault(("p", digits, last), set()).add(r.customer_id)
        pairs = [(min(g), x) for g in keys.values() for x in g]
        want = _union_find(pairs, ids)
        sizes = {}
        for n, c in want.items():
            sizes[c] = sizes.get(c, 0) + 1
        got = {r.customer_id: (r.cluster_id, r.cluster_size)
               for r in jobs.customer_identity_clusters(spark, f"{data_root}/{folder}").collect()}
        assert got == {n: (c, sizes[c]) for n, c in want.items()}


def test_dropped_lines_are_exactly_the_lines_that_added_nothing(spark, data_root):
    tables = f"{data_root}/odd"
    raw = read_tables(spark, tables)
    mart = jobs.mart(spark, tables)
    from martlet.plans.audits import dropped_lines

    keys = ["order_id", "product_id", "batch_id"]
    dropped = dropped_lines(raw, mart)
    reached = (
        mart["fact_order_item"]
        .join(mart["dim_product"].select("product_key", "product_id"), "product_key")
        .select("order_id", "product_id", F.col("load_batch").alias("batch_id"))
        .distinct()
    )
    items = raw["order_items"]
    added = items.join(reached, keys, "left_semi")
    assert added.count() + dropped.count() == items.count()
    assert dropped.join(reached, keys, "left_semi").count() == 0
    assert dropped.where(F.col("reason").isNull()).count() == 0
