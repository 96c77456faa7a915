"""Seeded generators and fault injection: exact laws, repeatability, distributions."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from martlet.operators import sampling
from martlet.plans.stock import product_rating_summary
from martlet.sources.tables import read_tables
from tests.helpers import rows_of


def _orders(spark, n=12000):
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 997).alias("customer_id"),
        F.lit(1).cast("long").alias("shipper_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("order_date"),
    )


def test_sample_n_exact_distinct_and_stable(spark):
    df = _orders(spark).select("customer_id").unionAll(_orders(spark).select("customer_id"))
    a = [r[0] for r in sampling.sample_n(df, "customer_id", 500, 11).collect()]
    b = [r[0] for r in sampling.sample_n(df.repartition(9), "customer_id", 500, 11).collect()]
    assert len(a) == 500 == len(set(a)) and set(a) == set(b)
    assert set(a) != {r[0] for r in sampling.sample_n(df, "customer_id", 500, 12).collect()}
    assert len(sampling.sample_n(df, "customer_id", 5000, 11).collect()) == 997


def test_permutation_is_one_to_n(spark):
    df = _orders(spark, 3000)
    out = sampling.permute_ids(df, "order_id", 2)
    ids = sorted(r[0] for r in out.select("new_id").collect())
    assert ids == list(range(1, 3001))
    again = sampling.permute_ids(df.repartition(5), "order_id", 2)
    assert rows_of(out) == rows_of(again)


def test_expand_children_distinct_products_and_shares(spark):
    orders = _orders(spark)
    products = spark.range(1, 51).select(
        F.col("id").alias("product_id"), (F.col("id") + 0.5).cast("decimal(12,2)").alias("base_price"),
        F.lit(1).cast("long").alias("batch_id"))
    lines = sampling.expand_children(orders, "order_id", products, 1, 4, False, 8)
    per = lines.groupBy("order_id").agg(F.count("*").alias("k"), F.count_distinct("product_id").alias("d"))
    assert per.where("k != d").count() == 0
    ks = Counter(r.k for r in per.collect())
    assert all(abs(ks[k] / 12000 - 0.25) < 0.02 for k in range(1, 5))
    qs = Counter(r[0] for r in lines.select("quantity").collect())
    total = sum(qs.values())
    assert set(qs) == set(range(1, 11)) and all(abs(c / total - 0.1) < 0.01 for c in qs.values())
    assert lines.where(F.col("unit_price") != F.col("product_id") + 0.5).count() == 0


def test_bridge_pairs_distinct(spark):
    left = spark.range(1, 5001).select(F.col("id").alias("product_id"))
    right = spark.range(1, 190).select(F.col("id").alias("category_id"))
    out = sampling.sample_bridge(left, "product_id", right, "category_id", 2, 4)
    per = Counter(r[0] for r in out.select("product_id").collect())
    assert set(per.values()) <= {1, 2} and len(per) == 5000
    assert out.distinct().count() == out.count()
    single = sum(1 for v in per.values() if v == 1) / 5000
    assert abs(single - 1 / 189) < 0.005


def test_sample_columns_ranges(spark):
    ids = spark.range(1, 20001).select(F.col("id").alias("product_id"))
    out = sampling.sample_columns(ids, "product_id", 1)
    stats = out.agg(F.min("quantity_available"), F.max("quantity_available"), F.min("reorder_level"),
                    F.max("reorder_level"), F.avg("price"), F.min("price"), F.max("price")).first()
    assert (stats[0], stats[1], stats[2], stats[3]) == (0, 299, 20, 49)
    assert abs(float(stats[4]) - 252.5) < 0.02 * 252.5
    ratings = Counter(r[0] for r in out.select("rating").collect())
    for star, w in zip(range(1, 6), sampling.RATING_WEIGHTS):
        assert abs(ratings[star] / 20000 - w) < 0.2 * w


def test_foreign_keys_exist_and_spread(spark):
    orders = _orders(spark, 100000)
    customers = spark.range(1, 1001).select(F.col("id").alias("customer_id"))
    out = sampling.sample_foreign_keys(orders, "order_id", customers, "customer_id", 3)
    assert out.count() == 100000
    buckets = Counter((r[0] - 1) // 100 for r in out.select("customer_id").collect())
    assert all(0.09 <= buckets[b] / 100000 <= 0.11 for b in range(10))


def test_ids_continue_from_the_largest(spark):
    new = spark.createDataFrame([(30,), (10,), (20,)], "order_id long")
    old = spark.createDataFrame([(7,), (None,), (41,)], "payment_id long")
    out = sampling.continue_ids(new, old, "payment_id", ["order_id"])
    assert {r["order_id"]: r["payment_id"] for r in out.collect()} == {10: 42, 20: 43, 30: 44}
    first = sampling.continue_ids(new, old.limit(0), "payment_id", ["order_id"])
    assert sorted(r["payment_id"] for r in first.collect()) == [1, 2, 3]


def test_payments_cover_their_orders(spark):
    day = dt.date(2024, 3, 1)
    orders = spark.createDataFrame([(5, day), (5, dt.date(2024, 3, 9)), (6, day), (None, day)], "order_id long, order_date date")
    items = spark.createDataFrame(
        [(5, 2, Decimal("1.50")), (5, 1, Decimal("0.25"))], "order_id long, quantity long, unit_price decimal(12,2)"
    )
    paid = spark.createDataFrame([(9,)], "payment_id long")
    out = {r["order_id"]: r for r in sampling.derive_payments(orders, items, paid, 1, 3).collect()}
    assert sorted(out) == [5, 6]
    assert (out[5]["payment_id"], out[5]["amount"], out[6]["payment_id"], out[6]["amount"]) == (10, Decimal("3.25"), 11, None)
    assert all(0 <= (r["payment_date"] - day).days <= 1 and r["payment_method"] in sampling.CARD_METHODS for r in out.values())


def test_new_orders_fit_the_old_tables(spark, data_root):
    raw = read_tables(spark, f"{data_root}/sf0.001")
    as_of = dt.date(2026, 6, 30)
    new = sampling.extend_orders(raw, 50, as_of, 5)
    headers = new["order_headers"].collect()
    top = raw["order_headers"].agg(F.max("order_id"), F.max("batch_id")).first()
    assert sorted(r["order_id"] for r in headers) == [top[0] + i for i in range(1, 51)]
    assert {r["batch_id"] for r in headers} == {top[1] + 1}
    assert all(0 <= (as_of - r["order_date"]).days <= 365 for r in headers)
    totals, lines = {}, {}
    for r in new["order_items"].collect():
        totals[r["order_id"]] = totals.get(r["order_id"], 0) + r["quantity"] * r["unit_price"]
        lines[r["order_id"]] = lines.get(r["order_id"], 0) + 1
    assert {r["order_id"]: r["total_amount"] for r in headers} == totals
    assert {r["order_id"]: r["amount"] for r in new["payments"].collect()} == totals
    assert set(lines.values()) <= {1, 2, 3, 4, 5}


def test_each_review_counts_once(spark):
    rows = [(1, 7, 5, 1), (1, 7, 1, 2), (2, 7, 2, 1), (3, 7, 9, 1), (4, None, 4, 1), (None, 7, 4, 1), (5, 8, 4, 1)]
    reviews = spark.createDataFrame(rows, "review_id long, product_id long, rating long, batch_id long")
    reviews = reviews.withColumns({"file_name": F.lit("f"), "line_no": F.lit(2)})
    got = {tuple(r) for r in product_rating_summary(reviews).collect()}
    assert got == {(7, 2, 3.5, 1, 1), (8, 1, 4.0, 0, 1)}
