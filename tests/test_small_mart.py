"""A hand-checked mart: lowest category wins, tie-breaks, dropped lines, overlapping batches."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.plans import reports
from martlet.plans.mart import DIM_PRODUCT_SQL, FACT_ORDER_ITEM_SQL, build_mart
from martlet.schemas import LANDING
from martlet.sources.tables import read_tables
from tests.helpers import assert_same, duck

D = dt.date


def _batch(b, rename=False, link12=False, extra_line=False):
    products = [(10, "Lamp2" if rename else "Lamp"), (11, "Lamp"), (12, "Desk"), (13, "Mat")]
    links = [(10, 2), (10, 1), (11, 0), (11, 2), (13, 1)] + ([(12, 1)] if link12 else [])
    orders = [(1, 1, D(2024, 1, 6)), (2, 1, D(2024, 1, 8)), (3, 2, D(2024, 1, 6)), (4, 999, D(2024, 1, 6)),
              (5, 3, D(2019, 12, 31))]
    items = [(1, 10, 2, "10.00"), (1, 10, 1, "10.00"), (1, 12, 1, "100.00"), (2, 11, 4, "5.00"),
             (3, 13, 3, "1.00"), (4, 10, 1, "10.00"), (5, 13, 7, "1.00")] + ([(1, 10, 9, "10.00")] if extra_line else [])
    return {
        "products": [(p, n, None, None, Decimal("10.00"), None, b) for p, n in products],
        "product_categories": [(p, c, b) for p, c in links],
        "customers": [(c, f"f{c}", f"l{c}", None, None, None, b) for c in (1, 2, 3)],
        "addresses": [(100 + 10 * (b - 1), 1, None, None, "c", "s", "z", "US", True, b),
                      (101 + 10 * (b - 1), 1, None, None, "c", "s", "z", "US", True, b),
                      (102 + 10 * (b - 1), 2, None, None, "c", "s", "z", "US", False, b)],
        "order_headers": [(o, c, 1, None, 1, d, None, b) for o, c, d in orders],
        "order_items": [(o, p, q, Decimal(u), b) for o, p, q, u in items],
        "payments": [],
        "customer_wishlist": [],
    }


@pytest.fixture(scope="module")
def small_dir(spark):
    rows = {}
    for part in (_batch(1), _batch(2, rename=True, link12=True, extra_line=True)):
        for k, v in part.items():
            rows.setdefault(k, []).extend(v)
    rows["categories"] = [(1, "One", "first"), (2, "Two", "second")]
    rows["order_statuses"] = [(1, "Pending", "")]
    rows["shippers"] = [(1, "Ship", "555", "https://t/{}")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, data in rows.items():
        spark.createDataFrame(data, LANDING[name]).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], "batch_id long, table_name string, file_name string, line_no long, line string") \
        .write.parquet(f"{path}/landing_files.parquet")
    return path


def _first_batch_only(spark, path):
    raw = read_tables(spark, path)
    for n in ("products", "product_categories", "customers", "addresses", "order_headers", "order_items"):
        raw[n] = raw[n].where(F.col("batch_id") == 1)
    return raw


def test_first_batch_values(spark, small_dir):
    mart = build_mart(spark, _first_batch_only(spark, small_dir), [1])
    prod = sorted((r.product_key, r.product_id, r.category_id) for r in mart["dim_product"].collect())
    assert prod == [(1, 10, 1), (2, 11, 2), (3, 13, 1)]
    cust = sorted((r.customer_id, r.default_address_id) for r in mart["dim_customer"].collect())
    assert cust == [(1, 100), (2, None), (3, None)]
    fact = mart["fact_order_item"]
    agg = fact.agg(F.count("*"), F.sum("extended_price"), F.sum("quantity")).first()
    assert tuple(agg) == (5, Decimal("60.00"), 17)
    q1 = [tuple(r) for r in reports.daily_revenue(mart).orderBy("actual_date").collect()]
    assert q1 == [(D(2024, 1, 6), Decimal("33.00"), 6), (D(2024, 1, 8), Decimal("20.00"), 4)]
    q2 = [tuple(r) for r in reports.top_products(mart).collect()]
    assert q2 == [("Lamp", Decimal("50.00")), ("Mat", Decimal("10.00"))]
    q3 = dict(tuple(r) for r in reports.new_vs_returning(mart).collect())
    assert q3 == {"New": 3, "Returning": 1}


def test_second_batch_adds_only_new_pairs(spark, small_dir):
    mart = build_mart(spark, read_tables(spark, small_dir))
    prod = sorted((r.product_key, r.product_id, r.name) for r in mart["dim_product"].collect())
    assert prod == [(1, 10, "Lamp"), (2, 11, "Lamp"), (3, 13, "Mat"), (4, 12, "Desk")]
    agg = mart["fact_order_item"].agg(F.count("*"), F.sum("extended_price")).first()
    assert tuple(agg) == (6, Decimal("160.00"))


def test_reference_sql_agrees(spark, small_dir):
    con = duck(small_dir)
    mart = build_mart(spark, read_tables(spark, small_dir))
    assert_same(mart.public("dim_product"), con, DIM_PRODUCT_SQL)
    assert_same(mart.public("fact_order_item"), con, FACT_ORDER_ITEM_SQL)
