"""Recommendations, merged customer records and stock reports against plain Python."""

import collections
import datetime as dt
import re
from decimal import Decimal

from martlet import jobs
from martlet.sources.tables import read_tables
from tests.helpers import rows_of


def test_one_record_per_person(spark, data_root):
    path = f"{data_root}/odd"
    person = {r["customer_id"]: r["cluster_id"] for r in jobs.customer_identity_clusters(spark, path).collect()}
    clean = {
        "first_name": str.strip, "last_name": str.strip, "email": lambda v: v.strip().lower(),
        "phone": lambda v: re.sub("[^0-9]", "", v)[-10:],
    }
    people = collections.defaultdict(list)
    for r in read_tables(spark, path)["customers"].where("customer_id is not null").collect():
        people[person[r["customer_id"]]].append(r)
    sales = collections.defaultdict(lambda: [set(), Decimal(0)])
    fact = jobs.build_fact_order_item(spark, path).join(jobs.build_dim_customer(spark, path), "customer_key")
    for r in fact.select("customer_id", "order_id", "extended_price").collect():
        sales[person[r["customer_id"]]][0].add(r["order_id"])
        sales[person[r["customer_id"]]][1] += r["extended_price"] or 0

    got = {r["person_id"]: r for r in jobs.customer_master(spark, path).collect()}
    assert got.keys() == people.keys()
    for name, rows in people.items():
        record = got[name]
        assert record["customer_ids"] == sorted({r["customer_id"] for r in rows})
        for column, tidy in clean.items():
            known = [(-r["batch_id"], -r["customer_id"], tidy(r[column])) for r in rows if r[column] is not None and tidy(r[column])]
            assert record[column] == (min(known)[2] if known else None), (name, column)
        assert record["joined"] == min((r["date_joined"] for r in rows if r["date_joined"]), default=None)
        assert (record["orders"], record["revenue"]) == (len(sales[name][0]), sales[name][1])


def test_stock_and_how_long_it_lasts(spark, data_root):
    path = f"{data_root}/odd"
    latest = {}
    for r in jobs.load_inventory_csv(spark, path).where("product_id is not null").collect():
        order = (r["last_updated"] is not None, r["last_updated"] or dt.datetime.min, r["batch_id"], r["file_name"], r["line_no"])
        if r["product_id"] not in latest or order > latest[r["product_id"]][0]:
            latest[r["product_id"]] = (order, r)
    snapshot = {r["product_id"]: r for r in jobs.inventory_snapshot(spark, path).collect()}
    assert snapshot.keys() == latest.keys()
    for product, (_, r) in latest.items():
        row = snapshot[product]
        assert all(row[c] == r[c] for c in ("quantity_available", "reorder_level", "last_updated", "batch_id"))
        known = None not in (r["quantity_available"], r["reorder_level"])
        assert row["below_reorder"] == (r["quantity_available"] < r["reorder_level"] if known else None)
    low = jobs.low_stock_products(spark, path)
    assert rows_of(low) == rows_of(jobs.inventory_snapshot(spark, path).where("below_reorder").select(low.columns))

    sold = collections.Counter()
    fact = jobs.build_fact_order_item(spark, path).join(jobs.build_dim_product(spark, path), "product_key")
    for r in fact.where("order_date_key between 20260402 and 20260630").select("product_id", "quantity").collect():
        sold[r["product_id"]] += r["quantity"] or 0
    covers = jobs.stock_cover(spark, path).collect()
    assert {r["product_id"] for r in covers} == latest.keys()
    for r in covers:
        units, stock = sold[r["product_id"]], r["quantity_available"]
        assert r["units_sold"] == units and stock == snapshot[r["product_id"]]["quantity_available"]
        assert r["cover_days"] == (stock * 90 / units if stock is not None and units > 0 else None)
