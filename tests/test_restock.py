"""Demand forecasts and the units to buy, on small made-up sales and on a later half year."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import restock
from martlet.plans.mart import Mart

INVENTORY = "product_id long, quantity_available long, reorder_level long, last_updated timestamp_ntz, batch_id long, file_name string, line_no long"


def mart_of(spark, products, sales):
    m = Mart()
    m["dim_product"] = spark.createDataFrame([(p + 100, p) for p in products], "product_key long, product_id long")
    m["fact_order_item"] = spark.createDataFrame(
        [(p + 100, day, n) for p, day, n in sales], "product_key long, order_date_key long, quantity long"
    )
    return m


def test_units_fall_into_their_periods(spark):
    sales = [
        (1, 20251231, 5), (1, 20250701, 2), (1, 20250630, 7), (1, 20250101, 1), (1, 20241231, 4),
        (1, 20260101, 99), (1, None, 50), (1, 20251001, None), (2, 20251201, 3),
    ]
    units = restock.period_units(mart_of(spark, [1, 2, 3], sales), dt.date(2026, 1, 1), 6, 3)
    assert {r["product_id"]: tuple(r)[1:] for r in units.collect()} == {1: (7, 8, 4, 2), 2: (3, 0, 0, 0), 3: (0, 0, 0, None)}


def test_steady_products_are_forecast_by_their_own_past(spark):
    months = [(y, m) for y in (2023, 2024, 2025) for m in range(1, 13)]
    sales = [(p, y * 10000 + m * 100 + 5, p) for p in (1, 10, 40) for y, m in months]
    got = restock.forecast_units(mart_of(spark, [1, 10, 40], sales), dt.date(2026, 1, 1))
    assert {r[0]: r[1] for r in got.collect()} == {1: 6.0, 10: 60.0, 40: 240.0}


def test_chance_sales_are_drawn_towards_the_typical_product(spark):
    # Each product sells 0, 10 and 20 units in turn, so its last half year misleads about the next.
    halves = [20230301, 20230901, 20240301, 20240901, 20250301, 20250901]
    sales = [(p, day, 10 * ((p + k) % 3)) for p in range(1, 22) for k, day in enumerate(halves)]
    got = restock.forecast_units(mart_of(spark, range(1, 22), sales), dt.date(2026, 1, 1))
    assert {r["forecast_units"] for r in got.collect()} == {10.0}


def test_units_to_buy(spark):
    months = [(y, m) for y in (2023, 2024, 2025) for m in range(1, 13)]
    sales = [(p, y * 10000 + m * 100 + 5, 10) for p in (1, 2, 3, 4) for y, m in months]
    day = dt.datetime(2025, 12, 1)
    stock = [(1, 50, 5, day, 1, "a", 2), (2, 500, 5, day, 1, "a", 3), (4, -3, 5, day, 1, "a", 4), (9, 1, 5, day, 1, "a", 5)]
    plan = restock.restock_plan(mart_of(spark, [1, 2, 3, 4], sales), spark.createDataFrame(stock, INVENTORY), dt.date(2026, 1, 1))
    assert sorted(tuple(r) for r in plan.collect()) == [(1, 60.0, 50, 10), (2, 60.0, 500, 0), (3, 60.0, None, 60), (4, 60.0, -3, 63)]


@pytest.mark.parametrize("products", [[], [1]])
def test_without_sales_nothing_is_forecast(spark, products):
    got = restock.forecast_units(mart_of(spark, products, []), dt.date(2026, 1, 1))
    assert [tuple(r) for r in got.collect()] == [(p, 0.0) for p in products]


def test_the_forecast_beats_repeating_the_last_half_year(spark, data_root):
    """Units forecast from all batches but the latest, against what the mart with the latest batch shows as sold."""
    tables = f"{data_root}/sf0.01"
    plan = {r["product_id"]: r["forecast_units"] for r in jobs.restock_plan(spark, tables).collect()}
    sold = restock.period_units(jobs.mart(spark, tables), dt.date(2026, 7, 1), 6, 2).where(F.col("product_id").isin(list(plan)))
    sold = {r["product_id"]: (r["p0"], r["p1"]) for r in sold.collect()}
    assert len(plan) == len(sold) >= 500
    error = sum(abs(plan[p] - now) for p, (now, _) in sold.items())
    assert error <= 0.92 * sum(abs(before - now) for now, before in sold.values())
