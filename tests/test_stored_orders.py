"""Stored tables found by order id: the fact, order headers for late lines, and current orders."""

import datetime as dt
from decimal import Decimal

import pytest

from martlet import jobs
from martlet.plans import current, history
from martlet.plans.current import CurrentOrders
from martlet.schemas import LANDING
from tests.helpers import assert_same, duck, rows_of


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_current_orders_and_history_equal_reference_sql(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    assert_same(jobs.current_orders(spark, path), duck(path), current.CURRENT_ORDERS_SQL)
    assert_same(jobs.customer_history(spark, path), duck(path), history.CUSTOMER_HISTORY_SQL)


def header(order_id, status, batch):
    return (order_id, 1, status, None, 1, dt.date(2024, 1, 1), Decimal("1.00"), batch)


def test_a_batch_rewrites_only_files_that_may_hold_its_orders(spark, tmp_path):
    """Made-up orders in two far ranges of ids."""
    orders, schema = CurrentOrders(spark, str(tmp_path / "orders")), LANDING["order_headers"]
    orders.apply(spark.createDataFrame([header(i, 1, 1) for i in range(1, 50)], schema))
    orders.apply(spark.createDataFrame([header(i, 1, 2) for i in range(5000, 5050)], schema))
    again = spark.createDataFrame([header(5001, 4, 3), header(5001, None, 3), header(None, 1, 3)], schema)
    before = {f for f, _, high in orders._files() if high < 1000}
    assert orders.apply(again) and before < {f for f, _, _ in orders._files()}
    rows = rows_of(orders.table())
    assert len(rows) == 99 and next(r for r in rows if r[0] == 5001)[2] == 4
    orders.apply(again)
    assert rows_of(orders.table()) == rows
