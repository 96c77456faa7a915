"""Deliveries that arrive late, in parts, or without some tables."""

import datetime as dt
from decimal import Decimal

from martlet import jobs
from martlet.schemas import LANDING
from martlet.streaming.payments import dedup_payments_stream, read_first_arrivals


def payment(payment_id, order_id, batch_id):
    values = {"payment_id": payment_id, "order_id": order_id, "payment_method": "Visa", "payment_date": dt.date(2024, 1, 1),
              "amount": Decimal("1.00"), "status": "Captured", "batch_id": batch_id}
    return tuple(values[f.name] for f in LANDING["payments"].fields)


def test_first_arrival_is_the_same_for_any_files_and_triggers(spark, tmp_path):
    """Made-up payments: the smallest row of a batch comes in its second file, after a restart."""
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    for n, rows in enumerate([[payment(1, 900, 1)], [payment(1, 100, 1), payment(2, 5, 1)], [payment(1, 50, 2), payment(None, 1, 2)]]):
        spark.createDataFrame(rows, LANDING["payments"]).coalesce(1).write.parquet(f"{source}/part-{n}")
        dedup_payments_stream(spark, f"{source}/*", sink, checkpoint, files_per_trigger=1).awaitTermination()
    assert sorted((r["payment_id"], r["order_id"]) for r in read_first_arrivals(spark, sink).collect()) == [(1, 100), (2, 5)]


def test_new_delivery_is_seen_on_any_path(spark, tmp_path):
    folder = f"file://{tmp_path}/shop"
    spark.range(3).write.parquet(f"{folder}/orders.parquet")
    before = jobs._fingerprint(spark, folder)
    assert jobs._fingerprint(spark, folder) == before
    spark.range(3).write.mode("append").parquet(f"{folder}/orders.parquet")
    assert jobs._fingerprint(spark, folder) != before
