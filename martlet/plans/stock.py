"""Inventory and review summaries over the leniently loaded CSV tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.first_per_key import first_per_key
from martlet.plans.mart import Mart


def inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """Current stock per product: its latest inventory record as sent, and whether it is below the reorder level.

    Latest: greatest last_updated (undated last), then batch, file and line.
    """
    latest = first_per_key(
        inventory.where(F.col("product_id").isNotNull()),
        ["product_id"],
        [F.col("last_updated").isNotNull(), "last_updated", "batch_id", "file_name", "line_no"],
        ["quantity_available", "reorder_level", "last_updated", "batch_id"],
        largest=True,
    )
    return latest.withColumn("below_reorder", F.col("quantity_available") < F.col("reorder_level"))


def low_stock_products(inventory: DataFrame) -> DataFrame:
    """Products whose latest inventory record has stock below its reorder level."""
    return inventory_snapshot(inventory).where("below_reorder").drop("below_reorder")


def stock_cover(inventory: DataFrame, mart: Mart, as_of: dt.date, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at its rate of sale in the ``days`` before ``as_of``.

    Null where the stock is unknown or nothing was sold; negative stock gives negative cover.
    """
    first, end = (int(d.strftime("%Y%m%d")) for d in (as_of - dt.timedelta(days=days), as_of))
    recent = mart["fact_order_item"].where((F.col("order_date_key") >= first) & (F.col("order_date_key") < end))
    sold = recent.groupBy("product_key").agg(F.sum("quantity").alias("units"))
    sold = sold.join(mart["dim_product"].select("product_key", "product_id"), "product_key").select("product_id", "units")
    units = F.coalesce("units", F.lit(0)).cast("long")
    return (
        inventory_snapshot(inventory).join(sold, "product_id", "left")
        .select("product_id", "quantity_available", units.alias("units_sold"))
        .withColumn("cover_days", F.when(
            F.col("units_sold") > 0, F.col("quantity_available").cast("double") * days / F.col("units_sold")
        ))
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Reviews, average rating and low/high counts per product; each review id counted once."""
    once = first_per_key(
        reviews.where(F.col("review_id").isNotNull()),
        ["review_id"],
        ["batch_id", "file_name", "line_no"],
        ["product_id", "rating"],
    )
    rated = once.where(
        F.col("product_id").isNotNull() & F.col("rating").between(1, 5)
    )
    return rated.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count(F.when(F.col("rating") <= 2, 1)).cast("long").alias("low_reviews"),
        F.count(F.when(F.col("rating") >= 4, 1)).cast("long").alias("high_reviews"),
    )
