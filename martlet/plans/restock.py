"""How many units of each product to buy for the months ahead, from forecast demand and current stock."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.plans.mart import Mart
from martlet.plans.stock import inventory_snapshot

SPANS = (1, 2, 4, 6)  # how many past periods a product's average may take in
PULLS = (0.0, 0.25, 0.5, 0.75, 1.0)  # how far it may be drawn towards the typical product


def period_units(mart: Mart, start: dt.date, months: int, periods: int) -> DataFrame:
    """(product_id, p0, p1, ..., age) per product: units sold in each period of ``months`` before ``start``, latest first.

    ``age`` is the period of its first sale, null if there was none. Sales without a date are left out.
    """
    day = F.col("order_date_key")
    month = F.floor(day / 10000) * 12 + F.floor(day / 100) % 100
    past = mart["fact_order_item"].where(day < int(start.strftime("%Y%m%d"))).select(
        "product_key", "quantity", F.floor((start.year * 12 + start.month - 1 - month) / months).alias("period")
    )
    sold = past.groupBy("product_key").agg(
        *[F.sum(F.when(F.col("period") == k, F.col("quantity"))).alias(f"p{k}") for k in range(periods)],
        F.max("period").alias("age"),
    )
    products = mart["dim_product"].select("product_key", "product_id")
    return products.join(sold, "product_key", "left").drop("product_key").fillna(0, [f"p{k}" for k in range(periods)])


def _average(span: int, skipped: int) -> Column:
    """Units per period over the ``span`` periods after the ``skipped`` latest, or since the first sale if that is less."""
    total = sum((F.col(f"p{k}") for k in range(skipped, skipped + span)), F.lit(0))
    known = F.greatest(F.lit(1), F.least(F.lit(span), F.coalesce("age", F.lit(0)) + 1 - skipped))
    return total.cast("double") / known


def forecast_units(mart: Mart, start: dt.date, months: int = 6) -> DataFrame:
    """(product_id, forecast_units): units that each product of the mart will sell in the ``months`` from ``start``, the first of a month.

    A product's average over its past periods, drawn towards the median of all
    products, since few sales say little. How many periods and how far is
    chosen by forecasting the latest period from those before it. Only medians
    and total errors, a few numbers, reach the driver.
    """
    units = period_units(mart, start, months, max(SPANS) + 1)
    typical = units.agg(*[
        F.coalesce(F.percentile_approx(F.when(F.col("age") >= skipped, _average(span, skipped)), 0.5, 10000), F.lit(0.0))
        .alias(f"{span} {skipped}")
        for span in SPANS for skipped in (0, 1)
    ]).first()

    def estimate(span: int, pull: float, skipped: int) -> Column:
        return F.greatest(F.lit(0.0), (1 - pull) * _average(span, skipped) + pull * typical[f"{span} {skipped}"])

    options = list(itertools.product(SPANS, PULLS))
    errors = units.where("age >= 1").agg(
        *[F.sum(F.abs(estimate(*option, 1) - F.col("p0"))).alias(str(i)) for i, option in enumerate(options)]
    ).first()
    best = min(range(len(options)), key=lambda i: errors[i] or 0.0)
    return units.select("product_id", estimate(*options[best], 0).alias("forecast_units"))


def restock_plan(mart: Mart, inventory: DataFrame, start: dt.date, months: int = 6) -> DataFrame:
    """Units to buy per product of the mart: the forecast, rounded up, less what is in stock.

    A product without an inventory record has null stock and is bought in full.
    """
    stock = inventory_snapshot(inventory).select("product_id", "quantity_available")
    needed = F.ceil("forecast_units") - F.coalesce("quantity_available", F.lit(0))
    return forecast_units(mart, start, months).join(stock, "product_id", "left").select(
        "product_id", "forecast_units", F.col("quantity_available").cast("long").alias("quantity_available"),
        F.greatest(needed, F.lit(0)).cast("long").alias("buy_units"),
    )
