"""The order-line fact.

A delivered line becomes fact rows by joining its batch's order headers and
then the four dimensions, all inner equality joins: a line without a header in
its batch, or whose product, customer, shipper or status is unknown, does not
load, and a shipper id listed twice yields two rows. A source row is inserted
when its (order_id, product_key) pair is not yet in the fact; source rows are
not deduplicated among themselves.

``fact_all`` computes the fact after every delivery in one pass: a pair is
inserted by the first batch whose source offers it, with all that batch's
source rows for the pair. ``fact_merge`` applies one delivery to a stored fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import date_key
from martlet.functions.money import extended_price
from martlet.operators.numbering import number_rows, number_rows_counted
from martlet.schemas import columns

FACT_ORDER = [
    "order_id",
    "product_key",
    "quantity",
    "unit_price",
    "customer_key",
    "shipper_key",
    "status_key",
    "order_date_key",
]


def fact_source(
    headers: DataFrame, items: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """Delivered lines with surrogate keys, date key and extended price, one row per match.

    A dimension row is visible to a line when it was inserted by the line's
    batch or an earlier one (``load_batch <= batch_id``).
    """
    def attach(df: DataFrame, dim: DataFrame, natural: str, key: str) -> DataFrame:
        d = dim.where(F.col(natural).isNotNull()).select(
            natural, key, F.col("load_batch").alias(f"_{key}_batch")
        )
        return df.join(d, natural).where(F.col(f"_{key}_batch") <= F.col("batch_id"))

    # Customer, shipper and status belong to the order header: resolve them on
    # the headers (a few times fewer rows than lines) before meeting the lines.
    # Lines find their product first and then meet the headers by order alone:
    # they then lie by order, as the first-batch window needs them too, so
    # line-level data moves only twice.
    h = headers.select("order_id", "customer_id", "order_status_id", "shipper_id", "order_date", "batch_id")
    h = attach(h, dims["dim_customer"], "customer_id", "customer_key")
    h = attach(h, dims["dim_shipper"], "shipper_id", "shipper_key")
    h = attach(h, dims["dim_order_status"], "order_status_id", "status_key")
    i = items.select("order_id", "product_id", "quantity", "unit_price", "batch_id")
    i = attach(i, dims["dim_product"], "product_id", "product_key").withColumnRenamed("batch_id", "_line_batch")
    # As a difference, the batch is no key of the join.
    src = h.join(i, "order_id").where(F.col("batch_id") - F.col("_line_batch") == 0)
    return src.select(
        "order_id",
        "product_key",
        "customer_key",
        "shipper_key",
        "status_key",
        date_key(F.col("order_date")).alias("order_date_key"),
        "quantity",
        "unit_price",
        extended_price(F.col("quantity"), F.col("unit_price")).alias("extended_price"),
        "batch_id",
    )


def _finish(keyed: DataFrame) -> DataFrame:
    return keyed.withColumnRenamed("batch_id", "load_batch").select(
        *columns("fact_order_item"), "load_batch"
    )


def fact_all(raw: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """The fact after every delivery, in one pass."""
    src = fact_source(raw["order_headers"], raw["order_items"], dims)
    first = F.min("batch_id").over(Window.partitionBy("order_id", "product_key"))
    new = src.withColumn("_first", first).where(F.col("batch_id") == F.col("_first")).drop("_first")
    keyed = number_rows(
        new, [F.col("batch_id"), *[F.col(c) for c in FACT_ORDER]], "order_item_key"
    )
    return _finish(keyed)


def fact_merge(
    tables: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    existing: DataFrame,
    batch: int,
    start: int,
) -> tuple[DataFrame, int]:
    """New fact rows from one delivery (source pairs not already in the stored fact), and their count.

    ``existing`` needs only the stored rows of orders that the delivery has lines for; no others can match.
    """
    src = fact_source(tables["order_headers"], tables["order_items"], dims)
    new = src.join(existing.select("order_id", "product_key"), ["order_id", "product_key"], "left_anti")
    new = new.withColumn("batch_id", F.lit(batch).cast("long"))
    keyed, count = number_rows_counted(new, [F.col(c) for c in FACT_ORDER], "order_item_key", start=start)
    return _finish(keyed), count
