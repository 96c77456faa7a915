"""Checking deliveries before they reach a stored mart, and holding damaged ones back whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martlet.plans.dimensions import product_candidates
from martlet.plans.store import MartStore
from martlet.sources.landing import landing_tables, write_landing
from martlet.sources.versioned import new_version

_CHECKS = "batch_id long, lines long, lost_lines long, held boolean, fact_rows long"


def line_fates(delivery: dict[str, DataFrame], dims: dict[str, DataFrame], loaded: DataFrame) -> DataFrame:
    """(order_id, product_id, lines, lost) per pair that the delivery's order lines name.

    A line is lost if its order has no header whose customer, shipper and status
    are known, or if its product is unknown. Known is what ``dims`` hold or this
    delivery would add. Lines in ``loaded`` (order_id, product_id) are not lost.
    """
    added = delivery | {
        "products": product_candidates(delivery["products"], delivery["product_categories"], delivery["categories"])
    }

    def known(dim: str, table: str, column: str) -> DataFrame:
        return dims[dim].select(column).unionByName(added[table].select(column)).distinct()

    headers = reduce(
        lambda rows, names: rows.join(known(*names), names[2], "left_semi"),
        [("dim_customer", "customers", "customer_id"), ("dim_shipper", "shippers", "shipper_id"),
         ("dim_order_status", "order_statuses", "order_status_id")],
        delivery["order_headers"],
    )
    pairs = delivery["order_items"].groupBy("order_id", "product_id").agg(F.count("*").alias("lines"))
    found = [
        (headers.select("order_id").distinct(), ["order_id"], "_order"),
        (known("dim_product", "products", "product_id"), ["product_id"], "_product"),
        (loaded.select("order_id", "product_id").distinct(), ["order_id", "product_id"], "_loaded"),
    ]
    for rows, keys, mark in found:
        pairs = pairs.join(rows.withColumn(mark, F.lit(True)), keys, "left")
    fits = (F.col("_order").isNotNull() & F.col("_product").isNotNull()) | F.col("_loaded").isNotNull()
    return pairs.select("order_id", "product_id", "lines", (~fits).alias("lost"))


class DeliveryGate:
    """Lets deliveries into ``store`` unless more than the share ``most_lost`` of their order lines would be lost.

    A held delivery changes nothing in the mart or its landing tables. It is set
    aside under ``root`` (a shared path outside the mart), where ``held_tables``
    reads it; once mended, it can be offered again. Each decision is noted last:
    after a stop, the store's ``committed_loads`` tell what was loaded.
    """

    def __init__(self, store: MartStore, root: str, most_lost: float = 0.25):
        self.store = store
        self.root = root.rstrip("/")
        self.most_lost = most_lost

    def offer(self, tables: dict[str, DataFrame], batch: int) -> bool:
        """Load the delivery ``tables`` as ``batch``, or set it aside; whether it was loaded. One without lines loads."""
        store, spark = self.store, self.store.spark
        delivery = store.preview(tables, batch)
        dims = {name: store.table(name) for name in ("dim_product", "dim_customer", "dim_shipper", "dim_order_status")}
        facts = store.rows_of_orders("fact_order_item", delivery["order_items"]).select("order_id", "product_key")
        loaded = facts.join(dims["dim_product"].select("product_key", "product_id"), "product_key")
        lines, lost = line_fates(delivery, dims, loaded).agg(
            F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("lost"), F.col("lines"))), F.lit(0))
        ).first()
        held = lost > self.most_lost * lines
        if held:
            write_landing(spark, tables, self._held(batch))
        else:
            store.apply_batch(tables, batch)
        row = (batch, lines, lost, held, store.table("fact_order_item").count())
        spark.createDataFrame([row], _CHECKS).coalesce(1).write.parquet(f"{self.root}/checks/entry={new_version()}")
        return not held

    def _held(self, batch: int) -> str:
        return f"{self.root}/held/batch={batch}"

    def held_tables(self, batch: int) -> dict[str, DataFrame]:
        """The tables of a delivery as they were set aside; empty if it never was."""
        return landing_tables(self.store.spark, self._held(batch))

    def decisions(self) -> DataFrame:
        """One row per offered delivery: its order lines, how many would be lost, whether it is held, and the fact's size then."""
        try:
            return self.store.spark.read.schema(_CHECKS).parquet(f"{self.root}/checks").drop("entry")
        except AnalysisException:
            return self.store.spark.createDataFrame([], _CHECKS)
