"""A stored table with one row per order, replaced whole when the order is sent again.

The rows lie in files sorted by order id, and a listing names each file with
its smallest and largest id. A batch rewrites only the files that may hold its
orders, then writes a new listing; readers take the latest one, so a batch that
stops midway changes nothing. Old files stay until a retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martlet.schemas import LANDING, columns
from martlet.sources.id_ranges import file_ranges, files_holding
from martlet.sources.versioned import new_version

LISTING = "file string, low long, high long, version string"


def latest_headers(headers: DataFrame) -> DataFrame:
    """One row per known order: of its last batch, the furthest status (null last), then the smallest other columns."""
    order = [
        (-F.col("batch_id")).alias("_batch"), F.isnull("order_status_id").alias("_open"), (-F.col("order_status_id")).alias("_status"),
        *["customer_id", "ship_address_id", "shipper_id", "order_date", "total_amount", "order_status_id", "batch_id"],
    ]
    best = headers.where("order_id is not null").groupBy("order_id").agg(F.min(F.struct(*order)).alias("r"))
    return best.select("order_id", "r.*").select(columns("order_headers"))


class CurrentOrders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _files(self) -> list[tuple[str, int, int]]:
        """The live files, as paths within ``data``."""
        try:
            rows = self.spark.read.schema(LISTING).parquet(f"{self.root}/files")
            last = rows.agg(F.max("version")).first()[0]
        except AnalysisException:
            return []
        return [tuple(r)[:3] for r in rows.where(F.col("version") == last).collect()]

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], LANDING["order_headers"])
        return self.spark.read.schema(LANDING["order_headers"]).parquet(*[f"{self.root}/data/{f}" for f in files])

    def table(self) -> DataFrame:
        return self._read([file for file, _, _ in self._files()])

    def apply(self, headers: DataFrame) -> list[str]:
        """Bring the table up to date with one batch of order headers; the files that were replaced."""
        live, version = self._files(), new_version()
        touched = files_holding(live, headers, "order_id")
        rows = latest_headers(self._read(touched).unionByName(headers.select(columns("order_headers"))))
        folder = f"{self.root}/data/version={version}"
        rows.repartitionByRange("order_id").sortWithinPartitions("order_id").write.parquet(folder)
        written = [
            (f"version={version}/{r['file']}", r["low"], r["high"]) for r in file_ranges(self.spark, folder, "order_id").collect()
        ]
        kept = [f for f in live if f[0] not in set(touched)]
        listing = self.spark.createDataFrame([*kept, *written], "file string, low long, high long")
        listing.coalesce(1).write.parquet(f"{self.root}/files/version={version}")
        return touched

    def with_status(self, statuses: DataFrame) -> DataFrame:
        """The table with the name of each order's status; null where that is unknown."""
        names = statuses.groupBy("order_status_id").agg(F.min("status_name").alias("status_name"))
        return self.table().join(names, "order_status_id", "left").select(*columns("order_headers"), "status_name")


CURRENT_ORDERS_SQL = """
select o.*, s.status_name from (
  select distinct on (order_id) * from order_headers where order_id is not null
  order by order_id, batch_id desc, order_status_id desc nulls last, customer_id nulls first, ship_address_id nulls first,
           shipper_id nulls first, order_date nulls first, total_amount nulls first
) o left join order_statuses s using (order_status_id)
"""
