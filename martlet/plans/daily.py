"""Stored tables with one row per calendar day, kept current batch by batch.

After a load, only the calendar days touched by that load's new fact rows
change. A table is kept by month: a refresh writes a new version of just the
months that hold touched days (their untouched days copied as they were) and
then lists those (version, month) pairs in a manifest. Readers take each
month's latest listed version, so a refresh that stops midway is invisible and
no file is ever deleted. The touched days are at most the calendar's 3,653 and
the listed months at most its 120 per refresh, so both are broadcast.

``DailySales`` recomputes the touched days from the stored fact. ``DailyCustomers``
holds a sketch of each day's customers. Sketches merge, so a load's new rows are
added without reading older ones, and any period is answered from its days' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martlet.functions.money import money_sum
from martlet.plans.store import MartStore
from martlet.session import fresh_path
from martlet.sources.versioned import new_version

MANIFEST = "month bigint, version string"
SKETCH_BITS = 14  # a sketch takes up to about 16 KB, with a standard error of about 1 %


class DailyTable:
    """The stored table at ``root``; ``measures`` declares its columns beside ``actual_date``."""

    measures = ""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"actual_date date, {self.measures}, version string, month bigint"

    def _latest(self) -> DataFrame:
        try:
            listed = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest")
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST)
        return listed.groupBy("month").agg(F.max("version").alias("version"))

    def table(self) -> DataFrame:
        latest = self._latest()
        try:
            data = self.spark.read.schema(self.schema).parquet(f"{self.root}/data")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema).drop("version")
        return data.join(F.broadcast(latest), ["version", "month"], "left_semi").drop("version")

    def replace(self, fresh: DataFrame, days: DataFrame) -> None:
        """Put the rows ``fresh`` in the place of those of ``days`` (actual_date)."""
        month = (F.year("actual_date") * 100 + F.month("actual_date")).cast("long").alias("month")
        kept = (
            self.table()
            .join(F.broadcast(days.select(month).distinct()), "month", "left_semi")
            .join(F.broadcast(days.select("actual_date")), "actual_date", "left_anti")
        )
        version = new_version()
        fresh.select("*", month).unionByName(kept).write.partitionBy("month").parquet(f"{self.root}/data/version={version}")
        written = self.spark.read.schema("month bigint").parquet(f"{self.root}/data/version={version}")
        written.select("month").distinct().coalesce(1).write.parquet(f"{self.root}/manifest/version={version}")


class DailySales(DailyTable):
    """Revenue and units per day."""

    measures = "total_revenue decimal(38,2), total_units bigint"

    def refresh(self, store: MartStore, load: int) -> None:
        """Recompute the days touched by load ``load`` of ``store``."""
        cal = store.table("dim_date").select("date_key", "actual_date")
        facts = store.table("fact_order_item")
        new = facts.where(F.col("load") == load).select("order_date_key").distinct()
        touched = F.broadcast(
            new.join(cal, new["order_date_key"] == cal["date_key"]).select("date_key", "actual_date")
        )
        # The touched months (at most the calendar's 120) prune the stored fact's month folders.
        months_touched = [
            r["m"] for r in touched.select((F.col("date_key") / 100).cast("long").alias("m")).distinct().collect()
        ]
        facts = facts.where(F.col("order_month").isin(months_touched))
        fresh = (
            facts.join(touched, facts["order_date_key"] == touched["date_key"])
            .groupBy("actual_date")
            .agg(
                money_sum(F.col("extended_price")).alias("total_revenue"),
                F.sum("quantity").cast("long").alias("total_units"),
            )
        )
        self.replace(fresh, touched)

    def public(self) -> DataFrame:
        return self.table().select("actual_date", "total_revenue", "total_units")


class DailyCustomers(DailyTable):
    """A sketch of the distinct buying customers of each day with sales."""

    measures = "customers binary"

    def refresh(self, store: MartStore, load: int) -> None:
        """Add the new fact rows of load ``load`` to the sketches of their days; doing so again changes nothing."""
        date = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("actual_date")
        new = store.table("fact_order_item").where((F.col("load") == load) & F.col("order_date_key").isNotNull())
        path = fresh_path(self.spark, "customer-sketches")
        new.groupBy(date).agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers")).write.parquet(path)
        added = self.spark.read.parquet(path)
        before = self.table().join(F.broadcast(added.select("actual_date")), "actual_date", "left_semi")
        merged = added.unionByName(before.select("actual_date", "customers")).groupBy("actual_date")
        self.replace(merged.agg(F.hll_union_agg("customers").alias("customers")), added)

    def distinct_customers(self, periods: DataFrame) -> DataFrame:
        """(period_start, period_end, approx_customers) of ``periods``, which include both days and may overlap."""
        bounds = ["period_start", "period_end"]
        days = periods.select(*bounds).distinct().select(*bounds, F.explode(F.sequence(*bounds)).alias("actual_date"))
        merged = days.join(self.table(), "actual_date", "left").groupBy(*bounds).agg(F.hll_union_agg("customers").alias("s"))
        return merged.select(*bounds, F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("long").alias("approx_customers"))


def calendar_periods(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every calendar month and every calendar year of the given years, as (period_start, period_end)."""
    starts = spark.range(12 * first_year, 12 * (last_year + 1)).select(
        F.make_date((F.col("id") / 12).cast("int"), (F.col("id") % 12 + 1).cast("int"), F.lit(1)).alias("period_start")
    )
    months = starts.withColumn("period_end", F.last_day("period_start"))
    years = starts.where(F.month("period_start") == 1).withColumn("period_end", F.date_sub(F.add_months("period_start", 12), 1))
    return months.unionByName(years)
