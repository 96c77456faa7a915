"""Reading the delivered tables and listing their batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import BATCH_TABLES, LANDING
from martlet.session import sized_session


class Tables(dict):
    """Delivered tables by name, read lazily from ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark = spark
        self.root = root.rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        self[name] = df
        return df


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Path, length and time of every file under ``root``. Spark lists them, so any path it can read will do."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(root).select("path", "length", "modificationTime")


def read_tables(spark: SparkSession, root: str) -> Tables:
    """All delivered tables under ``root``; each is read on first use, in a session sized for all of them."""
    names = "|".join([*BATCH_TABLES, "landing_files"])
    shop = delivered_files(spark, root).where(F.col("path").rlike(rf"/({names})\.parquet(/|$)"))
    return Tables(sized_session(spark, shop.agg(F.sum("length")).first()[0] or 0), root)


def batch_ids(raw: dict[str, DataFrame], names=BATCH_TABLES) -> list[int]:
    """Sorted ids of the delivered batches.

    Only the distinct ids reach the driver; their number is the number of
    deliveries, which is small and does not grow with the data.
    """
    ids = reduce(
        DataFrame.unionByName,
        [raw[n].select(F.col("batch_id")).distinct() for n in names],
    ).distinct()
    return sorted(r["batch_id"] for r in ids.collect() if r["batch_id"] is not None)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of a landing table, in schema order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDING[name].fields])
