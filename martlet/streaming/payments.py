"""Keep each payment's first arrival from a stream of delivered payments.

Payments arrive as files. For each payment id the stream keeps the smallest row
in (batch_id, order_id, payment_date, amount, payment_method, status), nulls
first: the row of the lowest batch, whatever files and triggers its batch is
spread over. Spark's state store holds that row per id (checkpointed). When a
later trigger brings a smaller one, the stream writes the id again; readers of
the table take the smallest row, so a repeated write after a restart changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import LANDING

ORDER = ["batch_id", "order_id", "payment_date", "amount", "payment_method", "status"]


def first_arrivals(payments: DataFrame) -> DataFrame:
    """The first arrival of each payment id, of a stream or a table; null ids are left out."""
    first = payments.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(F.min(F.struct(*ORDER)).alias("first"))
    columns = {c: F.col(f"first.{c}") for c in ORDER} | {"payment_id": F.col("payment_id")}
    return first.select(*[columns[f.name].alias(f.name) for f in LANDING["payments"].fields])


def dedup_payments_stream(
    spark: SparkSession,
    source_glob: str,
    sink_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from payment files at ``source_glob`` into the table at ``sink_dir``."""
    reader = spark.readStream.schema(LANDING["payments"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        first_arrivals(reader.parquet(source_glob))
        .writeStream.foreachBatch(lambda changed, _: changed.write.mode("append").parquet(sink_dir))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_first_arrivals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The table that the stream keeps at ``sink_dir``, one row per payment id."""
    return first_arrivals(spark.read.schema(LANDING["payments"]).parquet(sink_dir))
