"""Dense numbering of rows in a total order, without a single-partition window.

``row_number()`` over a window with no partition moves every row to one task.
Here the rows are range-partitioned on the order, sorted within partitions and
tagged with ``monotonically_increasing_id`` (partition index in the high bits,
position in the low bits). That tagged table is written once to the shared
working folder so that every later read sees the same partitions; the row
count of each partition (one row per partition, a bounded table) then gives
each partition its offset. The result equals ``row_number()`` over the whole
order, and it is computed by all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import fresh_path

_LOW_BITS = (1 << 33) - 1


def number_rows_counted(
    df: DataFrame,
    order: list[Column],
    name: str = "row_number",
    start: int = 1,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``name`` = start, start+1, ... following ``order``; also return the row count.

    ``order`` must be a total order up to rows that are equal in every column
    that matters; such rows take consecutive numbers in any order. Rows that
    tie on the whole order are spread by a hash of the row, the same in every retry, so that a hot
    value cannot pile up in one task.
    """
    spark = df.sparkSession
    by = [*order, F.xxhash64(*df.columns)]
    # Without a given number, Spark merges small ranges: few rows take few tasks.
    dealt = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    tagged = dealt.sortWithinPartitions(*by).withColumn("_martlet_mid", F.monotonically_increasing_id())
    path = fresh_path(spark, "numbering")
    tagged.write.parquet(path)
    staged = spark.read.schema(tagged.schema).parquet(path)

    part = F.shiftright(F.col("_martlet_mid"), 33)
    local = F.col("_martlet_mid").bitwiseAND(F.lit(_LOW_BITS))
    # One row per range partition: a bounded list, brought to the driver.
    counts = sorted(
        (r["p"], r["n"])
        for r in staged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    if not offsets:
        return staged.drop("_martlet_mid").withColumn(name, F.lit(None).cast("long")), 0
    table = spark.createDataFrame(offsets, "_martlet_part long, _martlet_off long")
    numbered = staged.join(F.broadcast(table), part == F.col("_martlet_part"))
    out = numbered.withColumn(
        name, (F.lit(start) + F.col("_martlet_off") + local).cast("long")
    ).drop("_martlet_mid", "_martlet_part", "_martlet_off")
    return out, total


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "row_number",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (see ``number_rows_counted``)."""
    return number_rows_counted(df, order, name, start, partitions)[0]


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest ``key`` in ``df`` (1 when empty)."""
    top = df.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
