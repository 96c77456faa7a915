"""Date keys and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar the mart ships with: ten years of days from 2020-01-01.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 3653


def date_key(d: Column) -> Column:
    """A date as the integer yyyyMMdd (20240106); null stays null."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def key_date(k: Column) -> Column:
    """The date of a yyyyMMdd key."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def key_month(k: Column) -> Column:
    """yyyyMM of a yyyyMMdd key."""
    return (k / 100).cast("long")


def month_index(yyyymm: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return (yyyymm / 100).cast("long") * 12 + yyyymm % 100


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day: key, date, weekday name, day, ISO week, month, quarter, year, weekend flag."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("actual_date"))
    a = F.col("actual_date")
    return base.select(
        date_key(a).alias("date_key"),
        a,
        F.date_format(a, "E").alias("day_name"),
        F.dayofmonth(a).cast("long").alias("day_of_month"),
        F.weekofyear(a).cast("long").alias("week"),
        F.month(a).cast("long").alias("month"),
        F.quarter(a).cast("long").alias("quarter"),
        F.year(a).cast("long").alias("year"),
        F.dayofweek(a).isin(1, 7).alias("is_weekend"),
    )
