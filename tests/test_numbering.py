import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators.first_per_key import first_per_key, nulls_last
from martlet.operators.numbering import number_rows, number_rows_counted
from tests.helpers import rows_of


def _data(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a hot value (about a third of the rows), ties and nulls on purpose
        k = 7 if rnd.random() < 0.33 else rnd.choice([None, *range(50)])
        rows.append((k, rnd.choice([None, "a", "b", "c"]), i % 17))
    return spark.createDataFrame(rows, "k long, s string, v long")


def test_numbering_equals_global_row_number(spark):
    df = _data(spark)
    order = [F.col("k").asc_nulls_last(), F.col("s"), F.col("v")]
    got, count = number_rows_counted(df, order, "n", start=11)
    assert count == 3000
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 10)
    a = [tuple(r) for r in got.select("k", "s", "v", "n").collect()]
    b = [tuple(r) for r in want.select("k", "s", "v", "n").collect()]
    # Rows equal in every ordered column may swap numbers; compare per tuple group.
    def groups(rows):
        out = {}
        for k, s, v, n in rows:
            out.setdefault((k, s, v), set()).add(n)
        return out
    assert groups(a) == groups(b)
    assert sorted(r[3] for r in a) == list(range(11, 3011))


def test_numbering_independent_of_partitions(spark):
    df = _data(spark, 500)
    order = [F.col("v"), F.col("k"), F.col("s")]
    one = number_rows(df.coalesce(1), order, "n", partitions=1)
    many = number_rows(df.repartition(7), order, "n", partitions=13)
    assert rows_of(one.select("v", "k", "s", "n")) == rows_of(many.select("v", "k", "s", "n"))


def test_numbering_empty(spark):
    df = spark.createDataFrame([], "k long")
    out, count = number_rows_counted(df, [F.col("k")], "n")
    assert count == 0 and out.count() == 0 and "n" in out.columns


def test_first_per_key_matches_window(spark):
    df = _data(spark, 2000).withColumn("g", F.col("v") % 5)
    got = first_per_key(df, ["g"], [nulls_last("k"), "s", "v"], ["k", "s", "v"])
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_last(), F.col("s").asc_nulls_first(), F.col("v"))
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("g", "k", "s", "v")
    assert rows_of(got) == rows_of(want)


def test_first_per_key_largest(spark):
    df = spark.createDataFrame([(1, None), (1, 3), (1, 2), (2, None)], "g long, v long")
    got = dict(first_per_key(df, ["g"], [F.col("v").isNotNull(), "v"], ["v"], largest=True).collect())
    assert got == {1: 3, 2: None}


def test_overflowing_price_fails(spark):
    import pytest

    from martlet.functions.money import extended_price

    df = spark.createDataFrame([(10, "9999999999.00")], "q long, p string").select(
        F.col("q"), F.col("p").cast("decimal(12,2)").alias("p"))
    with pytest.raises(Exception):
        df.select(extended_price(F.col("q"), F.col("p"))).collect()
    ok = spark.createDataFrame([(3, "1.50"), (None, "1.00")], "q long, p string").select(
        extended_price(F.col("q"), F.col("p").cast("decimal(12,2)")).alias("x"))
    assert [r.x for r in ok.collect()] == [__import__("decimal").Decimal("4.50"), None]


def test_calendar(spark):
    import datetime as dt

    from martlet.functions.dates import calendar, date_key, key_date

    cal = calendar(spark)
    assert cal.count() == 3653
    assert cal.where("is_weekend").count() == 1044
    rows = {r.actual_date: r for r in cal.collect()}
    first, sat, new_year = rows[dt.date(2020, 1, 1)], rows[dt.date(2024, 1, 6)], rows[dt.date(2021, 1, 1)]
    assert first.date_key == 20200101 and rows[dt.date(2029, 12, 31)].date_key == 20291231
    assert sat.day_name == "Sat" and sat.is_weekend and sat.quarter == 1
    assert new_year.week == 53 and new_year.year == 2021
    back = cal.select(key_date(F.col("date_key")).alias("d"), date_key(F.col("actual_date")).alias("k"), "actual_date", "date_key")
    assert back.where("d != actual_date or k != date_key").count() == 0
