"""Lenient CSV records: conversion rules, the accepted + rejected + header law, export round trip."""

import datetime as dt

from pyspark.sql import functions as F

from martlet import jobs
from martlet.schemas import LANDING
from martlet.sources import csv_records

# Records made up for the test; each exercises one rule.
REVIEW_LINES = [
    "id,prod,cust,stars,text,date",                      # header, skipped
    "1,10,100,5,great,2024-01-02",                         # plain
    "2,10,100,4.0,short",                                  # short record, 4.0 is an integer
    "3,10,100,3,long,2024-01-02,EXTRA",                    # extra field ignored
    "4,10,100,N/A,bad,2024-01-02",                         # rating not an integer: rejected
    "5, 10 ,100,2, pad ,2024-01-02 13:14:15",               # spaces trimmed, time dropped
    '6,10,100,1,"a ""q"", b",2024-01-02T08:00:00',         # quotes, comma, T separator
    '7,10,100,1,"two\nlines",2024-01-02',                  # line break inside quotes
    '8,10,100,1,"",2024-01-02',                            # quoted empty is the empty string
    "9,10,100,1,,2024-02-30",                              # impossible date: rejected
    '10,10,100,1, " in " ,2024-01-02',                     # spaces inside quotes kept
    "11,10,100,1,,2024-01-02",                             # bare empty is null
    "12,10,100,99999999999999999999,x,2024-01-02",        # beyond 64 bits: rejected
    "13,10,100,1,x,02/01/2024",                            # day/month/year: rejected
    "14,10,100,-3,x,yesterday",                            # rejected
    "15,10,100,+2,x,",                                     # signed integer, empty date is null
]


def _records(spark, lines, table="reviews", batch=1, name="reviews-0000.csv"):
    rows = [(batch, table, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "batch_id long, table_name string, file_name string, line_no long, line string")


def test_review_conversion_rules(spark):
    recs = _records(spark, REVIEW_LINES)
    got = {r.review_id: r for r in csv_records.accepted(recs, "reviews").collect()}
    assert sorted(got) == [1, 2, 3, 5, 6, 7, 8, 10, 11, 15]
    assert got[2].rating == 4 and got[2].review_date is None
    assert got[3].review_text == "long" and got[3].review_date == dt.date(2024, 1, 2)
    assert got[5].product_id == 10 and got[5].review_text == "pad" and got[5].review_date == dt.date(2024, 1, 2)
    assert got[6].review_text == 'a "q", b'
    assert got[7].review_text == "two\nlines"
    assert got[8].review_text == ""
    assert got[10].review_text == " in "
    assert got[11].review_text is None
    assert got[15].rating == 2 and got[15].review_date is None
    bad = {r.line_no for r in csv_records.rejected(recs).collect()}
    assert bad == {5, 10, 13, 14, 15}  # line numbers of records 4, 9, 12, 13, 14


def test_inventory_timestamps(spark):
    lines = ["h", "1,7,5,20,2024-01-02 03:04:05", "2,7,5,20,2024-01-02", "3,7,1200,20,2024-01-02",
             '4,7,"1,200",20,2024-01-02', "5,7,NaN,20,2024-01-02", "6,7,-5,20,2024-01-02T23:59:59"]
    recs = _records(spark, lines, table="inventory", name="inventory-0000.csv")
    got = {r.inventory_id: r for r in csv_records.accepted(recs, "inventory").collect()}
    assert sorted(got) == [1, 2, 3, 6]
    assert got[1].last_updated == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[2].last_updated == dt.datetime(2024, 1, 2)
    assert got[6].quantity_available == -5


def test_every_record_is_header_accepted_or_rejected(spark, data_root):
    for folder in ("sf0.001", "odd"):
        records = spark.read.parquet(f"{data_root}/{folder}/landing_files.parquet")
        keys = ["batch_id", "file_name", "line_no"]
        acc = csv_records.accepted(records, "reviews").select(*keys).unionByName(
            csv_records.accepted(records, "inventory").select(*keys)
        )
        rej = csv_records.rejected(records).select(*keys)
        head = records.where(F.col("line_no") == 1).select(*keys)
        parts = acc.unionByName(rej).unionByName(head)
        assert parts.count() == records.select(*keys).count()
        assert parts.distinct().count() == parts.count()
        assert parts.exceptAll(records.select(*keys)).count() == 0


def test_export_round_trip_keeps_everything(spark, data_root):
    for folder in ("sf0.001", "odd"):
        back = jobs.csv_export_roundtrip(spark, f"{data_root}/{folder}")
        original = spark.read.parquet(f"{data_root}/{folder}/customers.parquet").select(
            *[f.name for f in LANDING["customers"].fields]
        )
        assert back.exceptAll(original).count() == 0
        assert original.exceptAll(back).count() == 0


def test_export_round_trip_odd_text(spark, tmp_path):
    # Made-up values with the characters a naive export loses.
    rows = [(1, " lead", "trail ", 'say "hi"', "a,b", None, 1), (2, "", "Ñandú", "O'Neil", "x\ny", None, 1),
            (2, "", "Ñandú", "O'Neil", "x\ny", None, 1)]
    df = spark.createDataFrame(rows, LANDING["customers"])
    csv_records.export_csv(df, str(tmp_path / "c"))
    back = csv_records.import_csv(spark, str(tmp_path / "c"), LANDING["customers"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_low_stock_uses_latest_record(spark):
    lines = ["h", "1,7,5,20,2024-01-02", "2,7,50,20,2024-03-02", "3,8,1,20,2024-01-02", "4,8,30,20,"]
    recs = _records(spark, lines, table="inventory", name="inventory-0000.csv")
    from martlet.plans.stock import low_stock_products

    got = {r.product_id: r.quantity_available for r in low_stock_products(csv_records.accepted(recs, "inventory")).collect()}
    assert got == {8: 1}
