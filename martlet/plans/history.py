"""Every version of a customer's record, with the batches between which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ["first_name", "last_name", "email", "phone", "date_joined"]


def customer_history(customers: DataFrame) -> DataFrame:
    """(customer_id, version, record, valid_from_batch, valid_to_batch, is_current) of known customers.

    A batch's record opens a version where any of its columns differs from the
    customer's record before it, so going back to old values opens one too. Of
    different records in one batch the smallest counts, nulls first. Records
    are first reduced to one per customer and batch, so no customer's history
    is longer than the number of batches.
    """
    known = customers.where("customer_id is not null")
    records = known.groupBy("customer_id", "batch_id").agg(F.min(F.struct(*RECORD)).alias("record"))
    in_order = Window.partitionBy("customer_id").orderBy("batch_id")
    changes = records.withColumn("_before", F.lag("record").over(in_order)).where(~F.col("record").eqNullSafe(F.col("_before")))
    until = F.lead("batch_id").over(in_order)
    return changes.select(
        "customer_id", F.row_number().over(in_order).cast("long").alias("version"), "record.*",
        F.col("batch_id").alias("valid_from_batch"), until.alias("valid_to_batch"), until.isNull().alias("is_current"),
    )


CUSTOMER_HISTORY_SQL = """
with records as (
  select distinct on (customer_id, batch_id) * from customers where customer_id is not null
  order by customer_id, batch_id, first_name nulls first, last_name nulls first, email nulls first,
           phone nulls first, date_joined nulls first
), compared as (
  select *, row_number() over w = 1
    or first_name is distinct from lag(first_name) over w or last_name is distinct from lag(last_name) over w
    or email is distinct from lag(email) over w or phone is distinct from lag(phone) over w
    or date_joined is distinct from lag(date_joined) over w as opens
  from records window w as (partition by customer_id order by batch_id)
)
select customer_id, row_number() over v as version, first_name, last_name, email, phone, date_joined,
       batch_id as valid_from_batch, lead(batch_id) over v as valid_to_batch, lead(batch_id) over v is null as is_current
from compared where opens window v as (partition by customer_id order by batch_id)
"""
