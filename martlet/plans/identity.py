"""Customer ids that belong to one person.

Two customer ids are linked when any of their rows share an email key
(trimmed, lower case) or share both a phone key (last ten digits) and a last
name key (trimmed, lower case). Clusters are the connected components of the
links; each id is labelled with the smallest id of its cluster.

``customer_master`` merges each cluster into one clean record with its sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import email_key, name_key, phone_key, strip_space
from martlet.functions.money import money_sum
from martlet.operators.components import connected_components, star_edges
from martlet.plans.mart import Mart


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    c = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("node"),
        email_key(F.col("email")).alias("email_key"),
        F.when(
            phone_key(F.col("phone")).isNotNull() & name_key(F.col("last_name")).isNotNull(),
            F.concat_ws("|", phone_key(F.col("phone")), name_key(F.col("last_name"))),
        ).alias("phone_name_key"),
    )
    edges = star_edges(c, "email_key", "node").unionByName(star_edges(c, "phone_name_key", "node"))
    comp = connected_components(c.select("node"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def _latest_known(value: F.Column) -> F.Column:
    """A group's value from its highest batch, then highest customer id, then the smallest; nulls and empty text don't count."""
    order = F.struct((-F.col("batch_id")).alias("b"), (-F.col("customer_id")).alias("c"), value.alias("v"))
    return F.min(F.when(value != "", order))["v"]


def customer_master(customers: DataFrame, mart: Mart) -> DataFrame:
    """One record per person: all their ids, the latest known value of each detail, and their sales in ``mart``."""
    ids = customer_identity_clusters(customers).select("customer_id", F.col("cluster_id").alias("person_id"))
    details = {
        "first_name": strip_space(F.col("first_name")), "last_name": strip_space(F.col("last_name")),
        "email": email_key(F.col("email")), "phone": phone_key(F.col("phone")),
    }
    people = customers.join(ids, "customer_id").groupBy("person_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        *[_latest_known(value).alias(name) for name, value in details.items()],
        F.min("date_joined").alias("joined"),
    )
    keys = mart["dim_customer"].select("customer_key", "customer_id").join(ids, "customer_id")
    orders = mart["fact_order_item"].groupBy("customer_key", "order_id").agg(money_sum(F.col("extended_price")).alias("amount"))
    # An order may hold lines of several of the person's ids.
    per_order = orders.join(keys, "customer_key").groupBy("person_id", "order_id").agg(money_sum(F.col("amount")).alias("amount"))
    sales = per_order.groupBy("person_id").agg(F.count("order_id").alias("orders"), money_sum(F.col("amount")).alias("revenue"))
    return people.join(sales, "person_id", "left").fillna(0, ["orders"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    )
