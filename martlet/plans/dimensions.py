"""The four merged dimensions of the mart.

Every dimension grows by insert-only merge: a delivered row enters when its
natural key is not yet in the dimension, existing rows never change, and a new
row's surrogate key is the previous largest key plus its rank among the
batch's new rows. A null natural key never matches, so such a row enters with
every batch that carries it.

Each dimension has two forms that give the same table:

* ``*_merge(batch tables, existing, batch, start)`` applies one delivery to a
  stored dimension (used by the stored, batch-by-batch loads) and returns the
  new rows with their count;
* ``*_all(delivered tables, batches)`` computes the dimension after all
  deliveries in one pass: a row enters with the first batch that offers its
  key, so keys follow the order (entry batch, rank within that batch).

Rows carry ``load_batch``, the delivery whose merge inserted them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.first_per_key import first_per_key, nulls_last
from martlet.operators.numbering import number_rows, number_rows_counted
from martlet.schemas import columns

PRODUCT_TIES = ["sku", "name", "description", "base_price", "created_at"]
CUSTOMER_TIES = ["first_name", "last_name", "email", "phone", "join_date"]


def _public(df: DataFrame, table: str) -> DataFrame:
    return df.select(*columns(table), "load_batch")


# --- products ---------------------------------------------------------------


def product_candidates(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Products joined to their batch's category links and to the category lookup.

    Equality joins: a null product or category id never matches, so a product
    without a known category in its batch has no candidate row.
    """
    cats = categories.select(
        "category_id",
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )
    return (
        products.select("product_id", *PRODUCT_TIES, "batch_id")
        .join(links.select("product_id", "category_id", "batch_id"), ["product_id", "batch_id"])
        .join(cats, "category_id")
    )


_PRODUCT_PAYLOAD = [*PRODUCT_TIES, "category_id", "category_name", "category_description", "batch_id"]


def dim_product_all(raw: dict[str, DataFrame]) -> DataFrame:
    """dim_product after every delivery: each product with its lowest category of its first linked batch."""
    cand = product_candidates(raw["products"], raw["product_categories"], raw["categories"])
    best = first_per_key(
        cand, ["product_id"], ["batch_id", "category_id", *PRODUCT_TIES], _PRODUCT_PAYLOAD
    ).withColumnRenamed("batch_id", "load_batch")
    keyed = number_rows(best, [F.col("load_batch"), F.col("product_id")], "product_key")
    return _public(keyed, "dim_product")


def dim_product_merge(
    tables: dict[str, DataFrame], existing: DataFrame, batch: int, start: int
) -> tuple[DataFrame, int]:
    """New dim_product rows from one delivery, and how many there are."""
    cand = product_candidates(tables["products"], tables["product_categories"], tables["categories"])
    best = first_per_key(cand, ["product_id"], ["category_id", *PRODUCT_TIES], _PRODUCT_PAYLOAD)
    new = best.join(existing.select("product_id"), "product_id", "left_anti")
    new = new.withColumn("load_batch", F.lit(batch).cast("long"))
    keyed, count = number_rows_counted(new, [F.col("product_id")], "product_key", start=start)
    return _public(keyed, "dim_product"), count


# --- customers --------------------------------------------------------------


def customer_candidates(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers with the default addresses sent in the same batch (none gives nulls).

    Only ``is_default = true`` counts; the address filter runs before the outer
    join, so customers without a default address are kept.
    """
    defaults = addresses.where(F.col("is_default") == F.lit(True)).select(
        "customer_id",
        "batch_id",
        F.col("address_id").alias("default_address_id"),
        F.col("city").alias("default_city"),
        F.col("state").alias("default_state"),
        F.col("country").alias("default_country"),
        F.col("postal_code").alias("default_postal_code"),
    )
    people = customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        F.col("date_joined").alias("join_date"),
        "batch_id",
    )
    return people.join(defaults, ["customer_id", "batch_id"], "left")


_CUSTOMER_PAYLOAD = [
    *CUSTOMER_TIES,
    "default_address_id",
    "default_city",
    "default_state",
    "default_country",
    "default_postal_code",
    "batch_id",
]


def _customer_order() -> list[Column | str]:
    return [nulls_last("default_address_id"), *CUSTOMER_TIES]


def dim_customer_all(raw: dict[str, DataFrame]) -> DataFrame:
    """dim_customer after every delivery.

    Non-null ids enter once, with their first batch; all null ids of a batch
    form one group that enters with that batch.
    """
    cand = customer_candidates(raw["customers"], raw["addresses"]).withColumn(
        "_null_batch", F.when(F.col("customer_id").isNull(), F.col("batch_id"))
    )
    best = first_per_key(
        cand, ["customer_id", "_null_batch"], ["batch_id", *_customer_order()], _CUSTOMER_PAYLOAD
    ).withColumnRenamed("batch_id", "load_batch")
    keyed = number_rows(
        best, [F.col("load_batch"), F.col("customer_id").asc_nulls_last()], "customer_key"
    )
    return _public(keyed, "dim_customer")


def dim_customer_merge(
    tables: dict[str, DataFrame], existing: DataFrame, batch: int, start: int
) -> tuple[DataFrame, int]:
    """New dim_customer rows from one delivery, and how many there are."""
    cand = customer_candidates(tables["customers"], tables["addresses"])
    best = first_per_key(cand, ["customer_id"], _customer_order(), _CUSTOMER_PAYLOAD)
    # A null id never matches, so left_anti keeps it.
    new = best.join(existing.select("customer_id"), "customer_id", "left_anti")
    new = new.withColumn("load_batch", F.lit(batch).cast("long"))
    keyed, count = number_rows_counted(new, [F.col("customer_id").asc_nulls_last()], "customer_key", start=start)
    return _public(keyed, "dim_customer"), count


# --- lookups: shippers and order statuses -----------------------------------


def _lookup_all(lookup: DataFrame, batches: list[int], key: str) -> DataFrame:
    """A lookup carried whole by every batch: all rows enter with the first batch,
    and rows with a null id enter again with each later one."""
    first = batches[0]
    each = lookup.withColumn(
        "load_batch", F.explode(F.array(*[F.lit(int(b)).cast("long") for b in batches]))
    )
    return each.where((F.col("load_batch") == F.lit(first)) | F.col(key).isNull())


def _shipper_order() -> list[Column]:
    return [
        F.col("shipper_id").asc_nulls_last(),
        F.col("name"),
        F.col("phone"),
        F.col("tracking_url_template"),
    ]


def dim_shipper_all(raw: dict[str, DataFrame], batches: list[int]) -> DataFrame:
    rows = _lookup_all(raw["shippers"], batches, "shipper_id")
    keyed = number_rows(rows, [F.col("load_batch"), *_shipper_order()], "shipper_key")
    return _public(keyed, "dim_shipper")


def dim_shipper_merge(
    tables: dict[str, DataFrame], existing: DataFrame, batch: int, start: int
) -> tuple[DataFrame, int]:
    """Shippers whose id is not yet present, duplicates kept; and how many there are."""
    new = tables["shippers"].join(existing.select("shipper_id").distinct(), "shipper_id", "left_anti")
    new = new.withColumn("load_batch", F.lit(batch).cast("long"))
    keyed, count = number_rows_counted(new, _shipper_order(), "shipper_key", start=start)
    return _public(keyed, "dim_shipper"), count


def _status_order() -> list[Column]:
    return [F.col("order_status_id").asc_nulls_last(), F.col("status_name"), F.col("description")]


def dim_order_status_all(raw: dict[str, DataFrame], batches: list[int]) -> DataFrame:
    rows = _lookup_all(raw["order_statuses"], batches, "order_status_id")
    keyed = number_rows(rows, [F.col("load_batch"), *_status_order()], "status_key")
    return _public(keyed, "dim_order_status")


def dim_order_status_merge(
    tables: dict[str, DataFrame], existing: DataFrame, batch: int, start: int
) -> tuple[DataFrame, int]:
    """Statuses whose id is not yet present, and how many there are."""
    new = tables["order_statuses"].join(
        existing.select("order_status_id").distinct(), "order_status_id", "left_anti"
    )
    new = new.withColumn("load_batch", F.lit(batch).cast("long"))
    keyed, count = number_rows_counted(new, _status_order(), "status_key", start=start)
    return _public(keyed, "dim_order_status"), count
