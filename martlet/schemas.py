"""Fixed schemas of the landing and mart tables.

Landing tables hold the rows of one delivered batch exactly as sent; every
column is nullable and nothing is keyed. Mart tables are the star schema; the
first column of each is its surrogate key. Money is ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
SUM_MONEY = T.DecimalType(38, 2)

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Tables delivered once per batch; each row carries the batch that sent it.
BATCH_TABLES = (
    "order_headers",
    "order_items",
    "payments",
    "customers",
    "addresses",
    "products",
    "product_categories",
    "customer_wishlist",
)

# Lookup tables that every batch carries whole.
LOOKUP_TABLES = ("categories", "order_statuses", "shippers")

LANDING = {
    "order_headers": _schema(
        ("order_id", L), ("customer_id", L), ("order_status_id", L), ("ship_address_id", L),
        ("shipper_id", L), ("order_date", D), ("total_amount", MONEY), ("batch_id", L),
    ),
    "order_items": _schema(
        ("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", MONEY), ("batch_id", L),
    ),
    "payments": _schema(
        ("payment_id", L), ("order_id", L), ("payment_method", S), ("payment_date", D),
        ("amount", MONEY), ("status", S), ("batch_id", L),
    ),
    "customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("date_joined", D), ("batch_id", L),
    ),
    "addresses": _schema(
        ("address_id", L), ("customer_id", L), ("line1", S), ("line2", S), ("city", S),
        ("state", S), ("postal_code", S), ("country", S), ("is_default", B), ("batch_id", L),
    ),
    "products": _schema(
        ("product_id", L), ("name", S), ("description", S), ("sku", S), ("base_price", MONEY),
        ("created_at", TS), ("batch_id", L),
    ),
    "product_categories": _schema(("product_id", L), ("category_id", L), ("batch_id", L)),
    "customer_wishlist": _schema(
        ("customer_id", L), ("product_id", L), ("added_at", TS), ("batch_id", L),
    ),
    "categories": _schema(("category_id", L), ("name", S), ("description", S)),
    "order_statuses": _schema(("order_status_id", L), ("status_name", S), ("description", S)),
    "shippers": _schema(
        ("shipper_id", L), ("name", S), ("phone", S), ("tracking_url_template", S),
    ),
    "reviews": _schema(
        ("review_id", L), ("product_id", L), ("customer_id", L), ("rating", L),
        ("review_text", S), ("review_date", D),
    ),
    "inventory": _schema(
        ("inventory_id", L), ("product_id", L), ("quantity_available", L), ("reorder_level", L),
        ("last_updated", TS),
    ),
}

# Star schema. ``load_batch`` records the batch whose merge inserted the row;
# stored tables are partitioned by it.
MART = {
    "dim_product": _schema(
        ("product_key", L), ("product_id", L), ("sku", S), ("name", S), ("description", S),
        ("base_price", MONEY), ("created_at", TS), ("category_id", L), ("category_name", S),
        ("category_description", S),
    ),
    "dim_customer": _schema(
        ("customer_key", L), ("customer_id", L), ("first_name", S), ("last_name", S),
        ("email", S), ("phone", S), ("join_date", D), ("default_address_id", L),
        ("default_city", S), ("default_state", S), ("default_country", S),
        ("default_postal_code", S),
    ),
    "dim_shipper": _schema(
        ("shipper_key", L), ("shipper_id", L), ("name", S), ("phone", S),
        ("tracking_url_template", S),
    ),
    "dim_order_status": _schema(
        ("status_key", L), ("order_status_id", L), ("status_name", S), ("description", S),
    ),
    "dim_date": _schema(
        ("date_key", L), ("actual_date", D), ("day_name", S), ("day_of_month", L), ("week", L),
        ("month", L), ("quarter", L), ("year", L), ("is_weekend", B),
    ),
    "fact_order_item": _schema(
        ("order_item_key", L), ("order_id", L), ("product_key", L), ("customer_key", L),
        ("shipper_key", L), ("status_key", L), ("order_date_key", L), ("quantity", L),
        ("unit_price", MONEY), ("extended_price", MONEY),
    ),
}

MERGED_TABLES = ("dim_product", "dim_customer", "dim_shipper", "dim_order_status", "fact_order_item")


def columns(table: str) -> list[str]:
    """Column names of a landing or mart table, in schema order."""
    schema = LANDING.get(table) or MART[table]
    return [f.name for f in schema.fields]
