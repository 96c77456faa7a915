"""Seeded sampling and derived rows for growing or exercising the shop's tables.

Each random draw is a hash of the seed, a tag and the row's key (see
``functions.draws``), so results do not depend on partitioning or row order,
and different seeds give different draws. Picking a parent row uniformly
numbers the distinct parent keys 0..n-1 (distributed numbering) and joins on
the drawn index; the drawn indices are uniform, so that join has no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.draws import choice, index_below, uniform, uniform_int
from martlet.functions.money import line_amount
from martlet.operators.faults import numbered_keys
from martlet.operators.numbering import next_key, number_rows
from martlet.schemas import MONEY

# The payment methods new payments use.
CARD_METHODS = ["Visa", "Mastercard", "Stripe", "PayPal"]
# Star ratings 1..5 and their weights.
RATING_WEIGHTS = [0.1, 0.1, 0.2, 0.3, 0.3]


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, population) distinct keys, each equally likely, without replacement.

    Keys are ordered by a seeded hash; the first n form the sample. The top-n
    runs per partition before one small merge.
    """
    ids = distinct_keys(df, key)
    return ids.orderBy(F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key)), F.col(key)).limit(n)


def sample_foreign_keys(
    children: DataFrame, child_key: str, parent: DataFrame, parent_key: str, seed: int,
    out: str | None = None,
) -> DataFrame:
    """Give each distinct child key a parent key drawn uniformly with replacement."""
    out = out or parent_key
    numbered, n = numbered_keys(parent, parent_key)
    kids = distinct_keys(children, child_key)
    drawn = kids.withColumn("_idx", index_below(uniform(seed, f"parent:{parent_key}", F.col(child_key)), n))
    return drawn.join(numbered, "_idx").select(child_key, F.col("_parent").alias(out))


def permute_ids(df: DataFrame, key: str, seed: int, out: str = "new_id") -> DataFrame:
    """A seeded random permutation of 1..n over the distinct keys."""
    ids = distinct_keys(df, key)
    order = [F.xxhash64(F.lit(seed), F.lit("permute"), F.col(key)), F.col(key)]
    return number_rows(ids, order, out).select(key, out)


def continue_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Number new rows M+1, M+2, ... in ``order``, M the largest existing id (0 if none)."""
    return number_rows(new, [F.col(c) for c in order], id_col, start=next_key(existing, id_col))


def floyd_subset(k: Column, n: int, seed: int, key: Column) -> Column:
    """A uniform random k-subset of 0..n-1 (k <= n) by Floyd's algorithm, as an array."""
    empty = F.array().cast("array<long>")

    def step(acc: Column, j: Column) -> Column:
        t = index_below(uniform(seed, "floyd", key, j), j + 1)
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(
            F.concat(acc, F.array(t))
        )

    start = F.lit(n) - k
    picks = F.aggregate(F.sequence(start.cast("long"), F.lit(n - 1).cast("long")), empty, step)
    return F.when(k > 0, picks).otherwise(empty)


def product_prices(products: DataFrame) -> DataFrame:
    """One list price per product: its row from the highest batch, then the lowest price."""
    p = products.where(F.col("product_id").isNotNull() & F.col("base_price").isNotNull())
    best = p.groupBy("product_id").agg(
        F.max(F.struct(F.col("batch_id").alias("batch"), (-F.col("base_price")).alias("neg_price"))).alias("_m")
    )
    return best.select("product_id", (-F.col("_m.neg_price")).cast(MONEY).alias("unit_price"))


def expand_children(
    parents: DataFrame, parent_key: str, products: DataFrame, lo: int, hi: int, replace: bool, seed: int,
) -> DataFrame:
    """Expand each parent key into k lines, k uniform in lo..hi, of uniformly drawn products
    (distinct within a parent unless ``replace``), quantity uniform 1..10 at the product's price."""
    prices = product_prices(products)
    numbered, n = numbered_keys(prices, "product_id")
    numbered = numbered.join(prices, F.col("_parent") == F.col("product_id")).drop("_parent")
    keys = distinct_keys(parents, parent_key)
    pk = F.col(parent_key)
    k = uniform_int(seed, "lines", lo, hi, pk)
    if replace:
        slots = keys.select(parent_key, F.explode(F.sequence(F.lit(0).cast("long"), k - 1)).alias("_slot"))
        slots = slots.withColumn("_idx", index_below(uniform(seed, "pick", pk, F.col("_slot")), n))
    else:
        chosen = keys.select(parent_key, F.posexplode(floyd_subset(F.least(k, F.lit(n)), n, seed, pk)))
        slots = chosen.select(parent_key, F.col("pos").cast("long").alias("_slot"), F.col("col").alias("_idx"))
    lines = slots.join(numbered, "_idx")
    return lines.select(
        pk.alias("order_id"),
        "product_id",
        uniform_int(seed, "quantity", 1, 10, pk, F.col("_slot")).alias("quantity"),
        "unit_price",
    )


def sample_bridge(left: DataFrame, left_key: str, right: DataFrame, right_key: str, k: int, seed: int) -> DataFrame:
    """Link each left key to k right keys drawn uniformly with replacement; duplicate pairs dropped."""
    numbered, n = numbered_keys(right, right_key)
    keys = distinct_keys(left, left_key)
    slots = keys.select(left_key, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_slot"))
    slots = slots.withColumn("_idx", index_below(uniform(seed, "bridge", F.col(left_key), F.col("_slot")), n))
    return slots.join(numbered, "_idx").select(left_key, F.col("_parent").alias(right_key)).distinct()


def sample_columns(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Stock, reorder level, price and rating per distinct key, each drawn independently."""
    ids = distinct_keys(df, key)
    k = F.col(key)
    return ids.select(
        key,
        uniform_int(seed, "quantity_available", 0, 299, k).alias("quantity_available"),
        uniform_int(seed, "reorder_level", 20, 49, k).alias("reorder_level"),
        (uniform_int(seed, "price", 500, 50000, k).cast("decimal(12,0)") / 100).cast(MONEY).alias("price"),
        choice(uniform(seed, "rating", k), [1, 2, 3, 4, 5], RATING_WEIGHTS).cast("long").alias("rating"),
    )


def derive_payments(
    orders: DataFrame, items: DataFrame, existing_payments: DataFrame, max_lag: int, seed: int
) -> DataFrame:
    """One captured payment per distinct order, for the sum of its lines.

    ``orders`` has order_id and order_date (the earliest date is used);
    payment ids continue from the largest existing one in order_id order; the
    method is uniform over the card methods and the date lags the order by a
    uniform 0..max_lag days.
    """
    o = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_date").alias("order_date")
    )
    amounts = items.groupBy("order_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast(MONEY).alias("amount")
    )
    o = o.join(amounts, "order_id", "left")
    numbered = continue_ids(o, existing_payments, "payment_id", ["order_id"])
    key = F.col("order_id")
    lag = uniform_int(seed, "lag", 0, max_lag, key)
    return numbered.select(
        "payment_id",
        "order_id",
        choice(uniform(seed, "method", key), CARD_METHODS).alias("payment_method"),
        F.date_add(F.col("order_date"), lag.cast("int")).alias("payment_date"),
        "amount",
        F.lit("Captured").alias("status"),
    )


def extend_orders(
    raw: dict[str, DataFrame], n: int, as_of: dt.date, seed: int, batch: int | None = None
) -> dict[str, DataFrame]:
    """Derive ``n`` new orders dated 0..365 days before ``as_of``, with lines and payments.

    Order ids continue from the largest existing id; customer, shipper,
    status and shipping address are drawn from the existing tables; each order
    gets 1..5 lines (repeats allowed) at list prices; the stated total is the
    sum of the lines and each order gets one captured payment. The rows carry
    the next batch id, ready for the next load.
    """
    h = raw["order_headers"]
    spark = h.sparkSession
    start = next_key(h, "order_id")
    batch = batch if batch is not None else next_key(h, "batch_id")
    new = spark.range(n).select((F.col("id") + F.lit(start)).alias("order_id"))

    def draw(parent: DataFrame, key: str, out: str) -> DataFrame:
        return sample_foreign_keys(new, "order_id", parent, key, seed, out)

    key = F.col("order_id")
    headers = (
        new.join(draw(raw["customers"], "customer_id", "customer_id"), "order_id")
        .join(draw(raw["order_statuses"], "order_status_id", "order_status_id"), "order_id")
        .join(draw(raw["addresses"], "address_id", "ship_address_id"), "order_id")
        .join(draw(raw["shippers"], "shipper_id", "shipper_id"), "order_id")
        .withColumn("order_date", F.date_sub(F.lit(as_of), uniform_int(seed, "age", 0, 365, key).cast("int")))
    )
    lines = expand_children(new, "order_id", raw["products"], 1, 5, True, seed)
    totals = lines.groupBy("order_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast(MONEY).alias("total_amount")
    )
    headers = headers.join(totals, "order_id", "left").withColumn("batch_id", F.lit(batch).cast("long"))
    payments = derive_payments(headers, lines, raw["payments"], 1, seed).withColumn(
        "batch_id", F.lit(batch).cast("long")
    )
    return {
        "order_headers": headers.select(
            "order_id", "customer_id", "order_status_id", "ship_address_id", "shipper_id",
            "order_date", "total_amount", "batch_id",
        ),
        "order_items": lines.withColumn("batch_id", F.lit(batch).cast("long")),
        "payments": payments,
    }
