"""Checks and summaries over the delivered tables, before or beside the mart.

All jobs read the delivered tables (every batch) as a dict of DataFrames.
They are grouped aggregations and equality joins on ids; none collects a
group into one row except where the output itself is that list.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import line_amount, mean_half_even
from martlet.functions.text import clean_payment_method, email_key, status_key
from martlet.operators.first_per_key import first_per_key, nulls_last
from martlet.plans.mart import MART_SQL
from martlet.schemas import BATCH_TABLES, LOOKUP_TABLES, MONEY, SUM_MONEY, columns
from martlet.sources.tables import batch_ids


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def line_totals(items: DataFrame) -> DataFrame:
    """Sum of quantity x unit price per (order_id, batch_id); rows with a null factor are skipped,
    and the total is null when no row counts."""
    return items.groupBy("order_id", "batch_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast(SUM_MONEY).alias("line_total")
    )


# --- order totals and payments ------------------------------------------------


def backfill_totals(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Orders and payments with totals recomputed from the lines of the same order and batch."""
    totals = line_totals(items)
    new_orders = (
        orders.join(totals, ["order_id", "batch_id"], "left")
        .withColumn("total_amount", F.col("line_total").cast(MONEY))
        .select(*orders.columns)
    )
    new_payments = (
        payments.join(totals, ["order_id", "batch_id"], "left")
        .withColumn("amount", F.col("line_total").cast(MONEY))
        .select(*payments.columns)
    )
    return new_orders, new_payments


def order_total_mismatch(raw: dict[str, DataFrame]) -> DataFrame:
    """Orders whose stated total is missing, a 0.00 placeholder, or not the sum of their lines."""
    h = (
        raw["order_headers"]
        .where(F.col("order_id").isNotNull())
        .select("order_id", "batch_id", F.col("total_amount").alias("stated_total"))
        .distinct()
    )
    j = h.join(line_totals(raw["order_items"]), ["order_id", "batch_id"], "left")
    stated, lines = F.col("stated_total"), F.col("line_total")
    kind = (
        F.when(stated.isNull(), F.lit("missing"))
        .when((stated == 0) & (lines > 0), F.lit("placeholder"))
        .when(lines.isNull() | (stated != lines), F.lit("mismatch"))
    )
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "order_id", "batch_id", "stated_total", "line_total", "kind"
    )


def _payments_once(payments: DataFrame) -> DataFrame:
    """One row per non-null payment_id: from its lowest batch, then the smallest amount."""
    p = payments.where(F.col("payment_id").isNotNull())
    return first_per_key(
        p,
        ["payment_id"],
        ["batch_id", nulls_last("amount"), "order_id", "payment_date", "payment_method", "status"],
    )


def payment_method_mix(raw: dict[str, DataFrame]) -> DataFrame:
    """Payments and amounts per month and cleaned payment method."""
    p = _payments_once(raw["payments"])
    return (
        p.select(
            F.date_format("payment_date", "yyyy-MM").alias("month"),
            clean_payment_method(F.col("payment_method")).alias("method"),
            "amount",
        )
        .groupBy("month", "method")
        .agg(
            F.count(F.lit(1)).cast("long").alias("payments"),
            F.sum("amount").cast(SUM_MONEY).alias("amount"),
        )
    )


def payment_reconciliation(raw: dict[str, DataFrame]) -> DataFrame:
    """What each order's lines say is owed against what was captured and refunded."""
    first = (
        raw["order_headers"]
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    owed = first.join(line_totals(raw["order_items"]), ["order_id", "batch_id"], "left").select(
        "order_id", F.coalesce(F.col("line_total"), F.lit(0)).cast(SUM_MONEY).alias("expected")
    )
    pay = _payments_once(raw["payments"]).where(F.col("order_id").isNotNull())
    st = status_key(F.col("status"))
    paid = pay.groupBy("order_id").agg(
        F.sum(F.when(st == "captured", F.col("amount"))).alias("captured"),
        F.sum(F.when(st == "refunded", F.col("amount"))).alias("refunded"),
    )
    j = owed.join(paid, "order_id", "left")
    captured = F.coalesce(F.col("captured"), F.lit(0)).cast(SUM_MONEY)
    refunded = F.coalesce(F.col("refunded"), F.lit(0)).cast(SUM_MONEY)
    return j.select(
        "order_id",
        "expected",
        captured.alias("captured"),
        refunded.alias("refunded"),
        (captured - refunded - F.col("expected")).cast(SUM_MONEY).alias("balance"),
    )


def unpaid_orders(raw: dict[str, DataFrame]) -> DataFrame:
    """Orders with no captured payment in any batch."""
    paid = (
        raw["payments"]
        .where(F.col("order_id").isNotNull() & (status_key(F.col("status")) == "captured"))
        .select("order_id")
        .distinct()
    )
    orders = (
        raw["order_headers"]
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("first_batch_id"), F.min("order_date").alias("order_date"))
    )
    return orders.join(paid, "order_id", "left_anti")


def recent_orders_as_of(raw: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Distinct orders dated in the 30 days up to ``as_of`` (today when not given)."""
    end = F.lit(as_of) if as_of is not None else F.current_date()
    h = raw["order_headers"]
    return (
        h.where(
            F.col("order_id").isNotNull()
            & (F.col("order_date") >= F.date_sub(end, 29))
            & (F.col("order_date") <= end)
        )
        .select("order_id", "customer_id", "order_date")
        .distinct()
    )


def order_tracking_links(raw: dict[str, DataFrame]) -> DataFrame:
    """Each order's tracking link: its shipper's template with the first ``{}`` replaced by the order id."""
    pairs = (
        raw["order_headers"]
        .where(F.col("order_id").isNotNull() & F.col("shipper_id").isNotNull())
        .select("order_id", "shipper_id")
        .distinct()
    )
    j = pairs.join(raw["shippers"].select("shipper_id", "tracking_url_template"), "shipper_id")
    t = F.col("tracking_url_template")
    pos = F.instr(t, "{}")
    url = F.when(pos == 0, t).otherwise(
        F.concat(t.substr(F.lit(1), pos - 1), F.col("order_id").cast("string"), t.substr(pos + 2, F.length(t)))
    )
    return j.select("order_id", "shipper_id", url.alias("tracking_url"))


def first_present(df: DataFrame, names: list[str], default: str = "0.00") -> Column:
    """The first of ``names`` that is a column of ``df`` (by presence, not by null), else ``default``."""
    for n in names:
        if n in df.columns:
            return F.col(n).cast(MONEY)
    return F.lit(default).cast(MONEY)


def column_fallback_price(inputs: dict[str, DataFrame]) -> DataFrame:
    """Price per row from base_price, else unit_price, else 0.00, for each named input."""
    frames = [
        df.select(
            F.lit(name).alias("source"),
            F.col("product_id").cast("long").alias("product_id"),
            first_present(df, ["base_price", "unit_price"]).alias("price"),
        )
        for name, df in inputs.items()
    ]
    return _union(frames)


def price_lookup(raw: dict[str, DataFrame]) -> DataFrame:
    """Each order line with its product's list price as known at the line's batch.

    The list price is the smallest non-null base_price of the product's rows in
    the latest batch not after the line's. The as-of match runs on distinct
    (product, batch) pairs, at most (batches x batches) candidates per product,
    and is then joined back to the lines.
    """
    items = raw["order_items"]
    listed = raw["products"].where(F.col("product_id").isNotNull()).groupBy(
        "product_id", F.col("batch_id").alias("price_batch")
    ).agg(F.min("base_price").alias("list_price"))
    wanted = items.where(F.col("product_id").isNotNull()).select("product_id", "batch_id").distinct()
    cand = wanted.join(listed, "product_id").where(F.col("price_batch") <= F.col("batch_id"))
    asof = cand.groupBy("product_id", "batch_id").agg(
        F.max(F.struct("price_batch", "list_price")).alias("_m")
    ).select("product_id", "batch_id", F.col("_m.list_price").alias("list_price"))
    j = items.join(asof, ["product_id", "batch_id"], "left")
    return j.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "batch_id",
        "list_price",
        (F.col("unit_price") == F.col("list_price")).alias("price_matches"),
    )


def avg_unit_price_rounded(raw: dict[str, DataFrame]) -> DataFrame:
    """Average selling price per product, exact and rounded to cents half to even."""
    i = raw["order_items"].where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    per = i.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum("unit_price").alias("_total")
    )
    return per.select(
        "product_id", "lines", mean_half_even(F.col("_total"), F.col("lines")).alias("avg_unit_price")
    )


# --- approximate dashboard tiles --------------------------------------------------


def approx_daily_distinct_customers(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per order date (HyperLogLog++)."""
    return (
        raw["order_headers"]
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))
    )


def approx_distinct_products_per_month(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products sold per yyyyMM of order date."""
    h = (
        raw["order_headers"]
        .where(F.col("order_date").isNotNull())
        .select(
            "order_id",
            "batch_id",
            (F.year("order_date") * 100 + F.month("order_date")).cast("long").alias("month"),
        )
        .distinct()
    )
    j = h.join(raw["order_items"].select("order_id", "batch_id", "product_id"), ["order_id", "batch_id"])
    return j.groupBy("month").agg(
        F.approx_count_distinct("product_id", rsd).cast("long").alias("approx_products")
    )


def order_value_quantiles(raw: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per batch."""
    orders = (
        raw["order_headers"].where(F.col("order_id").isNotNull()).select("order_id", "batch_id").distinct()
    )
    values = (
        raw["order_items"]
        .join(orders, ["order_id", "batch_id"], "left_semi")
        .groupBy("batch_id", "order_id")
        .agg(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast("double").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = values.groupBy("batch_id").agg(
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "batch_id",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_products(raw: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are exact: a grouped count aggregates map-side, so even the top
    product adds one partial row per task.
    """
    i = raw["order_items"].where(F.col("product_id").isNotNull())
    counts = i.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines").alias("n")).first()["n"] or 0
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


# --- data quality ------------------------------------------------------------------


def duplicate_customer_emails(raw: dict[str, DataFrame]) -> DataFrame:
    """Emails (trimmed, lower case) used by more than one customer id, with those ids."""
    c = (
        raw["customers"]
        .where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
        .select(email_key(F.col("email")).alias("email_key"), "customer_id")
        .distinct()
    )
    g = c.groupBy("email_key").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
    )
    return g.where(F.col("customer_count") >= 2)


def duplicate_order_lines(raw: dict[str, DataFrame]) -> DataFrame:
    """Order lines naming one product twice in one order and batch; exact repeats flagged."""
    keys = ["order_id", "product_id", "batch_id"]
    i = raw["order_items"].where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("batch_id").isNotNull()
    )
    rows = i.groupBy(*i.columns).agg(F.count(F.lit(1)).alias("n"))
    g = rows.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("line_rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return g.where(F.col("line_rows") >= 2).withColumn("exact_repeat", F.col("distinct_rows") == 1)


def distinct_wishlist_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """The wish list without whole-row duplicates (nulls equal to nulls)."""
    return raw["customer_wishlist"].distinct()


def late_arriving_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per batch: re-sent orders, lines after their header, payments after their order."""
    h = raw["order_headers"].where(F.col("order_id").isNotNull())
    seen = h.select("order_id", "batch_id").distinct()
    first = seen.groupBy("order_id").agg(F.min("batch_id").alias("first_batch"))

    def late(child: DataFrame) -> DataFrame:
        c = child.where(F.col("order_id").isNotNull()).select("order_id", "batch_id")
        return (
            c.join(seen, ["order_id", "batch_id"], "left_anti")
            .join(first, "order_id")
            .where(F.col("first_batch") < F.col("batch_id"))
        )

    resent = h.select("order_id", "batch_id").join(first, "order_id").where(
        F.col("batch_id") > F.col("first_batch")
    )
    counts = _union(
        [
            resent.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("resent_orders")),
            late(raw["order_items"]).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("late_lines")),
            late(raw["payments"]).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("late_payments")),
        ]
    )
    spark = h.sparkSession
    kinds = ["resent_orders", "late_lines", "late_payments"]
    grid = spark.createDataFrame(
        [(b, k) for b in batch_ids(raw, ("order_headers", "order_items", "payments")) for k in kinds],
        "batch_id long, kind string",
    )
    return grid.join(counts, ["batch_id", "kind"], "left").select(
        "batch_id", "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


# (child table, column, parent table, column)
REFERENCES = [
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "shipper_id", "shippers", "shipper_id"),
    ("order_headers", "order_status_id", "order_statuses", "order_status_id"),
    ("order_headers", "ship_address_id", "addresses", "address_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("product_categories", "product_id", "products", "product_id"),
    ("product_categories", "category_id", "categories", "category_id"),
    ("addresses", "customer_id", "customers", "customer_id"),
    ("customer_wishlist", "customer_id", "customers", "customer_id"),
    ("customer_wishlist", "product_id", "products", "product_id"),
]


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows, null references and references to no parent row (any batch)."""

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    frames = []
    for ct, cc, pt, pc in REFERENCES:
        child = raw[ct].groupBy(F.col(cc).alias("v")).agg(F.count(F.lit(1)).alias("n"))  # a hot key joins as one row
        parent = (
            raw[pt].where(F.col(pc).isNotNull()).select(F.col(pc).alias("v")).distinct()
            .withColumn("_hit", F.lit(True))
        )
        j = child.join(parent, "v", "left")
        frames.append(
            j.agg(
                rows(F.lit(True)).alias("child_rows"),
                rows(F.col("v").isNull()).alias("null_rows"),
                rows(F.col("v").isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(f"{ct}.{cc}").alias("child"),
                F.lit(f"{pt}.{pc}").alias("parent"),
                "child_rows",
                "null_rows",
                "orphan_rows",
            )
        )
    return _union(frames)


PROFILED_TABLES = (*BATCH_TABLES, *LOOKUP_TABLES)


def column_null_profile(raw: dict[str, DataFrame], names=PROFILED_TABLES) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column of the typed tables.

    Each table is unpivoted to (column, value as text) and counted in two
    grouped aggregations, so no per-column distinct pass is needed. Long texts
    are counted by their SHA-256 digest, which keeps the shuffle small.
    """

    def value(column: str) -> Column:
        text = F.col(column).cast("string")
        return F.when(F.length(text) > 64, F.sha2(text.cast("binary"), 256)).otherwise(text)

    cells = []
    for name in names:
        df = raw[name]
        cells.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), value(c).alias("v"))
                            for c in df.columns
                        ]
                    )
                ).alias("cell"),
            ).select("table_name", "cell.column_name", "cell.v")
        )
    values = _union(cells).groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("v").cast("long").alias("distinct_count"),
    )


def batch_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per delivered table and batch; CSV records per table, header lines excluded."""
    frames = [
        raw[n].groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "batch_id", "row_count")
        for n in BATCH_TABLES
    ]
    files = raw["landing_files"].where(F.col("line_no") != 1)
    frames.append(
        files.groupBy("table_name", "batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )
    return _union(frames)


def wishlist_conversion(raw: dict[str, DataFrame]) -> DataFrame:
    """Per product: wishes, wishes followed by an order of it by the same customer, and the rate."""
    wishes = (
        raw["customer_wishlist"]
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("added_at").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.to_date(F.min("added_at")).alias("wish_date"))
    )
    orders = (
        raw["order_headers"]
        .where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .distinct()
    )
    lines = (
        raw["order_items"]
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    bought = orders.join(lines, "order_id").groupBy("customer_id", "product_id").agg(
        F.max("order_date").alias("last_bought")
    )
    j = wishes.join(bought, ["customer_id", "product_id"], "left")
    per = j.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("wishes"),
        F.count(F.when(F.col("last_bought") >= F.col("wish_date"), 1)).cast("long").alias("converted"),
    )
    return per.withColumn("conversion_rate", (F.col("converted") / F.col("wishes")).cast("double"))


# --- audits that need the mart ------------------------------------------------------------


def ignored_source_changes(raw: dict[str, DataFrame], mart: dict[str, DataFrame]) -> DataFrame:
    """Re-sent customer and product rows whose attributes differ from the row the merge kept."""

    def audit(table: str, dim: str, natural: str, pairs: list[tuple[str, str]]) -> DataFrame:
        kept = mart[dim].where(F.col(natural).isNotNull()).select(
            natural, "load_batch", *[F.col(d).alias(f"_kept_{s}") for s, d in pairs]
        )
        later = raw[table].where(F.col(natural).isNotNull()).join(kept, natural).where(
            F.col("batch_id") > F.col("load_batch")
        )
        changed = F.array_compact(
            F.array(
                *[F.when(~F.col(s).eqNullSafe(F.col(f"_kept_{s}")), F.lit(s)) for s, _ in pairs]
            )
        )
        per = later.select(natural, "batch_id", changed.alias("c")).groupBy(natural, "batch_id").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("c")))).alias("changed_columns")
        )
        return per.where(F.size("changed_columns") > 0).select(
            F.lit(table).alias("table_name"),
            F.col(natural).alias("natural_id"),
            "batch_id",
            "changed_columns",
        )

    customers = audit(
        "customers",
        "dim_customer",
        "customer_id",
        [("first_name", "first_name"), ("last_name", "last_name"), ("email", "email"),
         ("phone", "phone"), ("date_joined", "join_date")],
    )
    products = audit(
        "products",
        "dim_product",
        "product_id",
        [(c, c) for c in ("sku", "name", "description", "base_price", "created_at")],
    )
    return customers.unionByName(products)


def dropped_lines(raw: dict[str, DataFrame], mart: dict[str, DataFrame]) -> DataFrame:
    """Every delivered order line that added no fact row, with the first reason that holds.

    Reasons, in order: no_header, unknown_product, unknown_customer,
    unknown_shipper, unknown_status, already_loaded. The reason depends only
    on (order_id, product_id, batch_id), so it is decided once per such group
    and joined back to the lines.
    """
    items = raw["order_items"]
    groups = items.select("order_id", "product_id", "batch_id").distinct()

    def known(dim: str, natural: str) -> DataFrame:
        return (
            mart[dim].where(F.col(natural).isNotNull())
            .groupBy(natural).agg(F.min("load_batch").alias(f"_{natural}_from"))
        )

    h = raw["order_headers"].where(F.col("order_id").isNotNull())
    for dim, natural in (
        ("dim_customer", "customer_id"),
        ("dim_shipper", "shipper_id"),
        ("dim_order_status", "order_status_id"),
    ):
        h = h.join(known(dim, natural), natural, "left")
    ok = {
        n: F.coalesce(F.col(f"_{n}_from") <= F.col("batch_id"), F.lit(False))
        for n in ("customer_id", "shipper_id", "order_status_id")
    }
    flags = h.groupBy("order_id", "batch_id").agg(
        F.max(ok["customer_id"]).alias("any_customer"),
        F.max(ok["shipper_id"]).alias("any_shipper"),
        F.max(ok["order_status_id"]).alias("any_status"),
        F.max(ok["customer_id"] & ok["shipper_id"] & ok["order_status_id"]).alias("any_all"),
        F.lit(True).alias("has_header"),
    )
    prod = mart["dim_product"].select("product_id", "product_key", F.col("load_batch").alias("_pfrom"))
    first_fact = mart["fact_order_item"].groupBy("order_id", "product_key").agg(
        F.min("load_batch").alias("_loaded_in")
    )
    g = (
        groups.join(flags, ["order_id", "batch_id"], "left")
        .join(prod, "product_id", "left")
        .withColumn("product_key", F.when(F.col("_pfrom") <= F.col("batch_id"), F.col("product_key")))
        .join(first_fact, ["order_id", "product_key"], "left")
    )
    reason = (
        F.when(F.col("has_header").isNull(), F.lit("no_header"))
        .when(F.col("product_key").isNull(), F.lit("unknown_product"))
        .when(~F.col("any_customer"), F.lit("unknown_customer"))
        .when(~F.col("any_shipper"), F.lit("unknown_shipper"))
        .when(~F.col("any_status"), F.lit("unknown_status"))
        .when(F.col("_loaded_in") < F.col("batch_id"), F.lit("already_loaded"))
        .when(~F.col("any_all"), F.lit("unknown_status"))
    )
    reasons = g.select("order_id", "product_id", "batch_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    keys = ["order_id", "product_id", "batch_id"]
    return items.alias("items").join(
        reasons.alias("r"),
        [F.col(f"items.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys],
    ).select("items.*", "r.reason")


def dropped_fact_lines(dropped: DataFrame) -> DataFrame:
    """Dropped lines counted per batch and reason."""
    return dropped.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).cast("long").alias("lines"))


# Reference SQL (DuckDB dialect) over the delivered tables registered as views by name.

LINE_TOTALS_SQL = """
select order_id, batch_id, cast(sum(quantity * unit_price) as decimal(38,2)) as line_total
from order_items group by 1, 2
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
with h as (select distinct order_id, batch_id, total_amount as stated_total
           from order_headers where order_id is not null),
lt as ({LINE_TOTALS_SQL})
select * from (
  select h.order_id, h.batch_id, h.stated_total, lt.line_total,
         case when h.stated_total is null then 'missing'
              when h.stated_total = 0 and lt.line_total > 0 then 'placeholder'
              when lt.line_total is null or h.stated_total <> lt.line_total then 'mismatch' end as kind
  from h left join lt on h.order_id = lt.order_id and h.batch_id = lt.batch_id
) where kind is not null
"""

BACKFILL_TOTALS_SQL = f"""
with lt as ({LINE_TOTALS_SQL})
select h.order_id, h.customer_id, h.order_status_id, h.ship_address_id, h.shipper_id, h.order_date,
       cast(lt.line_total as decimal(12,2)) as total_amount, h.batch_id
from order_headers h left join lt on h.order_id = lt.order_id and h.batch_id = lt.batch_id
"""

UNPAID_ORDERS_SQL = """
select order_id, min(batch_id) as first_batch_id, min(order_date) as order_date
from order_headers h
where order_id is not null and not exists (
  select 1 from payments p where p.order_id = h.order_id and lower(trim(p.status)) = 'captured')
group by 1
"""

RECENT_ORDERS_AS_OF_SQL = """
select distinct order_id, customer_id, order_date from order_headers
where order_id is not null and order_date between date '2026-06-30' - interval 29 day and date '2026-06-30'
"""

LATE_ARRIVING_ROWS_SQL = """
with seen as (select distinct order_id, batch_id from order_headers where order_id is not null),
firsts as (select order_id, min(batch_id) as fb from seen group by 1),
batches as (select distinct batch_id from (
  select batch_id from order_headers union all select batch_id from order_items
  union all select batch_id from payments) where batch_id is not null),
kinds as (select * from (values ('resent_orders'), ('late_lines'), ('late_payments')) k(kind)),
counts as (
  select h.batch_id, 'resent_orders' as kind, count(*) as n
  from order_headers h join firsts f on h.order_id = f.order_id where h.batch_id > f.fb group by 1
  union all
  select i.batch_id, 'late_lines', count(*) from order_items i join firsts f on i.order_id = f.order_id
  where f.fb < i.batch_id
    and not exists (select 1 from seen s where s.order_id = i.order_id and s.batch_id = i.batch_id)
  group by 1
  union all
  select p.batch_id, 'late_payments', count(*) from payments p join firsts f on p.order_id = f.order_id
  where f.fb < p.batch_id
    and not exists (select 1 from seen s where s.order_id = p.order_id and s.batch_id = p.batch_id)
  group by 1
)
select b.batch_id, k.kind, cast(coalesce(c.n, 0) as bigint) as rows
from batches b cross join kinds k left join counts c on c.batch_id = b.batch_id and c.kind = k.kind
"""

PAYMENTS_ONCE_SQL = """
select * from (
  select *, row_number() over (partition by payment_id order by batch_id, amount nulls last,
    order_id nulls first, payment_date nulls first, payment_method nulls first, status nulls first) as rn
  from payments where payment_id is not null) where rn = 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
with p as ({PAYMENTS_ONCE_SQL}),
m as (select *, lower(regexp_replace(payment_method, '\\s', '', 'g')) as k from p)
select strftime(payment_date, '%Y-%m') as month,
       case when payment_method is null then 'Unknown' when k = 'visa' then 'Visa'
            when k = 'mastercard' then 'Mastercard' when k = 'stripe' then 'Stripe'
            when k = 'paypal' then 'PayPal' else 'Other' end as method,
       cast(count(*) as bigint) as payments, cast(sum(amount) as decimal(38,2)) as amount
from m group by 1, 2
"""

PAYMENT_RECONCILIATION_SQL = f"""
with firsts as (select order_id, min(batch_id) as batch_id from order_headers
                where order_id is not null group by 1),
lt as ({LINE_TOTALS_SQL}),
owed as (select f.order_id, cast(coalesce(lt.line_total, 0) as decimal(38,2)) as expected
         from firsts f left join lt on f.order_id = lt.order_id and f.batch_id = lt.batch_id),
p as ({PAYMENTS_ONCE_SQL}),
paid as (select order_id,
           cast(coalesce(sum(case when lower(trim(status)) = 'captured' then amount end), 0) as decimal(38,2)) as captured,
           cast(coalesce(sum(case when lower(trim(status)) = 'refunded' then amount end), 0) as decimal(38,2)) as refunded
         from p where order_id is not null group by 1)
select o.order_id, o.expected, coalesce(paid.captured, 0) as captured, coalesce(paid.refunded, 0) as refunded,
       cast(coalesce(paid.captured, 0) - coalesce(paid.refunded, 0) - o.expected as decimal(38,2)) as balance
from owed o left join paid on o.order_id = paid.order_id
"""

PRICE_LOOKUP_SQL = """
with listed as (select product_id, batch_id as pb, min(base_price) as lp from products
                where product_id is not null group by 1, 2),
wanted as (select distinct product_id, batch_id from order_items where product_id is not null),
as_known as (select product_id, batch_id, lp from (
  select w.product_id, w.batch_id, l.lp,
         row_number() over (partition by w.product_id, w.batch_id order by l.pb desc) as rn
  from wanted w join listed l on l.product_id = w.product_id and l.pb <= w.batch_id) where rn = 1)
select i.order_id, i.product_id, i.quantity, i.unit_price, i.batch_id, a.lp as list_price,
       i.unit_price = a.lp as price_matches
from order_items i left join as_known a on a.product_id = i.product_id and a.batch_id = i.batch_id
"""

AVG_UNIT_PRICE_ROUNDED_SQL = """
with s as (select product_id, count(*) as n, cast(sum(unit_price) * 100 as hugeint) as cents
           from order_items where product_id is not null and unit_price is not null group by 1),
q as (select product_id, n, cents, floor(cents / n) as q, cents - floor(cents / n) * n as r from s)
select product_id, cast(n as bigint) as lines,
       cast(cast(case when 2 * r > n or (2 * r = n and q % 2 = 1) then q + 1 else q end as decimal(18,0)) * 0.01
            as decimal(12,2)) as avg_unit_price
from q
"""

DUPLICATE_ORDER_LINES_SQL = """
with g as (select order_id, product_id, batch_id, quantity, unit_price, count(*) as n from order_items
           where order_id is not null and product_id is not null and batch_id is not null
           group by all)
select order_id, product_id, batch_id, cast(sum(n) as bigint) as line_rows,
       cast(count(*) as bigint) as distinct_rows, count(*) = 1 as exact_repeat
from g group by 1, 2, 3 having sum(n) >= 2
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = """
with c as (select distinct lower(trim(email)) as email_key, customer_id from customers
           where email is not null and customer_id is not null)
select email_key, cast(count(*) as bigint) as customer_count, list_sort(list(customer_id)) as customer_ids
from c group by 1 having count(*) >= 2
"""

DISTINCT_WISHLIST_ROWS_SQL = "select distinct * from customer_wishlist"

WISHLIST_CONVERSION_SQL = """
with wishes as (select customer_id, product_id, cast(min(added_at) as date) as wish_date
                from customer_wishlist
                where customer_id is not null and product_id is not null and added_at is not null
                group by 1, 2),
bought as (select h.customer_id, i.product_id, max(h.order_date) as last_bought
           from (select distinct order_id, customer_id, order_date from order_headers
                 where order_id is not null and customer_id is not null and order_date is not null) h
           join (select distinct order_id, product_id from order_items
                 where order_id is not null and product_id is not null) i on h.order_id = i.order_id
           group by 1, 2)
select w.product_id, cast(count(*) as bigint) as wishes,
       cast(count(*) filter (where b.last_bought >= w.wish_date) as bigint) as converted,
       cast(count(*) filter (where b.last_bought >= w.wish_date) as double) / count(*) as conversion_rate
from wishes w left join bought b on w.customer_id = b.customer_id and w.product_id = b.product_id
group by 1
"""

ORDER_TRACKING_LINKS_SQL = """
with pairs as (select distinct order_id, shipper_id from order_headers
               where order_id is not null and shipper_id is not null)
select p.order_id, p.shipper_id,
       case when s.tracking_url_template is null then null
            when strpos(s.tracking_url_template, '{}') = 0 then s.tracking_url_template
            else substr(s.tracking_url_template, 1, strpos(s.tracking_url_template, '{}') - 1)
                 || cast(p.order_id as varchar)
                 || substr(s.tracking_url_template, strpos(s.tracking_url_template, '{}') + 2) end
         as tracking_url
from pairs p join shippers s on p.shipper_id = s.shipper_id
"""

COLUMN_FALLBACK_PRICE_SQL = """
select 'products' as source, product_id, base_price as price from products
union all
select 'order_items', product_id, unit_price from order_items
"""

BATCH_ROW_COUNTS_SQL = " union all ".join(
    f"select '{t}' as table_name, batch_id, count(*) as row_count from {t} group by batch_id"
    for t in BATCH_TABLES
) + """ union all select table_name, batch_id, count(*) from landing_files where line_no <> 1
group by table_name, batch_id"""

ORPHAN_REFERENCES_SQL = " union all ".join(
    f"""select '{ct}.{cc}' as child, '{pt}.{pc}' as parent, count(*) as child_rows,
       count(*) filter (where c.{cc} is null) as null_rows,
       count(*) filter (where c.{cc} is not null and p.v is null) as orphan_rows
    from {ct} c left join (select distinct {pc} as v from {pt} where {pc} is not null) p on c.{cc} = p.v"""
    for ct, cc, pt, pc in REFERENCES
)

COLUMN_NULL_PROFILE_SQL = " union all ".join(
    f"""select '{t}' as table_name, '{c}' as column_name, count(*) as row_count,
       count(*) - count({c}) as null_count, count(distinct {c}) as distinct_count from {t}"""
    for t in PROFILED_TABLES
    for c in columns(t)
)


def _changes_sql(table: str, dim: str, natural: str, pairs: list[tuple[str, str]]) -> str:
    parts = " union all ".join(
        f"select r.{natural} as natural_id, r.batch_id, '{s}' as col from {table} r join {dim} k "
        f"on r.{natural} = k.{natural} and r.batch_id > k.load_batch where r.{s} is distinct from k.{d}"
        for s, d in pairs
    )
    return (
        f"select '{table}' as table_name, natural_id, batch_id, list_sort(list(distinct col)) as changed_columns "
        f"from ({parts}) group by natural_id, batch_id"
    )


IGNORED_SOURCE_CHANGES_SQL = MART_SQL + "select * from (" + _changes_sql(
    "customers", "dim_customer", "customer_id",
    [("first_name", "first_name"), ("last_name", "last_name"), ("email", "email"), ("phone", "phone"),
     ("date_joined", "join_date")],
) + " union all " + _changes_sql(
    "products", "dim_product", "product_id",
    [(c, c) for c in ("sku", "name", "description", "base_price", "created_at")],
) + ")"
