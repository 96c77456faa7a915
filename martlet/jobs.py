"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the delivered tables as ``<name>.parquet``. Jobs that
report on the mart build it once per input folder and keep it as a written
table under the working folder (``spark.checkpoint.dir``); later reports in the
same process read that stored mart, as reports in production read the stored
star schema.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import faults, sampling
from martlet.plans import audits, dimensions, history, identity, models, recommend, reports, restock, stock
from martlet.plans.current import CurrentOrders
from martlet.plans.daily import DailyCustomers, DailySales, calendar_periods
from martlet.plans.mart import Mart, build_mart, load_mart, save_mart
from martlet.plans.store import MartStore, apply_batches, batch_tables, stored_mart
from martlet.schemas import BATCH_TABLES, LANDING, LOOKUP_TABLES, columns
from martlet.session import fresh_path, working_root
from martlet.sources import csv_records, landing
from martlet.sources.tables import batch_ids, delivered_files, read_tables

_MARTS: dict[tuple, str] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """What identifies the delivered files: their number, and sums over paths, sizes and times."""
    files = delivered_files(spark, tables_dir)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(mark)).first())


def mart(spark: SparkSession, tables_dir: str) -> Mart:
    """The mart after every delivered batch in ``tables_dir``, stored once per process."""
    key = (working_root(spark), tables_dir.rstrip("/"), _fingerprint(spark, tables_dir))
    raw = read_tables(spark, tables_dir)
    with _LOCK:
        path = _MARTS.get(key)
        if path is None:
            path = fresh_path(spark, "mart")
            save_mart(raw.spark, build_mart(raw.spark, raw), path)
            _MARTS[key] = path
    return load_mart(raw.spark, path)


# --- mart tables --------------------------------------------------------------


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_product_all(_raw(spark, tables_dir)).select(*columns("dim_product"))


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_customer_all(_raw(spark, tables_dir)).select(*columns("dim_customer"))


def build_dim_shipper(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return dimensions.dim_shipper_all(raw, batch_ids(raw)).select(*columns("dim_shipper"))


def build_dim_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return dimensions.dim_order_status_all(raw, batch_ids(raw)).select(*columns("dim_order_status"))


def build_fact_order_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir).public("fact_order_item")


# --- reports ----------------------------------------------------------------


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(mart(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(mart(spark, tables_dir))


def new_vs_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning(mart(spark, tables_dir))


def category_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_top_products(mart(spark, tables_dir))


def co_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.co_purchased_products(mart(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(mart(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_cohort_retention(mart(spark, tables_dir))


def repeat_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_purchase_gap(mart(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(mart(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rfm_segments(mart(spark, tables_dir), as_of=dt.date(2026, 7, 1))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_state(mart(spark, tables_dir))


def shipper_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shipper_volume(mart(spark, tables_dir))


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_status_mix(mart(spark, tables_dir))


def running_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_daily_revenue(mart(spark, tables_dir))


def weekend_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekend_revenue_share(mart(spark, tables_dir))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_category(mart(spark, tables_dir))


def mart_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mart_key_checks(mart(spark, tables_dir))


# --- audits of the delivered tables ------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir)


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_daily_distinct_customers(_raw(spark, tables_dir))


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_value_quantiles(_raw(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.heavy_hitter_products(_raw(spark, tables_dir))


def approx_distinct_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_distinct_products_per_month(_raw(spark, tables_dir))


def avg_unit_price_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.avg_unit_price_rounded(_raw(spark, tables_dir))


def backfill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute order totals from lines, write them to orders and payments, return the orders."""
    raw = _raw(spark, tables_dir)
    orders, payments = audits.backfill_totals(raw["order_headers"], raw["payments"], raw["order_items"])
    out = fresh_path(spark, "backfill")
    orders.write.parquet(f"{out}/order_headers")
    payments.write.parquet(f"{out}/payments")
    return spark.read.parquet(f"{out}/order_headers")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.column_null_profile(_raw(spark, tables_dir))


def duplicate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_customer_emails(_raw(spark, tables_dir))


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_order_lines(_raw(spark, tables_dir))


def distinct_wishlist_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.distinct_wishlist_rows(_raw(spark, tables_dir))


def late_arriving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arriving_rows(_raw(spark, tables_dir))


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_total_mismatch(_raw(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_references(_raw(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.payment_method_mix(_raw(spark, tables_dir))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.payment_reconciliation(_raw(spark, tables_dir))


def price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.price_lookup(_raw(spark, tables_dir))


def recent_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the 30 days up to 2026-06-30, the end of the delivered history."""
    return audits.recent_orders_as_of(_raw(spark, tables_dir), as_of=dt.date(2026, 6, 30))


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unpaid_orders(_raw(spark, tables_dir))


def wishlist_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.wishlist_conversion(_raw(spark, tables_dir))


def order_tracking_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_tracking_links(_raw(spark, tables_dir))


def column_fallback_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return audits.column_fallback_price({"products": raw["products"], "order_items": raw["order_items"]})


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.batch_row_counts(_raw(spark, tables_dir))


def ignored_source_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ignored_source_changes(_raw(spark, tables_dir), mart(spark, tables_dir))


def dropped_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that never reached the fact, per batch and reason; the lines go to a quarantine table."""
    dropped = audits.dropped_lines(_raw(spark, tables_dir), mart(spark, tables_dir))
    path = fresh_path(spark, "dropped-lines")
    dropped.write.parquet(path)
    return audits.dropped_fact_lines(spark.read.parquet(path))


# --- CSV records ---------------------------------------------------------------------


def load_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "reviews")


def load_inventory_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "inventory")


def reject_bad_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the lenient load rejects, written to a quarantine table and returned."""
    bad = csv_records.rejected(_raw(spark, tables_dir)["landing_files"])
    path = fresh_path(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def load_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest delivered batch into fresh landing tables and report the counts."""
    raw = _raw(spark, tables_dir)
    last = batch_ids(raw)[-1]
    return landing.load_batch(spark, raw, last, fresh_path(spark, "landing"))


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export customers as headed CSV files and read them back with the landing schema."""
    path = fresh_path(spark, "customers-csv")
    customers = _raw(spark, tables_dir)["customers"]
    csv_records.export_csv(customers, path)
    return csv_records.import_csv(spark, path, LANDING["customers"])


def low_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "inventory")
    return stock.low_stock_products(inv)


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock of every product from the inventory CSV records."""
    return stock.inventory_snapshot(csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "inventory"))


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that current stock lasts at the sales of the 90 days before 2026-07-01, the end of the delivered history."""
    inv = csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "inventory")
    return stock.stock_cover(inv, mart(spark, tables_dir), dt.date(2026, 7, 1))


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to buy for the half year from 2026-01-01, from all batches but the latest, whose sales can then test it."""
    raw = _raw(spark, tables_dir)
    earlier = F.col("batch_id") < batch_ids(raw)[-1]
    known = {name: raw[name].where(earlier) for name in BATCH_TABLES} | {name: raw[name] for name in LOOKUP_TABLES}
    path = fresh_path(spark, "earlier-mart")
    save_mart(raw.spark, build_mart(raw.spark, known), path)
    inventory = csv_records.accepted(raw["landing_files"].where(earlier), "inventory")
    return restock.restock_plan(load_mart(raw.spark, path), inventory, dt.date(2026, 1, 1))


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "reviews")
    return stock.product_rating_summary(reviews)


# --- fault injection and seeded generators ------------------------------------------

SEED = 42


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of order customer, shipper and date values set to null."""
    return faults.inject_nulls(
        _raw(spark, tables_dir)["order_headers"], ["customer_id", "shipper_id", "order_date"], 0.10, SEED
    )


def inject_junk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of customer phones and join dates replaced by junk text."""
    return faults.inject_junk(_raw(spark, tables_dir)["customers"], ["phone", "date_joined"], 0.10, SEED)


def inject_bad_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods redrawn from the four valid ones plus INVALID and the empty string."""
    return faults.inject_bad_enum(
        _raw(spark, tables_dir)["payments"], "payment_method", sampling.CARD_METHODS, SEED
    )


def inject_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line products redrawn from the catalogue plus an orphan id and null."""
    raw = _raw(spark, tables_dir)
    return faults.inject_orphans(raw["order_items"], "product_id", raw["products"], "product_id", SEED)


def inject_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank second address lines (10%) and yes/no in place of the default flag (5%)."""
    a = _raw(spark, tables_dir)["addresses"]
    a = faults.inject_values(a, "line2", [""], 0.10, SEED)
    return faults.inject_values(a, "is_default", ["yes", "no"], 0.05, SEED)


def sample_n_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_n(_raw(spark, tables_dir)["customers"], "customer_id", 500, SEED)


def _last_batch_orders(raw) -> tuple[DataFrame, int]:
    last = batch_ids(raw, ("order_headers",))[-1]
    return raw["order_headers"].where(F.col("batch_id") == last), last


def continue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids for the latest batch's orders that have no payment yet."""
    raw = _raw(spark, tables_dir)
    orders, _ = _last_batch_orders(raw)
    new = sampling.distinct_keys(orders, "order_id").join(
        raw["payments"].select("order_id"), "order_id", "left_anti"
    )
    return sampling.continue_ids(new, raw["payments"], "payment_id", ["order_id"]).select(
        "order_id", "payment_id"
    )


def derive_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One captured payment per order of the latest batch."""
    raw = _raw(spark, tables_dir)
    orders, last = _last_batch_orders(raw)
    items = raw["order_items"].where(F.col("batch_id") == last)
    return sampling.derive_payments(orders, items, raw["payments"], 1, SEED)


def sample_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return sampling.sample_foreign_keys(raw["order_headers"], "order_id", raw["customers"], "customer_id", SEED)


def expand_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return sampling.expand_children(raw["order_headers"], "order_id", raw["products"], 1, 4, False, SEED)


def sample_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return sampling.sample_bridge(raw["products"], "product_id", raw["categories"], "category_id", 2, SEED)


def sample_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_columns(_raw(spark, tables_dir)["products"], "product_id", SEED)


def permute_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.permute_ids(_raw(spark, tables_dir)["customers"], "customer_id", SEED)


def extend_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many new orders as the latest batch holds, dated in the year before 2026-06-30;
    their lines and payments are written beside them, ready for the next load."""
    raw = _raw(spark, tables_dir)
    orders, _ = _last_batch_orders(raw)
    n = sampling.distinct_keys(orders, "order_id").count()
    new = sampling.extend_orders(raw, n, dt.date(2026, 6, 30), SEED)
    out = fresh_path(spark, "new-batch")
    for name, df in new.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/order_headers.parquet")


# --- stored, batch-by-batch loads ----------------------------------------------------


def _new_store(spark: SparkSession, late_lines: bool = False) -> MartStore:
    store = MartStore(spark, fresh_path(spark, "mart-store"), late_lines)
    store.init()
    return store


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every batch in order to a stored mart; rows added and total per batch and table."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    apply_batches(store, raw, batch_ids(raw))
    return store.load_report().select("batch_id", "table_name", "rows_added", "rows_total")


def refresh_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One end-to-end run of the first batch into an empty mart; the fact it writes."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    store.apply_delivery(raw, batch_ids(raw)[0])
    return store.mart().public("fact_order_item")


def late_line_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after every batch when lines may find their order's header in an earlier one."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark, late_lines=True)
    apply_batches(store, raw, batch_ids(raw))
    return store.mart().public("fact_order_item")


def stored_mart_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mart of all batches in a folder, then run the sales reports on that folder alone."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    apply_batches(store, raw, batch_ids(raw))
    return reports.sales_summary(stored_mart(spark, store.root))


def order_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines of the orders refunded in the latest batch, from the stored mart."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    batches = batch_ids(raw)
    apply_batches(store, raw, batches)
    refunded = (F.col("batch_id") == batches[-1]) & (F.lower(F.trim("status")) == "refunded")
    lines = store.rows_of_orders("fact_order_item", raw["payments"].where(refunded).select("order_id"))
    return reports.order_lines(lines, store.table("dim_product"))


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order as last sent, from a stored table that every batch brings up to date."""
    raw = _raw(spark, tables_dir)
    orders = CurrentOrders(spark, fresh_path(spark, "current-orders"))
    for batch in batch_ids(raw, ("order_headers",)):
        orders.apply(raw["order_headers"].where(F.col("batch_id") == batch))
    return orders.with_status(raw["order_statuses"])


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(_raw(spark, tables_dir)["customers"])


def replay_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every batch, then the last one again; rows the replay added per table."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    batches = batch_ids(raw)
    apply_batches(store, raw, batches)
    replay = store.apply_batch(batch_tables(raw, batches[-1]), batches[-1])
    report = store.load_report().where(F.col("load") == replay)
    return report.select("table_name", "rows_added")


def incremental_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored daily sales table current batch by batch; the table after the last batch."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    daily = DailySales(spark, fresh_path(spark, "daily-sales"))
    for b in batch_ids(raw):
        load = store.apply_batch(batch_tables(raw, b), b)
        daily.refresh(store, load)
    return daily.public()


def distinct_customers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per month and year from 2021 to 2026, from daily sketches that every batch brings up to date."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    daily = DailyCustomers(spark, fresh_path(spark, "daily-customers"))
    for b in batch_ids(raw):
        daily.refresh(store, store.apply_batch(batch_tables(raw, b), b))
    return daily.distinct_customers(calendar_periods(spark, 2021, 2026))


def withdraw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch, then take the fourth back out; the fact that remains, by the shop's ids."""
    raw = _raw(spark, tables_dir)
    store = _new_store(raw.spark)
    apply_batches(store, raw, batch_ids(raw))
    store.withdraw_batch(4, lambda batch: batch_tables(raw, batch))
    return reports.lines_by_source_ids(store.mart())


# --- identity and models --------------------------------------------------------------


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(_raw(spark, tables_dir)["customers"])


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_master(_raw(spark, tables_dir)["customers"], mart(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products per customer, learned from all batches but the latest, which can then test them."""
    raw = _raw(spark, tables_dir)
    earlier = F.col("batch_id") < batch_ids(raw)[-1]
    return recommend.recommend_products(
        recommend.purchases(raw["order_headers"].where(earlier), raw["order_items"].where(earlier))
    )


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings from review text, with the held-out reviews marked."""
    reviews = csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "reviews")
    return models.review_rating_model(reviews)


def repeat_buyer_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of ordering again within 90 days after 2026-06-30, the end of the delivered history."""
    return models.repeat_buyer_propensity(_raw(spark, tables_dir), dt.date(2026, 6, 30))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_revenue_forecast(mart(spark, tables_dir))


# --- further reports ---------------------------------------------------------------


def basket_size_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue by the number of distinct products in the order."""
    return reports.basket_size_mix(mart(spark, tables_dir))


def category_review_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and average rating per product category, from the review CSV records."""
    reviews = csv_records.accepted(_raw(spark, tables_dir)["landing_files"], "reviews")
    return reports.category_review_ratings(mart(spark, tables_dir), reviews)
