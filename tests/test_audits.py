"""Audits of the delivered tables against reference SQL, and approximate tiles within their bounds."""

import pytest

from martlet import jobs
from martlet.plans import audits
from tests.helpers import assert_same, duck

CASES = [
    ("order_total_mismatch", audits.ORDER_TOTAL_MISMATCH_SQL),
    ("backfill_totals", audits.BACKFILL_TOTALS_SQL),
    ("unpaid_orders", audits.UNPAID_ORDERS_SQL),
    ("recent_orders_as_of", audits.RECENT_ORDERS_AS_OF_SQL),
    ("late_arriving_rows", audits.LATE_ARRIVING_ROWS_SQL),
    ("payment_method_mix", audits.PAYMENT_METHOD_MIX_SQL),
    ("payment_reconciliation", audits.PAYMENT_RECONCILIATION_SQL),
    ("price_lookup", audits.PRICE_LOOKUP_SQL),
    ("avg_unit_price_rounded", audits.AVG_UNIT_PRICE_ROUNDED_SQL),
    ("duplicate_order_lines", audits.DUPLICATE_ORDER_LINES_SQL),
    ("duplicate_customer_emails", audits.DUPLICATE_CUSTOMER_EMAILS_SQL),
    ("distinct_wishlist_rows", audits.DISTINCT_WISHLIST_ROWS_SQL),
    ("wishlist_conversion", audits.WISHLIST_CONVERSION_SQL),
    ("order_tracking_links", audits.ORDER_TRACKING_LINKS_SQL),
    ("column_fallback_price", audits.COLUMN_FALLBACK_PRICE_SQL),
    ("batch_row_counts", audits.BATCH_ROW_COUNTS_SQL),
    ("orphan_references", audits.ORPHAN_REFERENCES_SQL),
    ("column_null_profile", audits.COLUMN_NULL_PROFILE_SQL),
    ("ignored_source_changes", audits.IGNORED_SOURCE_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_tiles_within_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    exact = dict(con.execute(
        "select order_date, count(distinct customer_id) from order_headers "
        "where order_date is not null group by 1").fetchall())
    got = dict(tuple(r) for r in jobs.approx_daily_distinct_customers(spark, tables).collect())
    assert set(got) == set(exact)
    ok = sum(abs(got[d] - e) <= max(0.05 * e, 2) for d, e in exact.items())
    assert ok >= 0.95 * len(exact)

    exact = dict(con.execute(
        "select year(h.order_date) * 100 + month(h.order_date), count(distinct i.product_id) "
        "from order_headers h join order_items i on h.order_id = i.order_id and h.batch_id = i.batch_id "
        "where h.order_date is not null group by 1").fetchall())
    got = dict(tuple(r) for r in jobs.approx_distinct_products_per_month(spark, tables).collect())
    assert set(got) == set(exact)
    assert all(abs(got[m] - e) <= 0.10 * e for m, e in exact.items())

    n = con.execute("select count(*) from order_items where product_id is not null").fetchone()[0]
    counts = dict(con.execute(
        "select product_id, count(*) from order_items where product_id is not null group by 1").fetchall())
    got = dict(tuple(r) for r in jobs.approx_top_products(spark, tables).collect())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def test_order_value_quantiles_close(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    values = con.execute("""
        with o as (select distinct order_id, batch_id from order_headers where order_id is not null)
        select i.batch_id, sum(i.quantity * i.unit_price)::double from order_items i
        join o on i.order_id = o.order_id and i.batch_id = o.batch_id group by i.batch_id, i.order_id
        having sum(i.quantity * i.unit_price) is not null""").fetchall()
    per = {}
    for b, v in values:
        per.setdefault(b, []).append(v)
    got = {r.batch_id: r for r in jobs.order_value_quantiles(spark, tables).collect()}
    import math
    for b, vs in per.items():
        vs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vs[max(0, math.ceil(q * len(vs)) - 1)]
            assert abs(getattr(got[b], col) - exact) <= 0.05 * exact
