"""The mart and its reports against the DuckDB reference SQL, on real and odd tables."""

import pytest

from martlet import jobs
from martlet.plans import mart as mart_sql
from martlet.plans import reports
from tests.helpers import assert_same, duck

CASES = [
    ("build_dim_product", mart_sql.DIM_PRODUCT_SQL),
    ("build_dim_customer", mart_sql.DIM_CUSTOMER_SQL),
    ("build_dim_shipper", mart_sql.DIM_SHIPPER_SQL),
    ("build_dim_order_status", mart_sql.DIM_ORDER_STATUS_SQL),
    ("build_fact_order_item", mart_sql.FACT_ORDER_ITEM_SQL),
    ("daily_revenue", reports.DAILY_REVENUE_SQL),
    ("top_products", reports.TOP_PRODUCTS_SQL),
    ("new_vs_returning", reports.NEW_VS_RETURNING_SQL),
    ("category_top_products", reports.CATEGORY_TOP_PRODUCTS_SQL),
    ("co_purchased_products", reports.CO_PURCHASED_PRODUCTS_SQL),
    ("customer_lifetime_value", reports.CUSTOMER_LIFETIME_VALUE_SQL),
    ("monthly_cohort_retention", reports.MONTHLY_COHORT_RETENTION_SQL),
    ("repeat_purchase_gap", reports.REPEAT_PURCHASE_GAP_SQL),
    ("top_customers", reports.TOP_CUSTOMERS_SQL),
    ("rfm_segments", reports.RFM_SEGMENTS_SQL),
    ("revenue_by_state", reports.REVENUE_BY_STATE_SQL),
    ("shipper_volume", reports.SHIPPER_VOLUME_SQL),
    ("order_status_mix", reports.ORDER_STATUS_MIX_SQL),
    ("running_daily_revenue", reports.RUNNING_DAILY_REVENUE_SQL),
    ("weekend_revenue_share", reports.WEEKEND_REVENUE_SHARE_SQL),
    ("monthly_revenue_by_category", reports.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    ("basket_size_mix", reports.BASKET_SIZE_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_key_checks_clean(spark, data_root, folder):
    checks = dict(tuple(r) for r in jobs.mart_key_checks(spark, f"{data_root}/{folder}").collect())
    for name, violations in checks.items():
        if name not in ("date_outside_calendar", "repeated_order_product"):
            assert violations == 0, name
    assert len(checks) == 12


def test_category_review_ratings_by_hand(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.category_id: (r.reviews, r.avg_rating) for r in jobs.category_review_ratings(spark, tables).collect()}
    from martlet.sources import csv_records

    reviews = csv_records.accepted(spark.read.parquet(f"{tables}/landing_files.parquet"), "reviews").collect()
    first = {}
    for r in sorted(reviews, key=lambda r: (r.batch_id, r.file_name, r.line_no)):
        if r.review_id is not None and r.review_id not in first:
            first[r.review_id] = r
    cats = {r.product_id: r.category_id for r in jobs.mart(spark, tables)["dim_product"].collect()}
    want = {}
    for r in first.values():
        if r.rating is not None and 1 <= r.rating <= 5 and r.product_id in cats:
            want.setdefault(cats[r.product_id], []).append(r.rating)
    assert set(got) == set(want)
    for c, ratings in want.items():
        assert got[c][0] == len(ratings) and abs(got[c][1] - sum(ratings) / len(ratings)) < 1e-9


def test_co_purchase_pruning_is_exact_with_a_huge_basket(spark):
    import random
    from itertools import combinations

    from martlet.plans.mart import Mart

    rnd = random.Random(5)
    rows = [(1, p) for p in range(1, 400)]  # one order holding 399 products
    for o in range(2, 3000):
        for p in rnd.sample(range(1, 60), rnd.randint(1, 5)):
            rows.append((o, p))
    fact = spark.createDataFrame(rows, "order_id long, product_key long")
    got = [tuple(r) for r in reports.co_purchased_products(Mart(fact_order_item=fact), k=100, probe=20).collect()]
    counts = {}
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted(((a, b, c) for (a, b), c in counts.items()), key=lambda t: (-t[2], t[0], t[1]))[:100]
    assert got == want
