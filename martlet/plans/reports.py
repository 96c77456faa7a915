"""Sales reports over the mart.

Each report takes a ``Mart`` (see ``plans.mart``) and returns a DataFrame.
Aggregations group by low-cardinality keys or by customer and product keys,
all of which aggregate map-side first, so a hot product or the shared guest
account costs one partial row per task. Global rankings go through
``number_rows`` instead of a single-partition window; windows without a
partition run only over results bounded by the calendar or by a top-k limit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import key_date, key_month, month_index
from martlet.functions.money import money_sum
from martlet.operators.first_per_key import first_per_key
from martlet.operators.numbering import number_rows_counted
from martlet.plans.mart import MART_SQL, Mart
from martlet.schemas import SUM_MONEY
from martlet.session import fresh_path

def _dated(mart: Mart) -> DataFrame:
    """Fact rows joined to the calendar; rows without a calendar day drop out.

    The calendar has a fixed 3,653 rows, so it is broadcast.
    """
    cal = mart["dim_date"].select("date_key", "actual_date", "year", "month", "is_weekend")
    return mart["fact_order_item"].join(F.broadcast(cal), F.col("order_date_key") == F.col("date_key"))


def daily_sales(mart: Mart) -> DataFrame:
    """Revenue and units for every calendar day with sales."""
    return _dated(mart).groupBy("actual_date").agg(
        money_sum(F.col("extended_price")).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
    )


def daily_revenue(mart: Mart, days: int = 60) -> DataFrame:
    """Revenue and units for the earliest ``days`` dates that have sales (no gap filling)."""
    return daily_sales(mart).orderBy("actual_date").limit(days)


def top_products(mart: Mart, k: int = 10) -> DataFrame:
    """The k product names with the most revenue; products sharing a name count together."""
    per_key = mart["fact_order_item"].groupBy("product_key").agg(F.sum("extended_price").alias("r"))
    named = per_key.join(mart["dim_product"].select("product_key", "name"), "product_key")
    by_name = named.groupBy(F.col("name").alias("product_name")).agg(
        F.sum("r").cast(SUM_MONEY).alias("revenue")
    )
    return by_name.orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()
    ).limit(k)


def new_vs_returning(mart: Mart) -> DataFrame:
    """Distinct customers with lines on their first order date (New) and on any other date (Returning).

    Per customer: New when some line has a date (every dated customer has a
    first date); Returning when some line is later than the first or undated.
    """
    per = mart["fact_order_item"].groupBy("customer_key").agg(
        F.min("order_date_key").alias("first"),
        F.max("order_date_key").alias("last"),
        F.count(F.when(F.col("order_date_key").isNull(), 1)).alias("undated"),
    )
    flags = per.select(
        F.col("first").isNotNull().alias("is_new"),
        ((F.col("last") > F.col("first")) | (F.col("undated") > 0)).alias("is_returning"),
    )
    counts = flags.agg(
        F.count(F.when(F.col("is_new"), 1)).alias("New"),
        F.count(F.when(F.col("is_returning"), 1)).alias("Returning"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("New").alias("customer_type"), F.col("New").alias("customer_count")),
                F.struct(
                    F.lit("Returning").alias("customer_type"),
                    F.col("Returning").alias("customer_count"),
                ),
            )
        ).alias("r")
    ).select("r.customer_type", F.col("r.customer_count").cast("long").alias("customer_count"))
    return rows.where(F.col("customer_count") > 0)


def sales_summary(mart: Mart) -> DataFrame:
    """The three sales reports in one table: report, item, revenue, units and customers."""
    day = F.date_format("actual_date", "yyyy-MM-dd").alias("item")
    parts = {
        "daily_revenue": daily_revenue(mart).select(day, F.col("total_revenue").alias("revenue"), F.col("total_units").alias("units")),
        "top_products": top_products(mart).select(F.col("product_name").alias("item"), "revenue"),
        "new_vs_returning": new_vs_returning(mart).select(F.col("customer_type").alias("item"), F.col("customer_count").alias("customers")),
    }
    rows = [df.withColumn("report", F.lit(name)) for name, df in parts.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return every.select("report", "item", "revenue", "units", "customers")


def order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with their product's id and name."""
    named = products.select("product_key", "product_id", F.col("name").alias("product_name"))
    return lines.join(named, "product_key").select(
        "order_item_key", "order_id", "product_id", "product_name", "quantity", "unit_price", "extended_price"
    )


def category_top_products(mart: Mart, k: int = 3) -> DataFrame:
    """The k best-selling products by revenue within each category of dim_product."""
    revenue = mart["fact_order_item"].groupBy("product_key").agg(
        F.sum("extended_price").cast(SUM_MONEY).alias("revenue")
    )
    prod = mart["dim_product"].select(
        "product_key", "category_id", F.col("name").alias("product_name")
    )
    w = Window.partitionBy("category_id").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_key")
    )
    ranked = revenue.join(prod, "product_key").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "category_id", F.col("rank").cast("int"), "product_key", "product_name", "revenue"
    )


def _pair_counts(baskets: DataFrame) -> DataFrame:
    a = baskets.select("order_id", F.col("product_key").alias("product_key_a"))
    b = baskets.select("order_id", F.col("product_key").alias("product_key_b"))
    pairs = a.join(b, "order_id").where(F.col("product_key_a") < F.col("product_key_b"))
    return pairs.groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).cast("long").alias("orders"))


def co_purchased_products(mart: Mart, k: int = 100, probe: int = 200) -> DataFrame:
    """The k product pairs found together in the most orders (ties by the two keys).

    A pair's count is at most the order count of either product. Pairs among
    the ``probe`` products in most orders give exact counts for some real
    pairs, so the k-th largest of them is a lower bound T on the k-th largest
    count overall. Every pair that can reach the top k then joins two products
    in at least T orders: baskets are cut down to those products before pairs
    are formed, which keeps rarely bought products (the long tail, and most of
    any huge basket) out of the pairing. The result is exact.
    """
    baskets = mart["fact_order_item"].select("order_id", "product_key").distinct()
    degree = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    heavy = [r["product_key"] for r in degree.orderBy(F.desc("n"), "product_key").limit(probe).collect()]
    spark = baskets.sparkSession
    heavy_df = F.broadcast(spark.createDataFrame([(x,) for x in heavy], "product_key long"))
    probe_counts = _pair_counts(baskets.join(heavy_df, "product_key", "left_semi"))
    kth = probe_counts.orderBy(F.desc("orders")).limit(k).agg(F.min("orders"), F.count(F.lit(1))).first()
    bound = int(kth[0]) if kth[1] == k else 1
    eligible = degree.where(F.col("n") >= bound).select("product_key")
    counts = _pair_counts(baskets.join(eligible, "product_key", "left_semi")).where(F.col("orders") >= bound)
    return counts.orderBy(
        F.col("orders").desc(), F.col("product_key_a"), F.col("product_key_b")
    ).limit(k)


def customer_lifetime_value(mart: Mart) -> DataFrame:
    """Per customer in the fact: first and last order dates, orders, units and revenue."""
    per = mart["fact_order_item"].groupBy("customer_key").agg(
        F.min("order_date_key").alias("first_order_date_key"),
        F.max("order_date_key").alias("last_order_date_key"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum(F.col("extended_price")).alias("revenue"),
    )
    cust = mart["dim_customer"].select("customer_key", "customer_id")
    return per.join(cust, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "first_order_date_key",
        "last_order_date_key",
        "orders",
        "units",
        "revenue",
    )


def monthly_cohort_retention(mart: Mart) -> DataFrame:
    """Customers by month of first order, and how many are active each later month."""
    dated = mart["fact_order_item"].where(F.col("order_date_key").isNotNull())
    first = dated.groupBy("customer_key").agg(key_month(F.min("order_date_key")).alias("cohort_month"))
    active = dated.select("customer_key", key_month(F.col("order_date_key")).alias("month")).distinct()
    joined = active.join(first, "customer_key")
    joined = joined.withColumn(
        "months_since", month_index(F.col("month")) - month_index(F.col("cohort_month"))
    )
    per = joined.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return per.join(sizes, "cohort_month").select(
        F.col("cohort_month").cast("long"),
        F.col("months_since").cast("long"),
        "active_customers",
        "cohort_size",
    )


def repeat_purchase_gap(mart: Mart) -> DataFrame:
    """Days between a customer's consecutive buying days, for customers with two or more.

    A customer's distinct buying days are bounded by the calendar span, so the
    per-customer window stays small even for the busiest account.
    """
    days = (
        mart["fact_order_item"]
        .where(F.col("order_date_key").isNotNull())
        .select("customer_key", key_date(F.col("order_date_key")).alias("d"))
        .distinct()
    )
    w = Window.partitionBy("customer_key").orderBy("d")
    gaps = days.withColumn("gap", F.datediff(F.col("d"), F.lag("d").over(w)))
    per = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("long").alias("buying_days"),
        F.avg("gap").cast("double").alias("mean_gap_days"),
        F.max("gap").cast("long").alias("max_gap_days"),
    )
    return per.where(F.col("buying_days") >= 2)


def _customer_revenue(mart: Mart) -> DataFrame:
    return mart["fact_order_item"].groupBy("customer_key").agg(
        money_sum(F.col("extended_price")).alias("revenue")
    )


def top_customers(mart: Mart, k: int = 20) -> DataFrame:
    """The k customers with the most revenue, ranked 1..k."""
    top = _customer_revenue(mart).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("customer_key")
    ).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key"))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    cust = mart["dim_customer"].select("customer_key", "customer_id")
    return ranked.join(cust, "customer_key", "left").select("rank", "customer_key", "customer_id", "revenue")


def rfm_segments(mart: Mart, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer with a dated order.

    For each measure customers are sorted worst to best (ties by key) and the
    customer at position p of n scores floor(5(p-1)/n)+1. Positions come from
    distributed numbering, not a global window.
    """
    f = mart["fact_order_item"]
    per = f.groupBy("customer_key").agg(
        F.max("order_date_key").alias("last_key"),
        F.count_distinct("order_id").cast("long").alias("frequency"),
        F.coalesce(F.sum("extended_price"), F.lit(0)).cast(SUM_MONEY).alias("monetary"),
    ).where(F.col("last_key").isNotNull())
    per = per.withColumn(
        "recency_days", F.datediff(F.lit(as_of), key_date(F.col("last_key"))).cast("long")
    ).drop("last_key")
    path = fresh_path(per.sparkSession, "customer-measures")
    per.write.parquet(path)  # numbering reads its input more than once
    scored = per.sparkSession.read.schema(per.schema).parquet(path)
    for name, order in (
        ("r_score", F.col("recency_days").desc()), ("f_score", F.col("frequency").asc()), ("m_score", F.col("monetary").asc()),
    ):
        scored, n = number_rows_counted(scored, [order, F.col("customer_key")], name)
        scored = scored.withColumn(name, (F.floor(5 * (F.col(name) - 1) / F.lit(max(n, 1))) + 1).cast("int"))
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def revenue_by_state(mart: Mart) -> DataFrame:
    """Revenue, buying customers and orders per state of the default address (trimmed, upper case)."""
    cust = mart["dim_customer"].select(
        "customer_key", F.upper(F.trim(F.col("default_state"))).alias("state")
    )
    j = mart["fact_order_item"].join(cust, "customer_key")
    return j.groupBy("state").agg(
        F.count_distinct("customer_key").cast("long").alias("customers"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        money_sum(F.col("extended_price")).alias("revenue"),
    )


def shipper_volume(mart: Mart) -> DataFrame:
    """Orders, lines, units and revenue per shipper row of the dimension."""
    per = mart["fact_order_item"].groupBy("shipper_key").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum(F.col("extended_price")).alias("revenue"),
    )
    ship = mart["dim_shipper"].select("shipper_key", "shipper_id", "name")
    return per.join(ship, "shipper_key").select(
        "shipper_key", "shipper_id", "name", "orders", "lines", "units", "revenue"
    )


def order_status_mix(mart: Mart) -> DataFrame:
    """Orders and revenue per status recorded when each line entered the fact."""
    st = mart["dim_order_status"].select("status_key", "status_name")
    j = mart["fact_order_item"].join(st, "status_key")
    return j.groupBy("status_name").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        money_sum(F.col("extended_price")).alias("revenue"),
    )


def running_daily_revenue(mart: Mart) -> DataFrame:
    """Daily revenue and its running total from the first sales day.

    The daily table has at most one row per calendar day, so the running sum
    over it is a bounded single-partition window.
    """
    daily = _dated(mart).groupBy("actual_date").agg(
        money_sum(F.col("extended_price")).alias("revenue")
    )
    w = Window.orderBy("actual_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "actual_date",
        "revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w).cast(SUM_MONEY).alias("running_revenue"),
    )


def weekend_revenue_share(mart: Mart) -> DataFrame:
    """Revenue, units and lines on weekends and weekdays, per calendar year."""
    return _dated(mart).groupBy("year", "is_weekend").agg(
        money_sum(F.col("extended_price")).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def monthly_revenue_by_category(mart: Mart) -> DataFrame:
    """Revenue, units and orders per month and product category."""
    prod = mart["dim_product"].select("product_key", "category_id", "category_name")
    j = _dated(mart).join(prod, "product_key")
    return j.groupBy("year", "month", "category_id", "category_name").agg(
        money_sum(F.col("extended_price")).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").cast("long").alias("orders"),
    )


def mart_key_checks(mart: Mart) -> DataFrame:
    """Key checks on a loaded mart: duplicate surrogate keys, unresolved fact keys,
    facts outside the calendar and repeated (order, product) pairs."""
    f = mart["fact_order_item"]
    checks: list[DataFrame] = []

    def dup(table: str, key: str, name: str) -> DataFrame:
        return mart[table].agg(
            (F.count(F.lit(1)) - F.count_distinct(key)).alias("violations")
        ).select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))

    checks.append(dup("dim_product", "product_key", "dup_product_key"))
    checks.append(dup("dim_customer", "customer_key", "dup_customer_key"))
    checks.append(dup("dim_shipper", "shipper_key", "dup_shipper_key"))
    checks.append(dup("dim_order_status", "status_key", "dup_status_key"))
    checks.append(dup("dim_date", "date_key", "dup_date_key"))
    checks.append(dup("fact_order_item", "order_item_key", "dup_order_item_key"))

    def missing(table: str, key: str, name: str) -> DataFrame:
        keys = mart[table].select(F.col(key).alias("_k")).distinct()
        used = f.groupBy(key).agg(F.count(F.lit(1)).alias("n"))  # a hot key joins as one row
        miss = used.join(keys, used[key] == keys["_k"], "left_anti")
        return miss.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    checks.append(missing("dim_product", "product_key", "missing_product_key"))
    checks.append(missing("dim_customer", "customer_key", "missing_customer_key"))
    checks.append(missing("dim_shipper", "shipper_key", "missing_shipper_key"))
    checks.append(missing("dim_order_status", "status_key", "missing_status_key"))
    cal = F.broadcast(mart["dim_date"].select(F.col("date_key").alias("_k")))
    outside = f.join(cal, f["order_date_key"] == F.col("_k"), "left_anti")
    checks.append(
        outside.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit("date_outside_calendar").alias("check_name"), "violations"
        )
    )
    pairs = f.groupBy("order_id", "product_key").agg(F.count(F.lit(1)).alias("n"))
    checks.append(
        pairs.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")).select(
            F.lit("repeated_order_product").alias("check_name"), "violations"
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def basket_size_mix(mart: Mart) -> DataFrame:
    """Orders and revenue by basket size: the number of distinct products an order holds in the fact."""
    per_order = mart["fact_order_item"].groupBy("order_id").agg(
        F.count_distinct("product_key").cast("long").alias("basket_size"),
        F.sum("extended_price").alias("revenue"),
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
    )


def category_review_ratings(mart: Mart, reviews: DataFrame) -> DataFrame:
    """Reviews and average rating per product category, each review id counted once.

    ``reviews`` are accepted review records (see ``sources.csv_records``);
    ratings outside 1..5 are ignored and products not in dim_product drop out.
    """
    once = first_per_key(
        reviews.where(F.col("review_id").isNotNull()),
        ["review_id"],
        ["batch_id", "file_name", "line_no"],
        ["product_id", "rating"],
    ).where(F.col("rating").between(1, 5))
    prod = mart["dim_product"].select("product_id", "category_id", "category_name")
    return once.join(prod, "product_id").groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
    )


# Reference SQL (DuckDB dialect) for the reports, over the delivered tables,
# building the mart with ``MART_SQL``.
DAILY_REVENUE_SQL = MART_SQL + """
select d.actual_date, cast(sum(f.extended_price) as decimal(38,2)) as total_revenue,
       cast(sum(f.quantity) as bigint) as total_units
from fact_order_item f join dim_date d on f.order_date_key = d.date_key
group by d.actual_date order by d.actual_date limit 60
"""

TOP_PRODUCTS_SQL = MART_SQL + """
select p.name as product_name, cast(sum(f.extended_price) as decimal(38,2)) as revenue
from fact_order_item f join dim_product p on f.product_key = p.product_key
group by p.name order by revenue desc nulls last, product_name asc nulls last limit 10
"""

NEW_VS_RETURNING_SQL = MART_SQL + """
, firsts as (select customer_key, min(order_date_key) as first_key from fact_order_item group by 1)
select customer_type, cast(count(distinct customer_key) as bigint) as customer_count from (
  select f.customer_key,
         case when f.order_date_key = c.first_key then 'New' else 'Returning' end as customer_type
  from fact_order_item f join firsts c on f.customer_key = c.customer_key
) group by 1
"""

CATEGORY_TOP_PRODUCTS_SQL = MART_SQL + """
, rev as (select product_key, cast(sum(extended_price) as decimal(38,2)) as revenue
          from fact_order_item group by 1)
select category_id, cast(rnk as integer) as rank, product_key, product_name, revenue from (
  select p.category_id, r.product_key, p.name as product_name, r.revenue,
         row_number() over (partition by p.category_id order by r.revenue desc nulls last, r.product_key) as rnk
  from rev r join dim_product p on r.product_key = p.product_key
) where rnk <= 3
"""

CO_PURCHASED_PRODUCTS_SQL = MART_SQL + """
, baskets as (select distinct order_id, product_key from fact_order_item)
select a.product_key as product_key_a, b.product_key as product_key_b, cast(count(*) as bigint) as orders
from baskets a join baskets b on a.order_id = b.order_id and a.product_key < b.product_key
group by 1, 2 order by orders desc, product_key_a, product_key_b limit 100
"""

CUSTOMER_LIFETIME_VALUE_SQL = MART_SQL + """
select f.customer_key, c.customer_id, min(f.order_date_key) as first_order_date_key,
       max(f.order_date_key) as last_order_date_key, cast(count(distinct f.order_id) as bigint) as orders,
       cast(sum(f.quantity) as bigint) as units, cast(sum(f.extended_price) as decimal(38,2)) as revenue
from fact_order_item f left join dim_customer c on f.customer_key = c.customer_key
group by f.customer_key, c.customer_id
"""

MONTHLY_COHORT_RETENTION_SQL = MART_SQL + """
, dated as (select customer_key, order_date_key // 100 as ym from fact_order_item where order_date_key is not null),
cohorts as (select customer_key, min(ym) as cohort_month from dated group by 1),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select c.cohort_month, cast((d.ym // 100 * 12 + d.ym % 100) - (c.cohort_month // 100 * 12 + c.cohort_month % 100) as bigint) as months_since,
       cast(count(distinct d.customer_key) as bigint) as active_customers, cast(s.cohort_size as bigint) as cohort_size
from dated d join cohorts c on d.customer_key = c.customer_key join sizes s on s.cohort_month = c.cohort_month
group by c.cohort_month, months_since, s.cohort_size
"""

REPEAT_PURCHASE_GAP_SQL = MART_SQL + """
, days as (select distinct customer_key, strptime(cast(order_date_key as varchar), '%Y%m%d')::date as d
           from fact_order_item where order_date_key is not null),
gaps as (select customer_key, d, d - lag(d) over (partition by customer_key order by d) as gap from days)
select customer_key, cast(count(*) as bigint) as buying_days, cast(avg(gap) as double) as mean_gap_days,
       cast(max(gap) as bigint) as max_gap_days
from gaps group by 1 having count(*) >= 2
"""

TOP_CUSTOMERS_SQL = MART_SQL + """
, rev as (select customer_key, cast(sum(extended_price) as decimal(38,2)) as revenue from fact_order_item group by 1)
select cast(row_number() over (order by r.revenue desc nulls last, r.customer_key) as integer) as rank,
       r.customer_key, c.customer_id, r.revenue
from rev r left join dim_customer c on r.customer_key = c.customer_key
order by rank limit 20
"""

RFM_SEGMENTS_SQL = MART_SQL + """
, per as (
  select customer_key, max(order_date_key) as last_key, cast(count(distinct order_id) as bigint) as frequency,
         cast(coalesce(sum(extended_price), 0) as decimal(38,2)) as monetary
  from fact_order_item group by 1 having max(order_date_key) is not null),
m as (select customer_key, cast(date '2026-07-01' - strptime(cast(last_key as varchar), '%Y%m%d')::date as bigint) as recency_days,
             frequency, monetary from per),
n as (select count(*) as n from m)
select customer_key, recency_days, frequency, monetary,
  cast(floor(5.0 * (row_number() over (order by recency_days desc, customer_key) - 1) / (select n from n)) + 1 as integer) as r_score,
  cast(floor(5.0 * (row_number() over (order by frequency, customer_key) - 1) / (select n from n)) + 1 as integer) as f_score,
  cast(floor(5.0 * (row_number() over (order by monetary, customer_key) - 1) / (select n from n)) + 1 as integer) as m_score
from m
"""

REVENUE_BY_STATE_SQL = MART_SQL + """
select upper(trim(c.default_state)) as state, cast(count(distinct f.customer_key) as bigint) as customers,
       cast(count(distinct f.order_id) as bigint) as orders, cast(sum(f.extended_price) as decimal(38,2)) as revenue
from fact_order_item f join dim_customer c on f.customer_key = c.customer_key
group by 1
"""

SHIPPER_VOLUME_SQL = MART_SQL + """
select s.shipper_key, s.shipper_id, s.name, cast(count(distinct f.order_id) as bigint) as orders,
       cast(count(*) as bigint) as lines, cast(sum(f.quantity) as bigint) as units,
       cast(sum(f.extended_price) as decimal(38,2)) as revenue
from fact_order_item f join dim_shipper s on f.shipper_key = s.shipper_key
group by 1, 2, 3
"""

ORDER_STATUS_MIX_SQL = MART_SQL + """
select s.status_name, cast(count(distinct f.order_id) as bigint) as orders,
       cast(sum(f.extended_price) as decimal(38,2)) as revenue
from fact_order_item f join dim_order_status s on f.status_key = s.status_key
group by 1
"""

RUNNING_DAILY_REVENUE_SQL = MART_SQL + """
, daily as (select d.actual_date, cast(sum(f.extended_price) as decimal(38,2)) as revenue
            from fact_order_item f join dim_date d on f.order_date_key = d.date_key group by 1)
select actual_date, revenue,
       cast(sum(coalesce(revenue, 0)) over (order by actual_date rows between unbounded preceding and current row)
            as decimal(38,2)) as running_revenue
from daily
"""

WEEKEND_REVENUE_SHARE_SQL = MART_SQL + """
select d.year, d.is_weekend, cast(sum(f.extended_price) as decimal(38,2)) as revenue,
       cast(sum(f.quantity) as bigint) as units, cast(count(*) as bigint) as lines
from fact_order_item f join dim_date d on f.order_date_key = d.date_key
group by 1, 2
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = MART_SQL + """
select d.year, d.month, p.category_id, p.category_name, cast(sum(f.extended_price) as decimal(38,2)) as revenue,
       cast(sum(f.quantity) as bigint) as units, cast(count(distinct f.order_id) as bigint) as orders
from fact_order_item f join dim_date d on f.order_date_key = d.date_key
join dim_product p on f.product_key = p.product_key
group by 1, 2, 3, 4
"""

BASKET_SIZE_MIX_SQL = MART_SQL + """
, per_order as (select order_id, count(distinct product_key) as basket_size, sum(extended_price) as revenue
                from fact_order_item group by 1)
select cast(basket_size as bigint) as basket_size, cast(count(*) as bigint) as orders,
       cast(sum(revenue) as decimal(38,2)) as revenue
from per_order group by 1
"""


def lines_by_source_ids(mart: Mart) -> DataFrame:
    """Every fact row with the shop's own ids in place of surrogate keys."""
    rows = mart["fact_order_item"]
    for table, key, source_id in (
        ("dim_product", "product_key", "product_id"), ("dim_customer", "customer_key", "customer_id"),
        ("dim_shipper", "shipper_key", "shipper_id"), ("dim_order_status", "status_key", "order_status_id"),
    ):
        rows = rows.join(mart[table].select(key, source_id), key)
    return rows.select(
        "order_id", "product_id", "customer_id", "shipper_id", "order_status_id",
        "order_date_key", "quantity", "unit_price", "extended_price",
    )
