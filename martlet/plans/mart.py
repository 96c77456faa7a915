"""Building the whole mart from delivered tables, and storing it.

``build_mart`` applies every delivery in one pass (see ``dimensions`` and
``facts``), which is how reports get the mart from the raw tables. The result
is the same as loading the batches one after another with ``plans.store``;
the tests check that the two agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.dates import calendar
from martlet.plans import dimensions as dims
from martlet.plans.facts import fact_all
from martlet.schemas import MART, columns
from martlet.session import fresh_path, in_parallel
from martlet.sources.tables import batch_ids


class Mart(dict):
    """Mart tables by name. Merged tables keep their ``load_batch`` column;
    ``public(name)`` gives the table with its documented columns only."""

    def public(self, name: str) -> DataFrame:
        return self[name].select(*columns(name))


def build_mart(spark: SparkSession, raw: dict[str, DataFrame], batches: list[int] | None = None) -> Mart:
    """The mart after applying every delivered batch in ascending order."""
    batches = batches or batch_ids(raw)
    mart = Mart()
    mart["dim_date"] = calendar(spark)
    # The dimensions are independent of each other; their numbering runs concurrently.
    mart.update(
        in_parallel(
            {
                "dim_product": lambda: dims.dim_product_all(raw),
                "dim_customer": lambda: dims.dim_customer_all(raw),
                "dim_shipper": lambda: dims.dim_shipper_all(raw, batches),
                "dim_order_status": lambda: dims.dim_order_status_all(raw, batches),
            }
        )
    )
    mart["fact_order_item"] = fact_all(raw, mart)
    return mart


def save_mart(spark: SparkSession, mart: Mart, path: str | None = None) -> Mart:
    """Write every mart table under ``path`` and return the stored copies."""
    path = path or fresh_path(spark, "mart")

    def writer(name: str):
        return lambda: mart[name].write.parquet(f"{path}/{name}")

    in_parallel({name: writer(name) for name in mart})
    return load_mart(spark, path)


def load_mart(spark: SparkSession, path: str) -> Mart:
    mart = Mart()
    for name in MART:
        mart[name] = spark.read.parquet(f"{path}/{name}")
    return mart


# Reference SQL (DuckDB dialect) computing the same mart from the delivered
# tables registered as views by name. It states the merge rules directly:
# a row enters with the first batch that offers its key, keys follow
# (entry batch, rank within the batch), and a fact pair is inserted by the
# first batch whose source holds it. Reports' reference SQL builds on it.
MART_SQL = """
with batches as (
  select distinct batch_id from (
    select batch_id from order_headers union all select batch_id from order_items
    union all select batch_id from payments union all select batch_id from customers
    union all select batch_id from addresses union all select batch_id from products
    union all select batch_id from product_categories union all select batch_id from customer_wishlist
  ) where batch_id is not null
),
first_batch as (select min(batch_id) as b from batches),
prod_cand as (
  select p.product_id, p.sku, p.name, p.description, p.base_price, p.created_at,
         c.category_id, c.name as category_name, c.description as category_description, p.batch_id
  from products p
  join product_categories pc on p.product_id = pc.product_id and p.batch_id = pc.batch_id
  join categories c on pc.category_id = c.category_id
),
prod_best as (
  select * from (
    select *, row_number() over (partition by product_id order by batch_id, category_id,
      sku nulls first, name nulls first, description nulls first, base_price nulls first,
      created_at nulls first) as rn
    from prod_cand) where rn = 1
),
dim_product as (
  select row_number() over (order by batch_id, product_id) as product_key, product_id, sku, name,
         description, base_price, created_at, category_id, category_name, category_description,
         batch_id as load_batch
  from prod_best
),
cust_cand as (
  select cu.customer_id, cu.first_name, cu.last_name, cu.email, cu.phone, cu.date_joined as join_date,
         a.address_id as default_address_id, a.city as default_city, a.state as default_state,
         a.country as default_country, a.postal_code as default_postal_code, cu.batch_id
  from customers cu
  left join addresses a
    on a.customer_id = cu.customer_id and a.batch_id = cu.batch_id and a.is_default = true
),
cust_best as (
  select * from (
    select *, row_number() over (
      partition by customer_id, case when customer_id is null then batch_id end
      order by batch_id, default_address_id nulls last, first_name nulls first, last_name nulls first,
               email nulls first, phone nulls first, join_date nulls first) as rn
    from cust_cand) where rn = 1
),
dim_customer as (
  select row_number() over (order by batch_id, customer_id nulls last) as customer_key, customer_id,
         first_name, last_name, email, phone, join_date, default_address_id, default_city,
         default_state, default_country, default_postal_code, batch_id as load_batch
  from cust_best
),
ship_rows as (
  select s.*, b.batch_id as load_batch from shippers s, batches b
  where b.batch_id = (select b from first_batch) or s.shipper_id is null
),
dim_shipper as (
  select row_number() over (order by load_batch, shipper_id nulls last, name nulls first,
           phone nulls first, tracking_url_template nulls first) as shipper_key,
         shipper_id, name, phone, tracking_url_template, load_batch
  from ship_rows
),
status_rows as (
  select s.*, b.batch_id as load_batch from order_statuses s, batches b
  where b.batch_id = (select b from first_batch) or s.order_status_id is null
),
dim_order_status as (
  select row_number() over (order by load_batch, order_status_id nulls last, status_name nulls first,
           description nulls first) as status_key,
         order_status_id, status_name, description, load_batch
  from status_rows
),
fact_src as (
  select h.order_id, dp.product_key, dc.customer_key, ds.shipper_key, dst.status_key,
         cast(strftime(h.order_date, '%Y%m%d') as bigint) as order_date_key,
         i.quantity, i.unit_price, cast(i.quantity * i.unit_price as decimal(12,2)) as extended_price,
         h.batch_id
  from order_headers h
  join order_items i on h.order_id = i.order_id and h.batch_id = i.batch_id
  join dim_product dp on dp.product_id = i.product_id and dp.load_batch <= h.batch_id
  join dim_customer dc on dc.customer_id = h.customer_id and dc.load_batch <= h.batch_id
  join dim_shipper ds on ds.shipper_id = h.shipper_id and ds.load_batch <= h.batch_id
  join dim_order_status dst on dst.order_status_id = h.order_status_id and dst.load_batch <= h.batch_id
),
fact_new as (
  select * from (
    select *, min(batch_id) over (partition by order_id, product_key) as first_seen from fact_src
  ) where batch_id = first_seen
),
fact_order_item as (
  select row_number() over (order by batch_id, order_id, product_key, quantity nulls first,
           unit_price nulls first, customer_key, shipper_key, status_key, order_date_key nulls first)
           as order_item_key,
         order_id, product_key, customer_key, shipper_key, status_key, order_date_key, quantity,
         unit_price, extended_price, batch_id as load_batch
  from fact_new
),
dim_date as (
  select cast(strftime(d, '%Y%m%d') as bigint) as date_key, d as actual_date,
         strftime(d, '%a') as day_name, dayofmonth(d) as day_of_month, weekofyear(d) as week,
         month(d) as month, quarter(d) as quarter, year(d) as year, isodow(d) in (6, 7) as is_weekend
  from (select cast(date '2020-01-01' + cast(i as integer) as date) as d from range(3653) t(i))
)
"""

DIM_PRODUCT_SQL = MART_SQL + """
select product_key, product_id, sku, name, description, base_price, created_at, category_id,
       category_name, category_description from dim_product
"""

DIM_CUSTOMER_SQL = MART_SQL + """
select customer_key, customer_id, first_name, last_name, email, phone, join_date, default_address_id,
       default_city, default_state, default_country, default_postal_code from dim_customer
"""

DIM_SHIPPER_SQL = MART_SQL + """
select shipper_key, shipper_id, name, phone, tracking_url_template from dim_shipper
"""

DIM_ORDER_STATUS_SQL = MART_SQL + """
select status_key, order_status_id, status_name, description from dim_order_status
"""

FACT_ORDER_ITEM_SQL = MART_SQL + """
select order_item_key, order_id, product_key, customer_key, shipper_key, status_key, order_date_key,
       quantity, unit_price, extended_price from fact_order_item
"""
