"""Runnable jobs: each takes a session and the folder holding the landing feeds.

Every function here reads the nine raw feeds (``<folder>/<feed>.parquet``),
builds what it needs lazily and returns a DataFrame; jobs that write tables put
them in a fresh folder under the cluster's shared folder (see
``estrela.session.shared_dir``). Clock parameters are pinned so reruns repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions.calendar import WAREHOUSE_AS_OF
from estrela.operators import dimensions as dims
from estrela.operators import facts, reports
from estrela.operators.snapshot import current_master_snapshot as snapshot_of_feeds
from estrela.operators.typing import typed_customers, typed_deliveries, typed_items, typed_orders
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import read_feed, read_feeds

# Pinned clocks: the warehouse's reference date, the presentation layer's
# "today" (the day after the last load) and the load timestamp.
AS_OF = WAREHOUSE_AS_OF
TODAY = dt.date(2025, 4, 1)
LOAD_TS = dt.datetime(2025, 4, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The warehouse star over the feeds in ``feed_dir``, with the pinned clocks."""
    return Warehouse.from_dir(spark, feed_dir, as_of=AS_OF, load_ts=LOAD_TS)


def report_warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    """Warehouse for reports that publish natural keys only.

    Customers and products are keyed by their ids instead of dense surrogate
    keys; every join and every reported value is the same, and two numbering
    passes are saved.
    """
    return Warehouse.from_dir(spark, feed_dir, as_of=AS_OF, load_ts=LOAD_TS, dense_keys=False)


# feeds -----------------------------------------------------------------------

def current_master_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current row per integer key of each re-sent feed: the latest batch wins."""
    return snapshot_of_feeds(read_feeds(spark, feed_dir))


def typed_orders_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order headers cleansed and typed; rows without an integer order id are dropped."""
    return typed_orders(read_feed(spark, feed_dir, "pedidos"))


def typed_items_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines cleansed and typed; lines without integer order and product ids are dropped."""
    return typed_items(read_feed(spark, feed_dir, "itens_pedidos"))


def typed_deliveries_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deliveries cleansed and typed with normalised carrier names."""
    return typed_deliveries(read_feed(spark, feed_dir, "entregas"))


def typed_customers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers cleansed and typed: upper-cased name, birth date, sex only M or F."""
    return typed_customers(read_feed(spark, feed_dir, "clientes"))


# dimensions ------------------------------------------------------------------

def dim_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """City dimension with regions and dense keys by city id."""
    return warehouse(spark, feed_dir).dim_city


def dim_carrier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carrier dimension with the unknown member pinned to key 1."""
    return warehouse(spark, feed_dir).dim_carrier


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension with parsed list prices and dense keys."""
    return warehouse(spark, feed_dir).dim_product


def dim_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store dimension; stores of unknown cities are dropped."""
    return warehouse(spark, feed_dir).dim_store


def dim_seller(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seller dimension with sentence-case names; sellers of unknown stores are dropped."""
    return warehouse(spark, feed_dir).dim_seller


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer dimension with age, age band and city key at the reference date."""
    return warehouse(spark, feed_dir).dim_customer


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar dimension over every observed order and delivery date."""
    return warehouse(spark, feed_dir).dim_date


def customer_age(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Completed age and age band of every current customer at the reference date."""
    w = warehouse(spark, feed_dir)
    return dims.customer_age(w.current("clientes"), AS_OF)


# fact ------------------------------------------------------------------------

def order_quantity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Total quantity per order, the base of freight shares."""
    return facts.order_quantity(report_warehouse(spark, feed_dir).items)


def line_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gross, discount and net of every typed line, each rounded on its own."""
    return facts.line_amounts(report_warehouse(spark, feed_dir).items)


def order_line_base(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed lines of current orders, once per delivery, with the order's total quantity."""
    return report_warehouse(spark, feed_dir).order_line_base


def freight_allocation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each delivery's freight shared over the order's lines by quantity."""
    return facts.freight_allocation(report_warehouse(spark, feed_dir).order_line_base)


def delivery_lead_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days from order to delivery for every delivery of a current order."""
    w = report_warehouse(spark, feed_dir)
    return facts.delivery_lead_time(w.orders, w.deliveries)


def carrier_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carrier key of every delivery row; missing and blank names take the unknown member."""
    w = report_warehouse(spark, feed_dir)
    return facts.carrier_lookup(w.deliveries, w.dim_carrier)


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The numbered sales fact with every surrogate key."""
    return warehouse(spark, feed_dir).fact_sales


# reports ---------------------------------------------------------------------

def sales_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Total gross, discount, net and freight of the fact and its mean lead time."""
    # The KPIs depend on no surrogate key, so they read the unnumbered fact rows.
    return reports.sales_kpis(report_warehouse(spark, feed_dir).fact_wide)


def dimension_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row count of each of the eight warehouse dimensions."""
    return reports.table_counts(report_warehouse(spark, feed_dir).dimensions())


def sales_by_month_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per order month and customer region."""
    w = report_warehouse(spark, feed_dir)
    return reports.sales_by_month_region(w.fact_with(order_date=True, city=True, fact=w.fact_wide))


def sales_by_store_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net sales and freight per store and order month."""
    w = report_warehouse(spark, feed_dir)
    f = w.fact_with(order_date=True, fact=w.fact_wide.drop("id_loja"), store=True)
    return reports.sales_by_store_month(f)


def top_products_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Five best-selling products per category."""
    w = report_warehouse(spark, feed_dir)
    return reports.top_products_by_category(w.fact_with(product=True, fact=w.fact_wide.drop("id_produto")))


def top_customers_by_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Three biggest customers per customer city."""
    w = report_warehouse(spark, feed_dir)
    return reports.top_customers_by_city(w.fact_with(city=True, fact=w.fact_wide))


def seller_ranking_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sellers ranked by net sales inside their store, with their share."""
    w = report_warehouse(spark, feed_dir)
    f = w.fact_with(seller=True, store=True, fact=w.fact_wide.drop("id_loja"))
    return reports.seller_ranking_by_store(f)


def weekday_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per day of the week, weekend flagged."""
    w = report_warehouse(spark, feed_dir)
    return reports.weekday_sales(w.fact_with(order_date=True, fact=w.fact_wide.drop("data_pedido")))


def daily_sales_running_total(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net sales per order date with the running total of its year."""
    w = report_warehouse(spark, feed_dir)
    return reports.daily_sales_running_total(w.fact_with(order_date=True, fact=w.fact_wide.drop("data_pedido")))


def age_band_sales_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net sales, customers and rows per age band and sex."""
    w = report_warehouse(spark, feed_dir)
    f = w.fact_with(customer=True, fact=w.fact_wide.drop("id_cliente"))
    return reports.age_band_sales_mix(f, w.dim_age_band)


def customer_rfm(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the reference date."""
    return reports.customer_rfm(report_warehouse(spark, feed_dir).fact_wide, AS_OF)


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    return reports.cohort_retention(report_warehouse(spark, feed_dir).fact_wide)


# data quality ----------------------------------------------------------------

def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Integer keys repeated within a feed, with versions and batches."""
    from estrela.operators import quality
    return quality.check_unique(read_feeds(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References between feeds that point at no row."""
    from estrela.operators import quality
    return quality.check_foreign_keys(read_feeds(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULLs in the required columns of the warehouse tables."""
    from estrela.operators import quality
    from estrela.plans.rebuild import REQUIRED_COLUMNS
    w = report_warehouse(spark, feed_dir)
    tables = {**w.dimensions(), "fato_vendas": w.fact_wide}
    return quality.check_not_null(tables, REQUIRED_COLUMNS)


def check_lengths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values over the declared widths in both warehouses."""
    from estrela.operators import quality
    from estrela.plans.presentation import PresentationLayer
    from estrela.plans.rebuild import PRESENTATION_WIDTHS, WAREHOUSE_WIDTHS
    w = report_warehouse(spark, feed_dir)
    layer = PresentationLayer(spark, w.feeds, TODAY)
    tables = {**w.dimensions(), **layer.dimensions_from_empty()}
    return quality.check_lengths(tables, {**WAREHOUSE_WIDTHS, **PRESENTATION_WIDTHS})


def feed_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Data-quality scorecard of every feed column."""
    from estrela.operators import quality
    return quality.feed_column_profile(read_feeds(spark, feed_dir))


def exact_duplicate_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows delivered more than once with identical content, per feed."""
    from estrela.operators import quality
    return quality.exact_duplicate_rows(read_feeds(spark, feed_dir))


def feed_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rejected feed rows with the first validation rule they break, as written to a quarantine table per feed."""
    from estrela.plans.validated import quarantine_feeds
    from estrela.session import job_dir
    return quarantine_feeds(read_feeds(spark, feed_dir), job_dir(spark, "quarantine"))[1]


def late_arrivals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per feed and days between business date and load date."""
    from estrela.operators import quality
    return quality.late_arrivals(read_feeds(spark, feed_dir))


def order_total_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current orders whose stated total differs from the net of their lines."""
    from estrela.operators import quality
    w = report_warehouse(spark, feed_dir)
    return quality.order_total_mismatch(w.orders, facts.line_amounts(w.items))


def freight_share_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each delivery's freight against the shares allocated and those in the fact."""
    from estrela.operators import quality
    w = report_warehouse(spark, feed_dir)
    return quality.freight_share_gap(w.deliveries, w.order_line_base,
                                     facts.freight_allocation(w.order_line_base), w.fact_wide)


def multi_delivery_inflation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders whose several deliveries repeat their lines in the fact."""
    from estrela.operators import quality
    w = report_warehouse(spark, feed_dir)
    return quality.multi_delivery_inflation(w.fact_wide, w.deliveries)


def padded_id_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ids written in several text forms, per id column."""
    from estrela.operators import quality
    return quality.padded_id_conflicts(read_feeds(spark, feed_dir))


# presentation layer ----------------------------------------------------------

def presentation(spark: SparkSession, feed_dir: str):
    """The presentation layer over the feeds in ``feed_dir``, with the pinned "today"."""
    from estrela.plans.presentation import PresentationLayer
    return PresentationLayer(spark, read_feeds(spark, feed_dir), TODAY)


def upsert_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation customer dimension upserted from empty."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_CLIENTE"]


def upsert_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation city dimension keyed by the raw city id text."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_CIDADE"]


def upsert_manager(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation manager dimension keyed by the raw manager id."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_GERENTE"]


def upsert_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation store dimension with the raw city id text."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_LOJA"]


def upsert_seller(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation seller dimension with the manager text of its store."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_VENDEDOR"]


def upsert_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation product dimension with raw name, brand and category."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_PRODUTO"]


def upsert_carrier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every raw carrier name with its key and load status; only 'ok' names enter the dimension."""
    return presentation(spark, feed_dir).carriers


def upsert_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation calendar over observed order and delivery dates."""
    return presentation(spark, feed_dir).dimensions_from_empty()["DIM_TEMPO"]


def age_group_bucket(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation age group of every current customer."""
    from estrela.operators import upsert
    return upsert.age_group_bucket(presentation(spark, feed_dir).raw, TODAY)


def fact_sales_natural(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Presentation sales fact on natural keys."""
    return presentation(spark, feed_dir).fact


def presentation_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer, product, store, city and sales counts of the presentation layer."""
    return presentation(spark, feed_dir).counts()


def presentation_upsert_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the presentation load into a fresh folder under the shared folder."""
    from estrela.plans.presentation import load_presentation
    from estrela.session import job_dir
    return load_presentation(spark, read_feeds(spark, feed_dir), job_dir(spark, "presentation"), TODAY)


def warehouse_full_rebuild(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the nine warehouse tables in a fresh folder and return their row counts."""
    from estrela.plans.rebuild import rebuild_counts
    from estrela.session import job_dir
    return rebuild_counts(spark, warehouse(spark, feed_dir), job_dir(spark, "warehouse"))


def validated_warehouse_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the nine warehouse tables from valid rows only; returns published and set-aside rows per table."""
    from estrela.plans.validated import load_validated
    from estrela.session import job_dir
    return load_validated(spark, warehouse(spark, feed_dir), job_dir(spark, "validated-warehouse"))


# analytics -------------------------------------------------------------------

def _lead(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lead times of deliveries of current orders with their carrier names."""
    from estrela.operators import analytics
    w = report_warehouse(spark, feed_dir)
    return analytics.lead_times_by_carrier(w.orders, w.deliveries)


def carrier_lead_time_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lead-time volume, mean, extremes, median and early deliveries per carrier."""
    from estrela.operators import analytics
    return analytics.carrier_lead_time_stats(_lead(spark, feed_dir))


def approx_lead_time_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lead-time percentiles per carrier from a quantile sketch."""
    from estrela.operators import approx
    return approx.approx_lead_time_quantiles(_lead(spark, feed_dir))


def approx_distinct_customers_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    from estrela.operators import approx
    return approx.approx_distinct_customers_by_month(report_warehouse(spark, feed_dir).orders)


def heavy_hitter_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The products in the most order lines."""
    from estrela.operators import approx
    return approx.heavy_hitter_products(report_warehouse(spark, feed_dir).items)


def price_deviation_from_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Charged prices against each product's list price."""
    from estrela.operators import analytics
    w = report_warehouse(spark, feed_dir)
    return analytics.price_deviation_from_list(w.items, w.dim_product)


def basket_pair_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product pairs bought together in at least twenty orders."""
    from estrela.operators import analytics
    w = report_warehouse(spark, feed_dir)
    return analytics.basket_pair_counts(w.items, w.orders, w.dim_product)


def lead_time_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predicted lead times for orders from 2024-10-01 on."""
    from estrela.operators import learning
    w = report_warehouse(spark, feed_dir)
    lead = w.deliveries.join(w.orders.select("id_pedido", "id_cliente", "data_pedido").hint("merge"), "id_pedido").withColumn(
        "prazo_entrega_dias", facts.lead_time_days())
    regions = w.customers_typed.select("id_cliente", "id_cidade").join(
        F.broadcast(w.dim_city.select("id_cidade", "regiao")), "id_cidade", "left").drop("id_cidade")
    return learning.lead_time_model(learning.lead_time_examples(lead, w.dim_carrier, regions))


def customer_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """K-means segments of customers on recency, frequency and value."""
    from estrela.operators import learning
    return learning.customer_segments(customer_rfm(spark, feed_dir))


def weekly_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Next four weeks' units per product."""
    from estrela.operators import learning
    w = report_warehouse(spark, feed_dir)
    return learning.weekly_demand_forecast(learning.weekly_units(w.items, w.orders, w.dim_product))


# loads -----------------------------------------------------------------------

BACKFILL_FIRST_MONTH = "2023-11"
BACKFILL_LAST_MONTH = "2024-02"


def fact_backfill_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the fact by order month, backfill a month range, return the stored fact."""
    from estrela.plans.backfill import backfill_months, read_stored_fact, store_fact
    from estrela.session import job_dir
    w = Warehouse.from_dir(spark, feed_dir, as_of=AS_OF, load_ts=LOAD_TS, dense_keys=False)
    path = job_dir(spark, "fact-by-month")
    store_fact(w.fact_natural, path)
    backfill_months(w, path, BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH)
    return read_stored_fact(spark, path)


def incremental_batch_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the fact batch by batch, each with its own commit; return the final fact."""
    from estrela.plans.incremental import IncrementalLoad
    from estrela.session import job_dir
    load = IncrementalLoad(spark, read_feeds(spark, feed_dir), job_dir(spark, "incremental"))
    load.run()
    return load.fact()


def staging_truncate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of the landing tables before and after the opt-in truncate (off by default)."""
    from estrela.plans.staging import staging_truncate as truncate
    from estrela.sources.feeds import WAREHOUSE_FEEDS, feed_path
    return truncate(spark, {f: feed_path(feed_dir, f) for f in WAREHOUSE_FEEDS}, enabled=False)


def carrier_monthly_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carrier cost and speed per order month, from the natural-key fact."""
    return reports.carrier_monthly_performance(report_warehouse(spark, feed_dir).fact_natural)


def customer_city_moves(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers whose re-sent rows moved them to another city, per change."""
    from estrela.operators import quality
    return quality.customer_city_moves(read_feed(spark, feed_dir, "clientes"))


def seller_store_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stores each seller was recorded in across batches, in order."""
    from estrela.operators import quality
    return quality.seller_store_history(read_feed(spark, feed_dir, "vendedores"))


def presentation_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References of the presentation fact that no dimension row answers."""
    from estrela.plans.presentation import orphan_report
    return orphan_report(presentation(spark, feed_dir))


def history_warehouse_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the versions of customers, products and sellers; return the sales as their order dates saw them."""
    from estrela.plans.history import load_history
    from estrela.session import job_dir
    return load_history(spark, report_warehouse(spark, feed_dir), job_dir(spark, "history"))


def duplicate_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers who are probably registered under several ids, with their common id."""
    from estrela.operators import identity
    return identity.duplicate_customers(report_warehouse(spark, feed_dir).customers_typed)


def sales_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order month's net sales as known at every month-end closing."""
    from estrela.operators import restatements
    return restatements.sales_restatements(read_feeds(spark, feed_dir))


def sales_line_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order lines by load and outcome: loaded, incomplete or lost, and why."""
    from estrela.plans.reconciliation import reconcile_lines
    from estrela.session import job_dir
    return reconcile_lines(report_warehouse(spark, feed_dir), job_dir(spark, "line-outcomes"))


def lasting_key_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the star with keys that last over later loads; return the register of keys."""
    from estrela.plans.lasting_keys import load_with_lasting_keys
    from estrela.session import job_dir
    return load_with_lasting_keys(spark, report_warehouse(spark, feed_dir), job_dir(spark, "lasting-keys"))


def order_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store orders, lines and deliveries by order id; return each order once with its sums."""
    from estrela.operators.order_fact import order_fact as join_orders
    from estrela.operators.order_fact import store_by_order
    from estrela.session import job_dir
    w, folder = report_warehouse(spark, feed_dir), job_dir(spark, "by-order")
    run = folder.rsplit("-", 1)[1]
    return join_orders(*[store_by_order(rows, f"{name}_{run}", f"{folder}/{name}") for name, rows in
                         (("orders", w.orders), ("order_lines", w.items), ("order_deliveries", w.deliveries))])


def sales_report_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keep the monthly sales report current batch by batch; return every figure that a batch changed."""
    from estrela.plans.report_refresh import refresh_report
    from estrela.session import job_dir
    return refresh_report(spark, read_feeds(spark, feed_dir), job_dir(spark, "sales-report"))


def order_state_compaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store a state per order and batch, shrink the store to the latest ones, and return them in figures."""
    from estrela.plans.order_states import OrderStates
    from estrela.session import job_dir
    states = OrderStates(spark, job_dir(spark, "order-states"))
    states.load(read_feeds(spark, feed_dir, ["pedidos", "itens_pedidos", "entregas"]))
    states.compact()
    return states.summary()
