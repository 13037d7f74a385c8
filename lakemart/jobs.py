"""Runnable jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet
tables (``order_feed``, ``customer_feed``, ``product_catalog``,
``order_extract``, ``ingestion_config``) and returns the job's result as a
DataFrame. Silver, gold and audit tables are written to the lake that the setting
``spark.lakemart.lake`` names and replaced by the next run; without the setting, and for
intermediate tables, to a fresh folder under the session's ``spark.checkpoint.dir``. Fixed run parameters (``as_of`` times,
cut-offs, the customer of the sales listing) are module constants.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart import tables
from lakemart.functions import money
from lakemart.functions.hashing import with_row_hash
from lakemart.operators import audit, books, history, merge, metrics, model, persons, quality, returns, serving, stock
from lakemart.operators.dedup import latest_per_key
from lakemart.plans import gold as gold_plan
from lakemart.plans import ingest as ingest_plan
from lakemart.plans import silver as silver_plan
from lakemart.plans import warehouse, withdrawal
from lakemart.session import lake_folder, run_folder
from lakemart.sources import extract, layout, readers, writers
from lakemart.schemas import AUDIT_COLUMNS, CUSTOMER_COLUMNS, FACT_COLUMNS, FACT_SALES

# Run parameters; times are UTC instants whatever the session time zone.
UTC = timezone.utc
AS_OF = datetime(2025, 7, 2, 6, 0, 0, tzinfo=UTC)                 # as_of of single-run jobs
FIRST_RUN = datetime(2025, 7, 2, 6, 0, 0, tzinfo=UTC)             # t1 of two-run jobs
SECOND_RUN = datetime(2025, 7, 3, 6, 0, 0, tzinfo=UTC)            # t2 of two-run jobs
CUSTOMER_SPLIT = datetime(2024, 1, 1, tzinfo=UTC)                 # first customer delivery: rows landed before
ORDER_SPLIT = datetime(2024, 7, 1, tzinfo=UTC)                    # first order delivery / KPI cut-off
SNAPSHOT_MOMENT = datetime(2024, 6, 30, 23, 59, 59, tzinfo=UTC)   # moment of the customer snapshot
KPI_RANGE = ("2024-01-01", "2024-01-31")              # stored KPI date range served
PER_ORDER_RANGE = ("2024-01-01", "2024-03-31")        # per-order KPI date range
LISTED_CUSTOMER = "CUST-0000000001"                   # customer of the sales listing
PAGE, PAGE_SIZE = 3, 50
TOP_N = 10
FORECAST_FROM = date(2024, 10, 1)                      # first month of the demand forecast
BATCH_ID = "9000000001"

LOG = logging.getLogger(__name__)


def _orders(spark, folder):
    return tables.landed(spark, folder, "order_feed")


def _customers(spark, folder):
    return tables.landed(spark, folder, "customer_feed")


def _catalog(spark, folder):
    return tables.landed(spark, folder, "product_catalog")


def _extract(spark, folder):
    return tables.landed(spark, folder, "order_extract")


def _silver(spark, folder):
    return model.silver_orders(_orders(spark, folder))


def _fact(spark, folder):
    return model.fact_sales(_silver(spark, folder))


def _history(spark, folder):
    return merge.replay_history(_customers(spark, folder), ["customer_id"])


def _current_customers(spark, folder):
    """The latest delivered record of every customer: the open versions of the history, without its past."""
    return latest_per_key(quality.drop_null_keys(_customers(spark, folder), ["customer_id"]), ["customer_id"])


def _dim_customer(spark, folder):
    return model.dim_customer(_current_customers(spark, folder))


def _dim_product(spark, folder):
    return model.dim_product(_catalog(spark, folder))


def _dim_date(spark, folder):
    return model.dim_date(_fact(spark, folder))


def _clean_customers(df: DataFrame) -> DataFrame:
    return quality.clean(df, ["customer_id"])


def _clean_orders(df: DataFrame) -> DataFrame:
    return quality.clean(df, ["transaction_id"])


# ---------------------------------------------------------------- bronze

def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion sources to run: configuration rows whose is_active is 1."""
    return ingest_plan.active_sources(tables.landed(spark, folder, "ingestion_config"))


def stamp_audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """order_feed's business columns re-read from its file and stamped with the run's audit columns."""
    raw = _orders(spark, folder).drop(*AUDIT_COLUMNS)
    return readers.stamp_audit_columns(raw, AS_OF, BATCH_ID)


def typed_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The order extract with strictly typed numbers; fails on any blank or malformed number."""
    return extract.typed_extract(_extract(spark, folder))


def order_extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows refused by strict typing, written to a quarantine table and read back."""
    path = run_folder(spark, "quarantine") + "/order_extract_rejects"
    extract.extract_rejects(_extract(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The typed extract with the source's corrected rows in place of unreadable ones; rows nothing
    replaces go to quarantine."""
    loaded, unread = extract.repair_extract(_extract(spark, folder), tables.landed(spark, folder, "extract_resend"))
    quarantine, typed = lake_folder(spark, "quarantine"), lake_folder(spark, "silver")
    tables.replace(spark, unread, f"{quarantine}/order_extract")
    tables.replace(spark, loaded, f"{typed}/order_extract")
    return tables.read(spark, f"{typed}/order_extract")


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid extract rows mapped to the nine fact columns with their stored revenue."""
    return extract.conform_orders(_extract(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Extract orders whose stored gross or net disagrees with the recomputed booking."""
    return extract.revenue_reconciliation(_extract(spark, folder))


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Extract orders with customer and product descriptions ('' where a lookup misses)."""
    customers = latest_per_key(_customers(spark, folder).where(F.col("customer_id").isNotNull()), ["customer_id"])
    products = latest_per_key(_catalog(spark, folder), ["product_id"])
    return serving.enrich_orders(_extract(spark, folder), customers, products)


def profile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the landed deliveries month by month: nulls, different and new values."""
    names = ("order_feed", "customer_feed", "product_catalog", "return_feed", "stock_levels")
    return audit.profile_months({name: tables.landed(spark, folder, name) for name in names})


# ---------------------------------------------------------------- silver

def dedup_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of each order line (null key counting as one key)."""
    return latest_per_key(_orders(spark, folder), ["transaction_id"])


def dedup_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered record of each customer (null key counting as one key)."""
    return latest_per_key(_customers(spark, folder), ["customer_id"])


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """order_feed rows whose order_id and transaction_id are both present."""
    return quality.drop_null_keys(_orders(spark, folder), ["order_id", "transaction_id"])


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """customer_feed with the change-detection hash of its business columns."""
    return with_row_hash(_customers(spark, folder))


def scd1_merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions after loading the first order delivery and upserting the second."""
    feed = _orders(spark, folder)
    early = F.col("_ingestion_timestamp").isNull() | (F.col("_ingestion_timestamp") < F.lit(ORDER_SPLIT))
    path = run_folder(spark, "silver") + "/transactions"
    tables.replace(spark, merge.scd1_merge(None, _clean_orders(feed.where(early)), ["transaction_id"]), path)
    merged = merge.scd1_merge(tables.read(spark, path), _clean_orders(feed.where(~early)), ["transaction_id"])
    tables.replace(spark, merged, path)
    return tables.read(spark, path)


def _customer_deliveries(spark, folder):
    feed = _customers(spark, folder)
    early = F.col("_ingestion_timestamp") < F.lit(CUSTOMER_SPLIT)
    return _clean_customers(feed.where(early)), _clean_customers(feed.where(~early | F.col("_ingestion_timestamp").isNull()))


def scd1_merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 silver customers after the first delivery and an upsert of the rest."""
    d1, d2 = _customer_deliveries(spark, folder)
    path = run_folder(spark, "silver") + "/customers"
    tables.replace(spark, merge.scd1_merge(None, d1, ["customer_id"]), path)
    tables.replace(spark, merge.scd1_merge(tables.read(spark, path), d2, ["customer_id"]), path)
    return tables.read(spark, path)


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The type 2 customer history created from the first delivery, every row open from as_of."""
    d1, _ = _customer_deliveries(spark, folder)
    path = run_folder(spark, "silver") + "/customer_history"
    tables.replace(spark, merge.scd2_initial_load(d1, FIRST_RUN), path)
    return tables.read(spark, path)


def _scd2_two_runs(spark, folder, insert_changed):
    d1, d2 = _customer_deliveries(spark, folder)
    path = run_folder(spark, "silver") + "/customer_history"
    tables.replace(spark, merge.scd2_initial_load(d1, FIRST_RUN), path)
    merged = merge.scd2_merge(tables.read(spark, path), d2, ["customer_id"], SECOND_RUN,
                              compare=CUSTOMER_COLUMNS[1:], insert_changed=insert_changed)
    tables.replace(spark, merged, path)
    return tables.read(spark, path)


def scd2_merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer history after merging the second delivery: changed rows closed and reopened."""
    return _scd2_two_runs(spark, folder, insert_changed=True)


def scd2_merge_close_only(spark: SparkSession, folder: str) -> DataFrame:
    """The customer history after a close-only merge: changed rows closed, successors deferred."""
    return _scd2_two_runs(spark, folder, insert_changed=False)


def build_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions built from all of bronze order_feed (type 1 on transaction_id)."""
    path = lake_folder(spark, "silver") + "/transactions"
    counts = silver_plan.build_silver(spark, _orders(spark, folder), path, ["transaction_id"], "1")
    LOG.info("silver transactions, row counts: %s", counts)
    return tables.read(spark, path)


def build_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customer history after two type 2 runs over the same bronze."""
    path = run_folder(spark, "silver") + "/customer_history"
    for as_of in (FIRST_RUN, SECOND_RUN):
        silver_plan.build_silver(spark, _customers(spark, folder), path, ["customer_id"], "2", as_of=as_of)
    return tables.read(spark, path)


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions after the largest landed batch was taken back from bronze, silver and gold."""
    feed, lake = _orders(spark, folder), run_folder(spark, "lake")
    withdrawal.build_order_tables(spark, feed, lake, FIRST_RUN)
    largest = feed.groupBy("_batch_id").count().orderBy(F.desc("count"), "_batch_id").first()
    if largest is not None:
        withdrawal.withdraw_batch(spark, lake, largest["_batch_id"], SECOND_RUN)
    return tables.read(spark, f"{lake}/silver/transactions")


def replay_customer_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The full type 2 customer history, every delivery merged in landing order."""
    return _history(spark, folder)


def customer_snapshot_asof(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension as it stood at the snapshot moment."""
    return history.snapshot_asof(_history(spark, folder), SNAPSHOT_MOMENT)


def segment_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between segments across successive history versions."""
    return history.segment_migrations(_history(spark, folder))


def customer_revenue_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the segment each customer had on the day of the sale."""
    sales = _silver(spark, folder).select("customer_id", "date", money.net_revenue().alias("net"))
    return history.revenue_by_segment_asof(sales, _history(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing batch: repeated rows, redelivered and null keys."""
    return audit.duplicate_delivery_report(_orders(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date: order lines first landed more than a week after the sale."""
    return audit.late_arrival_report(_orders(spark, folder), 7)


# ---------------------------------------------------------------- gold

def _replace_gold(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Replace a gold table and return it as stored."""
    gold = lake_folder(spark, "gold")
    gold_plan.replace_gold(spark, gold, name, table)
    return gold_plan.read_gold(spark, gold, name)


def _served_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales fact; where the lake has none yet, it is built first."""
    gold = lake_folder(spark, "gold")
    if not gold_plan.has_gold(spark, gold, "fact_sales"):
        gold_plan.replace_gold(spark, gold, "fact_sales", _fact(spark, folder))
    return gold_plan.read_gold(spark, gold, "fact_sales")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: one row per transaction with exact gross and net revenue."""
    return _replace_gold(spark, "fact_sales", _fact(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension over the distinct dates of the silver orders."""
    return _replace_gold(spark, "dim_date", _dim_date(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: the latest delivered record of every customer."""
    return _replace_gold(spark, "dim_customer", _dim_customer(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension from the latest catalog entries."""
    return _replace_gold(spark, "dim_product", _dim_product(spark, folder))


def order_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, net and profit of every sale, booked in cents step by step."""
    return model.order_economics(_silver(spark, folder))


def ship_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's ship date from order date, ship mode and handling days."""
    return model.ship_dates(_silver(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its date, customer and product attributes."""
    # dim_date is built from this same fact, so its join is computed in place (dates=None)
    return model.star_join(_fact(spark, folder), None, _dim_customer(spark, folder), _dim_product(spark, folder))


def kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPI summary over the sales fact."""
    return _replace_gold(spark, "kpi_daily_summary", metrics.kpi_daily(_fact(spark, folder), AS_OF))


def kpi_daily_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs counted per order, first quarter of 2024, newest first."""
    return metrics.kpi_daily_per_order(_silver(spark, folder), *PER_ORDER_RANGE)


def kpi_daily_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs as the warehouse computes them from the loaded fact (revenues booked to
    cents per line), to reconcile warehouse dashboards with the lake's exact figures."""
    return metrics.kpi_daily(metrics.booked_fact(_fact(spark, folder)), AS_OF)


def kpi_booking_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Days where the warehouse's KPIs (revenues booked to cents per line) differ from the
    lake's exact KPIs, with both revenues, the difference and both discount totals."""
    fact = _fact(spark, folder)
    return metrics.kpi_booking_differences(metrics.kpi_daily(fact, AS_OF),
                                           metrics.kpi_daily(metrics.booked_fact(fact), AS_OF))


def extract_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per order from the order extract with its stored revenue figures, over the
    whole extract, newest day first (the extract's own view of daily sales)."""
    return metrics.kpi_daily_from_orders(extract.conform_orders(_extract(spark, folder)))


def kpi_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily KPIs of January 2024, newest first."""
    path = run_folder(spark, "gold") + "/kpi_daily_summary"
    metrics.kpi_daily(_fact(spark, folder), AS_OF).write.mode("overwrite").parquet(path)
    return metrics.kpi_date_range(spark.read.parquet(path), *KPI_RANGE)


def kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored KPI table after an upsert of fresh KPIs over all orders."""
    feed = _orders(spark, folder)
    early = feed.where(F.col("_ingestion_timestamp") < F.lit(ORDER_SPLIT))
    path = run_folder(spark, "gold") + "/kpi_daily_summary"
    tables.replace(spark, metrics.kpi_daily(model.fact_sales(model.silver_orders(early)), FIRST_RUN), path)
    fresh = metrics.kpi_daily(model.fact_sales(model.silver_orders(feed)), SECOND_RUN)
    tables.replace(spark, metrics.kpi_refresh(tables.read(spark, path), fresh), path)
    return tables.read(spark, path)


def late_arrival_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose KPIs changed because lines landed after the cut-off."""
    feed = _orders(spark, folder)
    before = metrics.kpi_daily(model.fact_sales(model.silver_orders(
        feed.where(F.col("_ingestion_timestamp") < F.lit(ORDER_SPLIT)))), AS_OF)
    after = metrics.kpi_daily(model.fact_sales(model.silver_orders(feed)), AS_OF)
    return metrics.kpi_restatement(before, after)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue trend in time order."""
    return metrics.monthly_revenue(_fact(spark, folder), None)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and buyers per customer segment and region."""
    return metrics.customer_segments(_fact(spark, folder), _dim_customer(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and discounts per product category and sub-category."""
    return metrics.product_performance(_fact(spark, folder), _dim_product(spark, folder))


def region_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and buyers per customer region."""
    return metrics.region_month_revenue(_fact(spark, folder), None, _dim_customer(spark, folder))


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by day of week with average revenue per trading day."""
    return metrics.weekday_revenue_profile(_fact(spark, folder), None)


def category_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Booked profit and margin per product category and sub-category."""
    lines = model.order_economics(_silver(spark, folder), keep=["product_id"])
    return metrics.category_profit(lines, _dim_product(spark, folder))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last purchase, lines, orders and net revenue."""
    return metrics.customer_purchase_summary(_silver(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month keep buying, and what they spend."""
    return metrics.cohort_retention(_fact(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return metrics.products_bought_together(_silver(spark, folder))


def settle_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Units and refund accepted for each return. Returns not accepted in full, and daily revenue after
    refunds, are stored as tables of their own."""
    fact = _served_fact(spark, folder)
    claims = latest_per_key(tables.landed(spark, folder, "return_feed").where("return_id IS NOT NULL"), ["return_id"])
    gold = lake_folder(spark, "gold")
    tables.replace(spark, returns.settle_returns(claims, fact), f"{gold}/returns")
    settled = tables.read(spark, f"{gold}/returns")
    tables.replace(spark, returns.refused_returns(settled), f"{gold}/refused_returns")
    tables.replace(spark, returns.revenue_after_refunds(fact, settled), f"{gold}/revenue_after_refunds")
    return settled.drop("returned_on")


def reconcile_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock count beside what the count before, receipts and sales leave."""
    counts = latest_per_key(tables.landed(spark, folder, "stock_levels"), ["location_id", "product_id", "counted_on"])
    return stock.reconcile_stock(counts, _fact(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected in the last quarter of 2024, beside those sold."""
    return stock.demand_forecast(_fact(spark, folder), FORECAST_FROM)


def close_months(spark: SparkSession, folder: str) -> DataFrame:
    """The books of every closed month: revenue by month of sale, later corrections in the month they land."""
    return books.close_books(spark, books.month_bookings(_orders(spark, folder)), lake_folder(spark, "gold") + "/month_books")


def merge_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every customer account; daily buyers counted by person are stored beside it."""
    gold = lake_folder(spark, "gold")
    tables.replace(spark, persons.customer_persons(tables.landed(spark, folder, "customer_contacts")), f"{gold}/customer_persons")
    found = tables.read(spark, f"{gold}/customer_persons")
    tables.replace(spark, persons.daily_buyers(_fact(spark, folder), found), f"{gold}/daily_buyers")
    return found


def approx_unique_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per day and over the whole period."""
    return metrics.approx_unique_customers_daily(_fact(spark, folder))


def approx_revenue_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line net revenue per category."""
    return metrics.approx_revenue_percentiles(_fact(spark, folder), _dim_product(spark, folder))


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rows of the listed customer."""
    return serving.sales_by_customer(_fact(spark, folder), LISTED_CUSTOMER)


def sales_page(spark: SparkSession, folder: str) -> DataFrame:
    """One page of the listed customer's sales, newest first, from the stored fact."""
    return serving.sales_page(_served_fact(spark, folder), LISTED_CUSTOMER, PAGE, PAGE_SIZE)


def sales_page_info(spark: SparkSession, folder: str) -> DataFrame:
    """Row and page totals of the listed customer's sales."""
    return serving.sales_page_info(_fact(spark, folder), LISTED_CUSTOMER, PAGE, PAGE_SIZE)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top known customers by rounded revenue."""
    return serving.top_customers(_fact(spark, folder), _dim_customer(spark, folder), TOP_N)


def top_customers_with_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Top buying customers by exact revenue, unknown customers included."""
    return serving.top_customers_with_unknown(_fact(spark, folder), _dim_customer(spark, folder), TOP_N)


def _stored_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five gold tables, each replaced and read back; dates and KPIs come from the stored fact."""
    fact = fact_sales(spark, folder)
    return {
        "dim_date": _replace_gold(spark, "dim_date", model.dim_date(fact)),
        "dim_customer": dim_customer(spark, folder),
        "dim_product": dim_product(spark, folder),
        "fact_sales": fact,
        "kpi_daily_summary": _replace_gold(spark, "kpi_daily_summary", metrics.kpi_daily(fact, AS_OF)),
    }


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys of the stored star schema, written as an audit table."""
    path = lake_folder(spark, "audit") + "/key_violations"
    quality.key_violations(*_stored_gold(spark, folder).values()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fact_contract_report(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse contract violations of the sales fact, as written to the audit layer."""
    path = lake_folder(spark, "audit") + "/fact_contract"
    quality.fact_contract_report(_fact(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enforce_gold_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The same report; fails, once it is written, when it counts any violation."""
    report = fact_contract_report(spark, folder)
    quality.enforce([r.asDict() for r in report.collect()])
    return report


def apply_warehouse_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per column of the five gold tables; those without any are stored ready for loading."""
    return warehouse.release_tables(spark, _stored_gold(spark, folder), lake_folder(spark, "warehouse"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every stage of a run from bronze to gold, taken from the tables it writes."""
    silver = run_folder(spark, "silver")
    orders = silver_plan.build_silver(spark, _orders(spark, folder), f"{silver}/transactions", ["transaction_id"])
    customers = silver_plan.build_silver(spark, _customers(spark, folder), f"{silver}/customers", ["customer_id"])
    counts = {
        "bronze_orders": orders["bronze_rows"],
        "orders_deduplicated": orders["deduplicated_rows"],
        "silver_orders": orders["silver_rows"],
        "bronze_customers": customers["bronze_rows"],
        "silver_customers": customers["silver_rows"],
    } | {name: table.count() for name, table in _stored_gold(spark, folder).items()}
    path = lake_folder(spark, "audit") + "/stage_row_counts"
    spark.createDataFrame(list(counts.items()), "stage string, row_count bigint") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold job and return the fact as stored in gold."""
    gold = lake_folder(spark, "gold")
    counts = gold_plan.build_gold(spark, _silver(spark, folder), _current_customers(spark, folder),
                                  _catalog(spark, folder), gold, AS_OF)
    LOG.info("gold tables, row counts: %s", counts)
    return gold_plan.read_gold(spark, gold, "fact_sales")


def bronze_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders, then gold, then the warehouse contract check before export; one row per
    stage with its status, stopping at the first failed stage."""
    root = run_folder(spark, "lake")
    return warehouse.bronze_to_warehouse(
        spark, _orders(spark, folder), _customers(spark, folder), _catalog(spark, folder), root,
        ["transaction_id"], "1", AS_OF)


# ---------------------------------------------------------------- storage layouts

def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """dim_product written as gold.dim_product (layer created if missing) and scanned back by name."""
    location = run_folder(spark, "catalog") + "/gold.db"
    return writers.save_table(spark, _dim_product(spark, folder), "gold", "dim_product", location)


def write_fact_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The fact replaced on storage, one partition per date_key, read back."""
    path = run_folder(spark, "gold") + "/fact_sales"
    writers.replace_partitioned(_fact(spark, folder), path, "date_key", sort_within=["customer_id"])
    return spark.read.schema(FACT_SALES).parquet(path).select(*FACT_COLUMNS)


def zorder_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The partitioned fact rewritten with rows Z-ordered on customer_id and product_id."""
    path = run_folder(spark, "gold") + "/fact_sales"
    tables.replace(spark, _fact(spark, folder).hint("rebalance", "date_key"), path, partition_by="date_key")
    layout.rewrite_zordered(spark, path, "date_key", ["customer_id", "product_id"])
    return tables.read(spark, path, FACT_SALES).select(*FACT_COLUMNS)


def cluster_fact_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rewritten unpartitioned in date order, read back."""
    path = run_folder(spark, "gold") + "/fact_sales_by_date"
    layout.rewrite_clustered(spark, _fact(spark, folder), path, "date_key", tiebreak=["transaction_id"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def write_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with booked economics exported as CSV with a header, read back as text."""
    rows = model.sales_with_economics(_silver(spark, folder))
    path = run_folder(spark, "export") + "/sales_csv"
    writers.write_csv(rows, path, rows.columns)
    return spark.read.option("header", True).csv(path)
