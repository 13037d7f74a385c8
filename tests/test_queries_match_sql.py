"""Every query with a SQL statement of its result matches DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from lakemart import jobs
from lakemart.operators import control_sql, gold_sql, silver_sql
from lakemart.sources import extract_sql
from tests.conftest import assert_same, data_dir

CASES = {
    "active_sources": (jobs.active_sources, silver_sql.ACTIVE_SOURCES, False),
    "dedup_latest_orders": (jobs.dedup_latest_orders, silver_sql.DEDUP_LATEST_ORDERS, False),
    "dedup_latest_customers": (jobs.dedup_latest_customers, silver_sql.DEDUP_LATEST_CUSTOMERS, False),
    "drop_null_keys": (jobs.drop_null_keys, silver_sql.DROP_NULL_ORDER_KEYS, False),
    "row_hash": (jobs.row_hash, silver_sql.CUSTOMER_ROW_HASH, False),
    "scd1_merge_orders": (jobs.scd1_merge_orders, silver_sql.CLEAN_ORDERS, False),
    "scd1_merge_customers": (jobs.scd1_merge_customers, silver_sql.CLEAN_CUSTOMERS, False),
    "build_silver_orders": (jobs.build_silver_orders, silver_sql.CLEAN_ORDERS, False),
    "build_silver_customers": (jobs.build_silver_customers, silver_sql.BUILD_SILVER_CUSTOMERS, False),
    "scd2_initial_load": (jobs.scd2_initial_load, silver_sql.SCD2_INITIAL_LOAD, False),
    "scd2_merge_customers": (jobs.scd2_merge_customers, silver_sql.SCD2_MERGE_CUSTOMERS, False),
    "scd2_merge_close_only": (jobs.scd2_merge_close_only, silver_sql.SCD2_MERGE_CLOSE_ONLY, False),
    "replay_customer_deliveries": (jobs.replay_customer_deliveries, silver_sql.CUSTOMER_HISTORY, False),
    "customer_snapshot_asof": (jobs.customer_snapshot_asof, silver_sql.CUSTOMER_SNAPSHOT_2024_06_30, False),
    "segment_migrations": (jobs.segment_migrations, silver_sql.SEGMENT_MIGRATIONS, False),
    "duplicate_delivery_report": (jobs.duplicate_delivery_report, silver_sql.DUPLICATE_DELIVERY_REPORT, False),
    "late_arrival_report": (jobs.late_arrival_report, silver_sql.LATE_ARRIVAL_REPORT, False),
    "dim_customer": (jobs.dim_customer, silver_sql.DIM_CUSTOMER, False),
    "customer_revenue_asof": (jobs.customer_revenue_asof, gold_sql.CUSTOMER_REVENUE_ASOF, False),
    "fact_sales": (jobs.fact_sales, gold_sql.FACT_SALES, False),
    "dim_date": (jobs.dim_date, gold_sql.DIM_DATE, False),
    "dim_product": (jobs.dim_product, gold_sql.DIM_PRODUCT, False),
    "order_economics": (jobs.order_economics, gold_sql.ORDER_ECONOMICS, False),
    "ship_dates": (jobs.ship_dates, gold_sql.SHIP_DATES, False),
    "star_join": (jobs.star_join, gold_sql.STAR_JOIN, False),
    "kpi_daily": (jobs.kpi_daily, gold_sql.KPI_DAILY, False),
    "kpi_daily_per_order": (jobs.kpi_daily_per_order, gold_sql.KPI_DAILY_PER_ORDER, True),
    "kpi_date_range": (jobs.kpi_date_range, gold_sql.KPI_DATE_RANGE, True),
    "kpi_refresh": (jobs.kpi_refresh, gold_sql.KPI_REFRESH, False),
    "late_arrival_restatement": (jobs.late_arrival_restatement, gold_sql.LATE_ARRIVAL_RESTATEMENT, False),
    "monthly_revenue": (jobs.monthly_revenue, gold_sql.MONTHLY_REVENUE, True),
    "customer_segments": (jobs.customer_segments, gold_sql.CUSTOMER_SEGMENTS, False),
    "product_performance": (jobs.product_performance, gold_sql.PRODUCT_PERFORMANCE, False),
    "region_month_revenue": (jobs.region_month_revenue, gold_sql.REGION_MONTH_REVENUE, False),
    "weekday_revenue_profile": (jobs.weekday_revenue_profile, gold_sql.WEEKDAY_REVENUE_PROFILE, False),
    "category_profit": (jobs.category_profit, gold_sql.CATEGORY_PROFIT, False),
    "customer_purchase_summary": (jobs.customer_purchase_summary, gold_sql.CUSTOMER_PURCHASE_SUMMARY, False),
    "sales_by_customer": (jobs.sales_by_customer, gold_sql.SALES_BY_CUSTOMER, False),
    "sales_page": (jobs.sales_page, gold_sql.SALES_PAGE, True),
    "sales_page_info": (jobs.sales_page_info, gold_sql.SALES_PAGE_INFO, False),
    "top_customers": (jobs.top_customers, gold_sql.TOP_CUSTOMERS, True),
    "top_customers_with_unknown": (jobs.top_customers_with_unknown, gold_sql.TOP_CUSTOMERS_WITH_UNKNOWN, True),
    "key_violations": (jobs.key_violations, gold_sql.KEY_VIOLATIONS, False),
    "enforce_gold_schema": (jobs.fact_contract_report, gold_sql.FACT_CONTRACT_REPORT, False),
    "stage_row_counts": (jobs.stage_row_counts, gold_sql.STAGE_ROW_COUNTS, False),
    "build_gold": (jobs.build_gold, gold_sql.FACT_SALES, False),
    "write_fact_partitioned": (jobs.write_fact_partitioned, gold_sql.FACT_SALES, False),
    "zorder_fact_layout": (jobs.zorder_fact_layout, gold_sql.FACT_SALES, False),
    "cluster_fact_by_date": (jobs.cluster_fact_by_date, gold_sql.FACT_SALES, False),
    "table_roundtrip": (jobs.table_roundtrip, gold_sql.DIM_PRODUCT, False),
    "write_order_csv": (jobs.write_order_csv, gold_sql.WRITE_ORDER_CSV, False),
    "enrich_orders": (jobs.enrich_orders, gold_sql.ENRICH_ORDERS, False),
    "order_extract_rejects": (jobs.order_extract_rejects, extract_sql.ORDER_EXTRACT_REJECTS, False),
    "conform_orders": (jobs.conform_orders, extract_sql.CONFORM_ORDERS, False),
    "revenue_reconciliation": (jobs.revenue_reconciliation, extract_sql.REVENUE_RECONCILIATION, False),
    "kpi_daily_booked": (jobs.kpi_daily_booked, gold_sql.KPI_DAILY_BOOKED, False),
    "extract_kpi_daily": (jobs.extract_kpi_daily, extract_sql.EXTRACT_KPI_DAILY, True),
    "withdraw_batch": (jobs.withdraw_batch, gold_sql.WITHOUT_LARGEST_BATCH, False),
    "apply_warehouse_contract": (jobs.apply_warehouse_contract, gold_sql.WAREHOUSE_VIOLATIONS, False),
    "cohort_retention": (jobs.cohort_retention, gold_sql.COHORT_RETENTION, False),
    "products_bought_together": (jobs.products_bought_together, gold_sql.PRODUCTS_BOUGHT_TOGETHER, False),
    "repair_order_extract": (jobs.repair_order_extract, extract_sql.REPAIR_ORDER_EXTRACT, False),
    "profile_deliveries": (jobs.profile_deliveries, control_sql.PROFILE_DELIVERIES, False),
    "settle_returns": (jobs.settle_returns, control_sql.SETTLE_RETURNS, False),
    "reconcile_stock": (jobs.reconcile_stock, control_sql.RECONCILE_STOCK, False),
    "close_months": (jobs.close_months, control_sql.CLOSE_MONTHS, False),
    "kpi_booking_differences": (jobs.kpi_booking_differences, gold_sql.KPI_BOOKING_DIFFERENCES, False),
}

SLOW = {"build_gold", "write_fact_partitioned", "zorder_fact_layout"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    if scale == "odd" and name in SLOW:
        pytest.skip("partitioned layouts of every odd date are covered at sf0.001")
    folder = data_dir(scale)
    fn, sql, ordered = CASES[name]
    assert_same(fn(spark, folder), folder, sql, ordered)
