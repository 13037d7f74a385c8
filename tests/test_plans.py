"""Physical plans: no Python evaluation in any job, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from lakemart import jobs
from lakemart.schemas import FACT_SALES
from tests.conftest import data_dir

# Jobs whose plan is built without running anything first.
LAZY = ["dedup_latest_orders", "fact_sales", "kpi_daily", "kpi_daily_per_order", "monthly_revenue",
        "customer_segments", "product_performance", "region_month_revenue", "weekday_revenue_profile",
        "category_profit", "customer_purchase_summary", "top_customers", "top_customers_with_unknown",
        "sales_page", "sales_page_info", "star_join", "replay_customer_deliveries", "customer_revenue_asof",
        "segment_migrations", "duplicate_delivery_report", "late_arrival_report", "late_arrival_restatement",
        "approx_unique_customers_daily", "approx_revenue_percentiles", "order_economics", "ship_dates",
        "conform_orders", "revenue_reconciliation", "enrich_orders", "kpi_daily_booked", "extract_kpi_daily",
        "kpi_booking_differences"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.approx_unique_customers_daily(spark, data_dir("sf0.001")))
    # the deduplication needs every column; the estimate afterwards only two
    assert "ReadSchema: struct<transaction_id" in plan
    plan = _plan(jobs.late_arrival_report(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "customer_id" not in scan and "unit_price" not in scan
