"""The end-to-end run and the warehouse load's checks (no database is needed to refuse a load)."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakemart import tables
from lakemart.operators.quality import ContractViolation
from lakemart.plans.warehouse import bronze_to_warehouse
from lakemart.schemas import WAREHOUSE_LENGTHS
from lakemart.sources import jdbc
from tests.conftest import data_dir


def test_bronze_to_warehouse_stops_at_the_contract(spark, scratch):
    folder = data_dir("sf0.001")
    exported = []
    stages = bronze_to_warehouse(spark, tables.landed(spark, folder, "order_feed"),
                                 tables.landed(spark, folder, "customer_feed"),
                                 tables.landed(spark, folder, "product_catalog"), scratch,
                                 ["transaction_id"], "1", datetime(2025, 1, 1), export=lambda *load: exported.append(load)).collect()
    status = {r.stage: r.status for r in stages}
    assert status == {"silver": "succeeded", "gold": "succeeded", "export": "failed"}
    assert "ContractViolation" in [r.detail for r in stages if r.stage == "export"][0]
    assert exported == []  # nothing reaches the warehouse when the fact breaks the contract


def test_bronze_to_warehouse_rejects_bad_parameters_first(spark, scratch):
    folder = data_dir("sf0.001")
    stages = bronze_to_warehouse(spark, tables.landed(spark, folder, "order_feed"),
                                 tables.landed(spark, folder, "customer_feed"),
                                 tables.landed(spark, folder, "product_catalog"), scratch,
                                 [""], "3", datetime(2025, 1, 1)).collect()
    assert [(r.stage, r.status) for r in stages] == [("silver", "failed")]


def test_warehouse_load_refuses_values_longer_than_declared(spark):
    rows = spark.createDataFrame([("C" * 51, "Ann", None, None, None, None, None)],
                                 "customer_id string, customer_name string, segment string, region string, "
                                 "city string, state string, country string")
    report = {r.column: r.violations for r in jdbc.length_violations(rows, WAREHOUSE_LENGTHS["dim_customer"]).collect()}
    assert report["customer_id"] == 1 and report["customer_name"] == 0
    with pytest.raises(ContractViolation):
        # the url names no reachable database: the load must fail on the check, before connecting
        jdbc.export_to_warehouse(rows, "jdbc:none://nowhere", "dim_customer", WAREHOUSE_LENGTHS["dim_customer"])
