"""Stored tables outlive a run, and text survives the way through CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemart import jobs
from lakemart.operators.quality import ContractViolation
from lakemart.plans.gold import read_gold, replace_gold
from tests.conftest import data_dir


@pytest.fixture
def lake(spark, scratch):
    spark.conf.set("spark.lakemart.lake", scratch)
    yield scratch
    spark.conf.unset("spark.lakemart.lake")


def test_a_second_run_replaces_the_gold_table_of_the_first(spark, lake):
    folder = data_dir("sf0.001")
    first = jobs.dim_product(spark, folder).count()
    assert jobs.dim_product(spark, folder).count() == first == read_gold(spark, f"{lake}/gold", "dim_product").count()


def test_the_sales_fact_is_stored_by_date_and_survives_a_failed_replacement(spark, lake):
    folder = data_dir("sf0.001")
    fact = jobs.fact_sales(spark, folder)
    days, rows = fact.select("date_key").distinct().count(), fact.count()
    assert len({file.rsplit("/", 2)[1] for file in fact.inputFiles()}) == days
    one_day = fact.where("date_key = '2024-03-01'")
    assert one_day.count() < rows and "PartitionFilters: [isnotnull(date_key" in one_day._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="stop"):
        replace_gold(spark, f"{lake}/gold", "fact_sales", fact.withColumn("quantity", F.raise_error("stop").cast("int")))
    assert read_gold(spark, f"{lake}/gold", "fact_sales").count() == rows


def test_a_sales_page_reads_the_stored_fact(spark, lake):
    folder = data_dir("sf0.001")
    first = jobs.sales_page(spark, folder)
    page = jobs.sales_page(spark, "a folder without deliveries")
    assert page.collect() == first.collect() and all("/gold/fact_sales/" in file for file in page.inputFiles())


def test_a_refused_load_fails_after_its_report_is_written(spark, lake):
    with pytest.raises(ContractViolation):
        jobs.enforce_gold_schema(spark, data_dir("sf0.001"))
    assert spark.read.parquet(f"{lake}/audit/fact_contract").where("violations > 0").count() > 0
