"""Parameterised read queries: sales listing and pages, top customers, enriched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions import money

MAX_PAGE_SIZE = 500
MAX_TOP_CUSTOMERS = 100


def sales_by_customer(fact: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Fact rows of one customer (exact match); None or empty text returns every row."""
    if customer_id in (None, ""):
        return fact
    return fact.where(F.col("customer_id") == F.lit(customer_id))


def _check_page(page: int, page_size: int) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer of at least 1, got {page!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")


def sales_page(fact: DataFrame, customer_id: str | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of a customer's sales, newest first (null dates last), ties by transaction_id.

    The order is total, so consecutive pages never overlap or skip a row.

    Rows are first counted per date to find the dates that the page covers, at most as many
    as it has rows. Only their sales are then sorted, and a fact stored by date is read for
    these dates alone, so a late page costs no more than an early one.
    """
    _check_page(page, page_size)
    sales, offset = sales_by_customer(fact, customer_id), (page - 1) * page_size
    newest_first = F.col("date_key").desc_nulls_last()
    until = F.sum("count").over(Window.orderBy(newest_first))  # one row per calendar day
    days = sales.groupBy("date_key").count().withColumn("until", until) \
        .where((F.col("until") > offset) & (F.col("until") - F.col("count") < offset + page_size)) \
        .orderBy("until").collect()
    if not days:
        return sales.where(F.lit(False))
    dated = [d.date_key for d in days if d.date_key is not None]
    covered = F.col("date_key").between(dated[-1], dated[0]) if dated else F.lit(False)
    if len(dated) < len(days):
        covered = covered | F.col("date_key").isNull()
    return sales.where(covered).orderBy(newest_first, F.col("transaction_id").asc_nulls_last()) \
        .offset(offset - (days[0]["until"] - days[0]["count"])).limit(page_size)


def sales_page_info(fact: DataFrame, customer_id: str | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """One row: page, page_size, total matching rows and the number of pages (0 when empty)."""
    _check_page(page, page_size)
    total = sales_by_customer(fact, customer_id).agg(F.count(F.lit(1)).alias("total"))
    pages = F.expr(f"(total + {page_size - 1}) div {page_size}")  # integer ceiling division
    return total.select(F.lit(page).alias("page"), F.lit(page_size).alias("page_size"), "total",
                        pages.cast("long").alias("total_pages"))


def _check_limit(limit: int) -> None:
    if not isinstance(limit, int) or not 1 <= limit <= MAX_TOP_CUSTOMERS:
        raise ValueError(f"limit must be an integer from 1 to {MAX_TOP_CUSTOMERS}, got {limit!r}")


def _customer_totals(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_revenue").alias("__net"), F.count("transaction_id").alias("total_orders"))


def top_customers(fact: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """Known customers ranked by revenue rounded to cents (ties by customer_id), first ``limit``.

    The fact is reduced to one row per customer before the join with the
    customer dimension (unique on customer_id), which equals grouping the
    joined rows by (customer_id, customer_name, segment).
    """
    _check_limit(limit)
    joined = _customer_totals(fact).join(customers.select("customer_id", "customer_name", "segment"), "customer_id")
    ranked = joined.select("customer_id", "customer_name", "segment",
                           money.to_cents("__net").alias("total_revenue"), "total_orders")
    return ranked.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id")).limit(limit)


def top_customers_with_unknown(fact: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """All buying customers ranked on unrounded revenue, then looked up; unknown ones get empty labels.

    The customers are first reduced to the ranked ones. Both sides of the lookup then have
    at most ``limit`` rows, so they are broadcast.
    """
    _check_limit(limit)
    order = [F.col("__net").desc_nulls_last(), F.col("customer_id")]
    top = _customer_totals(fact).orderBy(*order).limit(limit)
    labels = customers.select("customer_id", "customer_name", "segment") \
        .join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
    joined = top.join(F.broadcast(labels), "customer_id", "left")
    return joined.orderBy(*order).select(
        "customer_id", F.coalesce("customer_name", F.lit("")).alias("customer_name"),
        F.coalesce("segment", F.lit("")).alias("segment"),
        money.to_cents("__net").alias("total_revenue"), "total_orders")


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Extract orders with customer and product descriptions; a miss or a null value gives ''.

    ``customers`` and ``products`` must be unique on their keys (latest version per key).
    """
    c = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_name").alias("__cn"), F.col("segment").alias("__sg"),
        F.col("region").alias("__rg"))
    p = products.select("product_id", F.col("category").alias("__ca"), F.col("sub_category").alias("__sc"),
                        F.col("product_name").alias("__pn"))
    joined = orders.select("order_id", "customer_id", "product_id") \
        .join(c, "customer_id", "left").join(p, "product_id", "left")
    blank = lambda name, alias: F.coalesce(F.col(name), F.lit("")).alias(alias)
    return joined.select("order_id", "customer_id", "product_id", blank("__cn", "customer_name"),
                         blank("__sg", "segment"), blank("__rg", "region"), blank("__ca", "category"),
                         blank("__sc", "sub_category"), blank("__pn", "product_name"))
