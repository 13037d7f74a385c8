"""The gold star schema: sales fact, date, customer and product dimensions, booked economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakemart.functions import money
from lakemart.functions.calendar import calendar_columns
from lakemart.functions.shipping import ship_date
from lakemart.operators.dedup import latest_per_key
from lakemart.schemas import CUSTOMER_COLUMNS, FACT_COLUMNS


def silver_orders(order_lines: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Order lines with a non-null key, one per key, the latest delivered version winning.

    The null filter runs first so it reaches the Parquet scan.
    """
    return latest_per_key(order_lines.where(F.col(key).isNotNull()), [key])


def fact_sales(silver: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per transaction with exact, unrounded gross and net revenue.

    gross = quantity x unit_price (decimal(23,2)); net = gross x (1 - discount),
    a null discount counting as 0 (decimal(38,6)). A null discount stays null in
    the fact; a null quantity gives null revenues. No dimension is joined.
    """
    return silver.select(
        "transaction_id",
        F.col(date_col).alias("date_key"),
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        money.net_revenue().alias("net_revenue"),
        money.gross_revenue().alias("gross_revenue"),
    )


def dim_date(fact_or_silver: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Distinct non-null dates with calendar attributes; not a dense calendar."""
    dates = fact_or_silver.select(F.col(date_col).alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
    return dates.withColumns(calendar_columns("date_key"))


def dim_product(catalog: DataFrame) -> DataFrame:
    """One row per product from its latest catalog entry; a missing brand is the name's first word."""
    latest = latest_per_key(catalog, ["product_id"])
    first_word = F.nullif(F.regexp_extract(F.col("product_name"), r"(?U)\S+", 0), F.lit(""))
    return latest.select("product_id", "product_name", "category", "sub_category",
                         F.coalesce(F.col("brand"), first_word).alias("brand"))


def dim_customer(history: DataFrame) -> DataFrame:
    """The current version of every customer, seven business columns, values as stored.

    A type 1 table (no ``_is_current``) is taken whole.
    """
    current = history.where(F.col("_is_current")) if "_is_current" in history.columns else history
    return current.select(*CUSTOMER_COLUMNS)


def booked_economics() -> list:
    """Gross, net and profit in cents, each rounded half away from zero before the next step."""
    gross = money.booked(money.gross_revenue())
    net = money.booked(gross * (F.lit(1).cast("decimal(1,0)")
                                - F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,4)"))))
    profit = money.booked(net * F.col("profit_margin"))
    return [gross.alias("gross_revenue"), net.alias("net_revenue"), profit.alias("profit")]


def order_economics(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per silver order line: transaction_id, the ``keep`` columns, and booked gross, net and profit."""
    return silver.select("transaction_id", *(keep or []), *booked_economics())


def ship_dates(silver: DataFrame) -> DataFrame:
    """Each sale's ship date: order date + ship mode lead days + handling days."""
    return silver.select("transaction_id", "date", "ship_mode", "handling_days",
                         ship_date().alias("ship_date"))


def star_join(fact: DataFrame, dates: DataFrame | None, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with date, customer and product attributes; sales missing any dimension drop out.

    Dimensions are joined unhinted: the date and product dimensions are small
    and AQE broadcasts them after measuring them; the customer dimension grows
    with the data and is sort-merge joined, with AQE splitting a hot customer.
    ``dates=None`` stands for the date dimension built from this same fact.
    """
    if dates is None:
        cal = calendar_columns("date_key")
        dated = fact.where(F.col("date_key").isNotNull()).withColumns(
            {c: cal[c] for c in ("year", "month", "is_weekend")})
    else:
        dated = fact.join(dates.select("date_key", "year", "month", "is_weekend"), "date_key")
    return (dated
            .join(customers.select("customer_id", "segment", "region"), "customer_id")
            .join(products.select("product_id", "category", "sub_category"), "product_id")
            .select(*FACT_COLUMNS, "year", "month", "is_weekend", "segment", "region",
                    "category", "sub_category"))


def sales_with_economics(silver: DataFrame, date_col: str = "date") -> DataFrame:
    """Fact rows with their booked gross, net and profit, in export column order.

    Fact and economics are both one row per silver line, so this is one
    projection of silver rather than a join of the two on transaction_id.
    """
    return silver.select("transaction_id", F.col(date_col).alias("date_key"), "customer_id", "product_id",
                         "quantity", "unit_price", "discount", *booked_economics())
