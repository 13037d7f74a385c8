"""Daily KPIs and the reporting aggregates over the sales fact.

Money is summed exactly in decimals and rounded once, half away from zero, to
cents. ``fact_sales`` is keyed on ``transaction_id`` (one row per transaction by
construction, audited by ``quality.key_violations``), so transaction counts are
plain counts rather than distinct counts. Where a dimension only labels a
group, the fact is first aggregated to the dimension's key and the small result
is joined, so the large side is never shuffled for the join and a hot customer
or product is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions import money
from lakemart.functions.calendar import calendar_columns
from lakemart.schemas import KPI_COLUMNS


def kpi_daily(fact: DataFrame, as_of) -> DataFrame:
    """Per date_key (null forming its own row): transactions, customers, revenue,
    average line value and discounts, stamped with ``_computed_at = as_of``."""
    daily = fact.groupBy("date_key").agg(
        F.count("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("net_revenue").alias("__net"),
        F.count("net_revenue").alias("__n"),
        F.sum(F.col("gross_revenue") - F.col("net_revenue")).alias("__disc"),
    )
    return daily.select(
        "date_key", "total_transactions", "unique_customers",
        money.to_cents("__net").alias("total_revenue"),
        money.cents_quotient("__net", "__n").alias("avg_order_value"),
        money.to_cents("__disc").alias("total_discounts"),
        F.lit(as_of).cast("timestamp").alias("_computed_at"),
    )


def booked_fact(fact: DataFrame) -> DataFrame:
    """The fact as the warehouse stores it: net and gross revenue in DECIMAL(14,2), each
    line rounded half away from zero to cents on load."""
    return fact.withColumns({"net_revenue": money.booked("net_revenue"),
                             "gross_revenue": money.booked("gross_revenue")})


def kpi_daily_from_orders(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Daily KPIs per order from order rows that carry stored revenue figures
    (transaction_id = order id, date_key, customer_id, net_revenue, gross_revenue),
    within optional inclusive dates, newest day first. Orders without a date are left out.
    """
    rows = _bounded(orders.where(F.col("date_key").isNotNull()), "date_key", start, end)
    daily = rows.groupBy("date_key").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("net_revenue").alias("__net"),
        F.sum(F.col("gross_revenue") - F.col("net_revenue")).alias("__disc"))
    return daily.select(
        "date_key", "total_transactions", "unique_customers",
        money.to_cents("__net").alias("total_revenue"),
        F.coalesce(money.cents_quotient("__net", "total_transactions", when_zero=0),
                   F.lit(0).cast(money.CENTS_TYPE)).alias("avg_order_value"),
        money.to_cents("__disc").alias("total_discounts"),
    ).orderBy(F.col("date_key").desc())


def _bounded(df: DataFrame, column: str, start, end) -> DataFrame:
    """Inclusive optional bounds; None or empty text means no bound; null never matches."""
    if start not in (None, ""):
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end not in (None, ""):
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def kpi_daily_per_order(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Daily KPIs counted per order within optional inclusive dates, newest day first.

    total_transactions = distinct orders; avg_order_value = revenue / orders (0 without orders).
    """
    sales = _bounded(silver.where(F.col("date").isNotNull()), "date", start, end)
    net = money.net_revenue()
    daily = sales.groupBy(F.col("date").alias("date_key")).agg(
        F.count_distinct("order_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(net).alias("__net"),
        F.sum(money.gross_revenue() - net).alias("__disc"),
    )
    return daily.select(
        "date_key", "total_transactions", "unique_customers",
        money.to_cents("__net").alias("total_revenue"),
        F.coalesce(money.cents_quotient("__net", "total_transactions", when_zero=0),
                   F.lit(0).cast(money.CENTS_TYPE)).alias("avg_order_value"),
        money.to_cents("__disc").alias("total_discounts"),
    ).orderBy(F.col("date_key").desc())


def kpi_date_range(stored_kpis: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Stored KPI rows between optional inclusive ISO dates, newest first, without ``_computed_at``."""
    rows = _bounded(stored_kpis, "date_key", start_date, end_date)
    return rows.select(*[c for c in KPI_COLUMNS if c != "_computed_at"]).orderBy(F.col("date_key").desc())


def kpi_refresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh KPIs into the stored table by date_key, deleting nothing.

    Matched dates take the fresh row; unmatched fresh rows are inserted; stored
    dates absent from the fresh KPIs keep their old values. A null date_key
    never matches, so each refresh adds its null-date row.
    """
    kept = stored.join(fresh.select("date_key").where(F.col("date_key").isNotNull()), "date_key", "left_anti")
    return kept.select(*KPI_COLUMNS).unionByName(fresh.select(*KPI_COLUMNS))


def kpi_booking_differences(exact: DataFrame, booked: DataFrame) -> DataFrame:
    """Days whose revenue or discounts differ between KPIs over the exact fact and KPIs
    over the fact as booked in cents per line, with both figures and the difference."""
    e = exact.select("date_key", F.col("total_revenue").alias("exact_revenue"),
                     F.col("total_discounts").alias("exact_discounts"))
    b = booked.select("date_key", F.col("total_revenue").alias("booked_revenue"),
                      F.col("total_discounts").alias("booked_discounts"))
    joined = e.join(b, e["date_key"].eqNullSafe(b["date_key"])).drop(b["date_key"])
    differs = ~F.col("exact_revenue").eqNullSafe(F.col("booked_revenue")) | \
        ~F.col("exact_discounts").eqNullSafe(F.col("booked_discounts"))
    return joined.where(differs).select(
        "date_key", "exact_revenue", "booked_revenue",
        (F.col("booked_revenue") - F.col("exact_revenue")).cast(money.CENTS_TYPE).alias("revenue_difference"),
        "exact_discounts", "booked_discounts")


def kpi_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates whose KPIs differ between two computations (or exist on one side only)."""
    measures = ["total_transactions", "unique_customers", "total_revenue", "avg_order_value", "total_discounts"]
    b = before.where(F.col("date_key").isNotNull()).select("date_key", *[F.col(m).alias(f"b_{m}") for m in measures])
    a = after.where(F.col("date_key").isNotNull()).select("date_key", *[F.col(m).alias(f"a_{m}") for m in measures])
    j = b.join(a, "date_key", "full_outer").withColumns({
        "__in_b": F.col("b_total_transactions").isNotNull(), "__in_a": F.col("a_total_transactions").isNotNull()})
    changed = ~F.col("__in_b") | ~F.col("__in_a")
    for m in measures:
        changed = changed | ~F.col(f"b_{m}").eqNullSafe(F.col(f"a_{m}"))
    return j.where(changed).select(
        "date_key", F.col("b_total_revenue").alias("revenue_before"), F.col("a_total_revenue").alias("revenue_after"),
        F.col("b_total_transactions").alias("transactions_before"),
        F.col("a_total_transactions").alias("transactions_after"))


def with_calendar(fact: DataFrame, dates: DataFrame | None, columns: list[str]) -> DataFrame:
    """The fact inner-joined to the date dimension for ``columns``.

    ``dates=None`` means the date dimension is the one built from this same
    fact (its distinct non-null dates), so the join reduces to dropping null
    dates and deriving the calendar columns in place: no distinct, no join.
    """
    if dates is None:
        calendar = calendar_columns("date_key")
        return fact.where(F.col("date_key").isNotNull()).withColumns({c: calendar[c] for c in columns})
    return fact.join(dates.select("date_key", *columns), "date_key")


def monthly_revenue(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Orders, customers, revenue and average line value per calendar month, in time order."""
    joined = with_calendar(fact, dates, ["year", "month", "month_name"])
    monthly = joined.groupBy("year", "month", "month_name").agg(
        F.count("transaction_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("net_revenue").alias("__net"), F.count("net_revenue").alias("__n"))
    return monthly.select(
        "year", "month", "month_name", "total_orders", "unique_customers",
        money.to_cents("__net").alias("total_revenue"),
        money.cents_quotient("__net", "__n").alias("avg_order_value"),
    ).orderBy("year", "month")


def _per_customer(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_revenue").alias("__net"), F.count("net_revenue").alias("__n"),
        F.count("transaction_id").alias("__orders"))


def customer_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue, average line value and orders per (segment, region) of known customers."""
    joined = _per_customer(fact).join(customers.select("customer_id", "segment", "region"), "customer_id")
    agg = joined.groupBy("segment", "region").agg(
        F.count("customer_id").alias("customer_count"), F.sum("__net").alias("__net"),
        F.sum("__n").alias("__n"), F.sum("__orders").alias("total_orders"))
    return agg.select("segment", "region", "customer_count",
                      money.to_cents("__net").alias("total_revenue"),
                      money.cents_quotient("__net", "__n").alias("avg_revenue_per_order"),
                      F.col("total_orders").cast("long"))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue and discounts given per (category, sub_category) of catalogued products."""
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("transaction_id").alias("__orders"), F.sum("quantity").alias("__units"),
        F.sum("net_revenue").alias("__net"),
        F.sum(F.col("gross_revenue") - F.col("net_revenue")).alias("__disc"))
    joined = per_product.join(products.select("product_id", "category", "sub_category"), "product_id")
    agg = joined.groupBy("category", "sub_category").agg(
        F.sum("__orders").alias("total_orders"), F.sum("__units").alias("total_units_sold"),
        F.sum("__net").alias("__net"), F.sum("__disc").alias("__disc"))
    return agg.select("category", "sub_category", F.col("total_orders").cast("long"),
                      F.col("total_units_sold").cast("long"),
                      money.to_cents("__net").alias("total_revenue"),
                      money.to_cents("__disc").alias("total_discount_given"))


def region_month_revenue(fact: DataFrame, dates: DataFrame | None, customers: DataFrame) -> DataFrame:
    """Revenue, buyers and orders per (year, month, region) of known customers and dates."""
    monthly = (with_calendar(fact.where(F.col("customer_id").isNotNull()), dates, ["year", "month"])
               .groupBy("year", "month", "customer_id")
               .agg(F.sum("net_revenue").alias("__net"), F.count("transaction_id").alias("__orders")))
    joined = monthly.join(customers.select("customer_id", "region"), "customer_id")
    agg = joined.groupBy("year", "month", "region").agg(
        F.sum("__net").alias("__net"), F.count("customer_id").alias("unique_customers"),
        F.sum("__orders").alias("total_orders"))
    return agg.select("year", "month", "region", money.to_cents("__net").alias("total_revenue"),
                      "unique_customers", F.col("total_orders").cast("long"))


def weekday_revenue_profile(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Revenue by day of week with the weekend flag and average revenue per trading day."""
    per_day = fact.groupBy("date_key").agg(F.sum("net_revenue").alias("__net"))
    joined = with_calendar(per_day, dates, ["day_of_week", "is_weekend"])
    agg = joined.groupBy("day_of_week", "is_weekend").agg(
        F.count("date_key").alias("trading_days"), F.sum("__net").alias("__net"))
    return agg.select("day_of_week", "is_weekend", "trading_days",
                      money.to_cents("__net").alias("total_revenue"),
                      money.cents_quotient("__net", "trading_days").alias("avg_daily_revenue"))


def category_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Booked net, profit and margin per (category, sub_category) of catalogued products.

    ``lines`` are booked order economics with their ``product_id``
    (``model.order_economics(silver, keep=["product_id"])``).
    """
    per_product = lines.groupBy("product_id").agg(F.sum("net_revenue").alias("__net"),
                                                  F.sum("profit").alias("__profit"))
    joined = per_product.join(products.select("product_id", "category", "sub_category"), "product_id")
    agg = joined.groupBy("category", "sub_category").agg(
        F.sum("__net").cast(money.CENTS_TYPE).alias("total_net"),
        F.sum("__profit").cast(money.CENTS_TYPE).alias("total_profit"))
    margin = F.when(F.col("total_net") != 0, F.col("total_profit").cast("double") / F.col("total_net").cast("double"))
    return agg.withColumn("margin", margin)


def customer_purchase_summary(silver: DataFrame) -> DataFrame:
    """Per customer: first and last purchase date, lines, distinct orders and net revenue."""
    sales = silver.where(F.col("customer_id").isNotNull())
    return sales.groupBy("customer_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        money.to_cents(F.sum(money.net_revenue())).alias("total_revenue"))


# Sketch size for distinct counts: 2^16 HLL buckets, about 0.4% standard error.
HLL_LG_CONFIG_K = 16


def approx_unique_customers_daily(fact: DataFrame) -> DataFrame:
    """Estimated distinct customers per day and, in a row with a null date, over the whole period.

    One pass builds a mergeable HLL sketch per day; the period estimate is the
    union of the daily sketches, so the fact is read once and only small
    sketches are shuffled.
    """
    rows = fact.where(F.col("date_key").isNotNull() & F.col("customer_id").isNotNull())
    daily = rows.groupBy("date_key").agg(F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("__sk"))
    per_day = daily.select("date_key", F.hll_sketch_estimate("__sk").alias("approx_customers"))
    total = daily.agg(F.hll_union_agg("__sk").alias("__sk")).select(
        F.lit(None).cast("date").alias("date_key"), F.hll_sketch_estimate("__sk").alias("approx_customers"))
    return per_day.unionByName(total).select("date_key", F.col("approx_customers").cast("long"))


def approx_revenue_percentiles(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate median and 90th percentile of net revenue.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values, with rank error at most lines / accuracy.
    """
    lines = fact.select("product_id", "net_revenue").where(F.col("net_revenue").isNotNull()) \
        .join(products.select("product_id", "category"), "product_id")
    pct = F.percentile_approx(F.col("net_revenue").cast("double"), [0.5, 0.9], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), pct.alias("__p"))
    return agg.select("category", "lines", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """How many customers won in each month buy again in later months, and what they spend.

    A customer belongs to the month of their first sale. One row per cohort and month since
    then in which any of its customers bought. Sales without a date or customer are left out.

    Sales are first summed per customer and month, so a customer's window holds at most one
    row per calendar month.
    """
    month = F.trunc("date_key", "month")
    monthly = fact.where("date_key IS NOT NULL AND customer_id IS NOT NULL") \
        .groupBy("customer_id", month.alias("month")).agg(F.sum("net_revenue").alias("__net"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = placed.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("__net").alias("__net"))
    # Every customer of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        money.to_cents("__net").alias("revenue"))


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance.

    ``lift`` = orders with both x all orders / (orders with the one x orders with the other).
    A product on several lines of an order counts once; lines without an order or product are
    left out. Pairs are formed within an order only, so the work follows the sizes of orders.
    """
    lines = silver.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    pairs = lines.withColumnRenamed("product_id", "product_a") \
        .join(lines.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = lines.agg(F.count_distinct("order_id").alias("__all"))
    sold = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together").cast("double") * F.col("__all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # The total is a single row.
    return pairs.join(sold("a"), "product_a").join(sold("b"), "product_b").join(F.broadcast(total)) \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
