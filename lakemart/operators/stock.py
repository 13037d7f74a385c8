"""Stock per product: counts compared with what sales and receipts leave, and expected demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F


def reconcile_stock(counts: DataFrame, fact: DataFrame) -> DataFrame:
    """Each count of a product beside the count before, the units received and those sold since.

    ``counts`` is unique on location, product and ``counted_on``; locations are added up. A
    count that is missing at one location is missing for the product, missing receipts count
    as 0. The first count of a product has nothing to be compared with and is left out.

    Sales are first added up per product and day. Counts and days of a product then lie in one
    order, in which a running total gives the sales up to every count.
    """
    whole = F.when(F.count("units_on_hand") == F.count("*"), F.sum("units_on_hand"))
    counted = counts.groupBy("product_id", F.col("counted_on").alias("day")).agg(
        whole.alias("counted_units"), F.coalesce(F.sum("units_received"), F.lit(0)).alias("received_units")).withColumn("is_count", F.lit(True))
    sold = fact.where("date_key IS NOT NULL AND product_id IS NOT NULL").groupBy("product_id", F.col("date_key").alias("day")) \
        .agg(F.sum("quantity").alias("sold"))
    in_order = Window.partitionBy("product_id").orderBy("day")
    until = F.coalesce(F.sum("sold").over(in_order), F.lit(0))  # sales of the count's own day included
    totals = counted.unionByName(sold, allowMissingColumns=True).withColumn("until", until).where("is_count")
    before = totals.withColumns({name: F.lag(column).over(in_order) for name, column in
                                 (("previous_count", "day"), ("opening_units", "counted_units"), ("sold_before", "until"))})
    sold_units = F.col("until") - F.col("sold_before")
    return before.where("previous_count IS NOT NULL").select(
        "product_id", F.col("day").alias("counted_on"), "previous_count", "opening_units", "received_units", sold_units.alias("sold_units"),
        "counted_units", (F.col("counted_units") - (F.col("opening_units") + F.col("received_units") - sold_units)).alias("difference"))


def demand_forecast(fact: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Units of each product expected in the months from ``first_month`` on, beside those sold.

    Only sales before ``first_month`` are learnt from. A product is expected to keep its share of
    all units. All units of a month are expected to be those of the same month a year before,
    times the growth of the last quarter over that quarter a year before. Where the past is too
    short for that, a product's monthly average is expected.
    """
    start = F.lit(first_month).cast("date")
    sales = fact.where("date_key IS NOT NULL AND product_id IS NOT NULL").groupBy("product_id", F.trunc("date_key", "month").alias("month")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    past = sales.where(F.col("month") < start)
    between = lambda first, last: F.sum(F.when((F.col("month") >= F.add_months(start, first)) & (F.col("month") < F.add_months(start, last)), F.col("units")))
    # One row: all units, those of the last quarter, of the same quarter a year before, and of each month to expect a year before.
    totals = past.agg(F.sum("units").alias("all"), between(-3, 0).alias("quarter"), between(-15, -12).alias("quarter_before"),
                      F.months_between(start, F.min("month")).alias("length"),
                      F.array(*[between(k - 12, k - 11) for k in range(months)]).alias("year_before"))
    products = past.groupBy("product_id").agg(F.sum("units").alias("own"))
    expected = products.crossJoin(F.broadcast(totals)).select("product_id", "own", "all", "quarter", "quarter_before", "length",
                                                              F.posexplode("year_before").alias("ahead", "same_month"))
    seasonal = F.when((F.col("all") > 0) & (F.col("quarter_before") > 0),
                      F.col("own") / F.col("all") * F.col("same_month") * F.col("quarter") / F.col("quarter_before"))
    predicted = F.greatest(F.lit(0.0), F.coalesce(seasonal, F.col("own") / F.col("length")))
    forecast = expected.select("product_id", F.add_months(start, F.col("ahead")).alias("month"), predicted.alias("predicted_units"))
    return forecast.join(sales, ["product_id", "month"], "left") \
        .select("product_id", "month", "predicted_units", F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"))
