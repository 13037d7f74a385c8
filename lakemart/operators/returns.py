"""Settling customer returns against the sales they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakemart.functions import money


def settle_returns(returns: DataFrame, fact: DataFrame) -> DataFrame:
    """How many units of each return its sale takes back, and the refund for them.

    ``returns`` is unique on ``return_id``. The returns of one sale are served by
    ``returned_on`` (null last), then by id, each as far as units remain. An unknown sale, or
    a quantity that is missing or below 1 on either side, takes back nothing. The day of
    the return is kept as ``returned_on``.
    """
    sold = fact.select("transaction_id", F.col("quantity").alias("__sold"), "unit_price", "discount")
    claims = returns.select("return_id", "transaction_id", "quantity", "returned_on").join(sold, "transaction_id", "left")
    asked = F.when((F.col("quantity") >= 1) & (F.col("__sold") >= 1), F.col("quantity").cast("long")).otherwise(0)
    # Returns without a sale stand alone, so they don't gather in one task.
    of_sale = Window.partitionBy(F.coalesce("transaction_id", "return_id")).orderBy(F.col("returned_on").asc_nulls_last(), "return_id")
    before = F.sum("__asked").over(of_sale) - F.col("__asked")
    taken = F.greatest(F.lit(0), F.least(F.col("__asked"), F.col("__sold") - F.col("__before")))
    settled = claims.withColumn("__asked", asked).withColumn("__before", before) \
        .withColumn("accepted_quantity", F.coalesce(F.when(F.col("__asked") > 0, taken), F.lit(0)).cast("int"))
    refund = F.when(F.col("accepted_quantity") == 0, F.lit(0).cast(money.CENTS_TYPE)).otherwise(
        money.to_cents(money.net_revenue("accepted_quantity")))
    return settled.select("return_id", "transaction_id", "quantity", "accepted_quantity", refund.alias("refund"), "returned_on")


def refused_returns(settled: DataFrame) -> DataFrame:
    """Returns of which units were not accepted, for the service desk."""
    return settled.where(~F.col("quantity").eqNullSafe(F.col("accepted_quantity")))


def revenue_after_refunds(fact: DataFrame, settled: DataFrame) -> DataFrame:
    """Per day: revenue of its sales, refunds of the returns that came in on it, and what remains."""
    sales = fact.select(F.col("date_key").alias("day"), F.col("net_revenue").alias("sold"), F.lit(None).cast(money.CENTS_TYPE).alias("refunded"))
    refunds = settled.select(F.col("returned_on").alias("day"), F.lit(None).cast(money.NET_TYPE), "refund")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    days = sales.union(refunds).groupBy("day").agg(total("sold").alias("sold"), total("refunded").alias("refunded"))
    return days.select("day", money.to_cents("sold").alias("net_revenue"), F.col("refunded").cast(money.CENTS_TYPE).alias("refunds"),
                       money.to_cents(F.col("sold") - F.col("refunded")).alias("revenue_after_refunds"))
