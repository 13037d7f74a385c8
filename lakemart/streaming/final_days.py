"""Daily KPIs that become final once a day's order lines can no longer arrive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.calendar import utc_date
from lakemart.operators import metrics, model
from lakemart.operators.dedup import latest_per_key
from lakemart.schemas import ORDER_FEED

FINAL_KPI_SCHEMA = ("date_key date, total_transactions bigint, unique_customers bigint, "
                    "total_revenue decimal(38,2), avg_order_value decimal(38,2), total_discounts decimal(38,2)")


def start_final_daily_kpis(spark: SparkSession, stream: DataFrame, state_dir: str, kpi_dir: str, checkpoint_dir: str,
                           days_late: int = 7, available_now: bool = True) -> StreamingQuery:
    """Write each day's KPIs once, as soon as a row has landed more than ``days_late`` days after it.

    ``stream`` holds order rows in landing order. Rows that land later than that after
    their date are ignored, as are rows without a key, date or landing time. A line counts
    once a day, in its latest version; delivered with two dates, it counts on both.

    Lateness is measured against landing times, not against the dates of other rows, so a
    sale dated in the future closes no day. The state is the lines of open days alone: a
    micro-batch reads the state its predecessor left and writes its own, without the days
    that became final, to the other of two folders. Repeated after a stop, it therefore
    starts from the same state and writes the same files.
    """
    state, kpis = state_dir.rstrip("/"), kpi_dir.rstrip("/")

    def apply(batch: DataFrame, epoch: int) -> None:
        mine, previous = f"{state}/slot-{epoch % 2}", f"{state}/slot-{(epoch + 1) % 2}"
        landing_day = utc_date("_ingestion_timestamp")
        last_landing = batch.agg(F.max(landing_day).alias("day"))
        in_time = F.datediff(landing_day, "date") <= days_late
        rows = batch.where(in_time & F.col("transaction_id").isNotNull()).select(*ORDER_FEED.fieldNames())
        if epoch > 0:
            closed_by = spark.read.parquet(f"{previous}/last_landing")
            last_landing = last_landing.unionAll(closed_by).agg(F.max("day").alias("day"))
            rows = rows.where(~_final(closed_by.first().day, days_late)) \
                .unionByName(spark.read.schema(ORDER_FEED).parquet(f"{previous}/open_lines"))
        last_landing.write.mode("overwrite").parquet(f"{mine}/last_landing")
        final = _final(spark.read.parquet(f"{mine}/last_landing").first().day, days_late)
        lines = latest_per_key(rows, ["transaction_id", "date"])
        lines.where(~final).write.mode("overwrite").parquet(f"{mine}/open_lines")
        metrics.kpi_daily(model.fact_sales(lines.where(final)), None).drop("_computed_at") \
            .write.mode("overwrite").parquet(f"{kpis}/epoch={epoch}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _final(last_landing, days_late: int):
    """True for a ``date`` that the last landing day closes; none is closed before anything has landed."""
    return F.coalesce(F.datediff(F.lit(last_landing).cast("date"), "date") > days_late, F.lit(False))


def final_kpis(spark: SparkSession, kpi_dir: str) -> DataFrame:
    """The KPIs of all final days written by ``start_final_daily_kpis``."""
    columns = [c.split()[0] for c in FINAL_KPI_SCHEMA.split(", ")]
    return spark.read.schema(FINAL_KPI_SCHEMA).parquet(kpi_dir).select(*columns)
