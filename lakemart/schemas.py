"""Declared schemas of the landed feeds and of the gold star schema."""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_COLUMNS = ["_ingestion_timestamp", "_source_file", "_batch_id"]

AUDIT_FIELDS = [
    T.StructField("_ingestion_timestamp", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_batch_id", T.StringType()),
]

# Business columns of an order line as the source system delivers it.
ORDER_LINE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("profit_margin", T.DecimalType(5, 4)),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("handling_days", T.IntegerType()),
])

ORDER_FEED = T.StructType(ORDER_LINE.fields + AUDIT_FIELDS)

# Business columns of a customer master record.
CUSTOMER_RECORD = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
])

CUSTOMER_FEED = T.StructType(CUSTOMER_RECORD.fields + AUDIT_FIELDS)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_RECORD.fields]

FACT_COLUMNS = ["transaction_id", "date_key", "customer_id", "product_id", "quantity",
                "unit_price", "discount", "net_revenue", "gross_revenue"]

KPI_COLUMNS = ["date_key", "total_transactions", "unique_customers", "total_revenue",
               "avg_order_value", "total_discounts", "_computed_at"]

def _declared(required: dict, optional: dict) -> T.StructType:
    return T.StructType([T.StructField(name, kind, nullable=False) for name, kind in required.items()]
                        + [T.StructField(name, kind) for name, kind in optional.items()])


_CENTS = T.DecimalType(14, 2)

# The warehouse's tables: columns that must have a value, then those that may be null.
WAREHOUSE = {
    "dim_date": _declared({
        "date_key": T.DateType(), "year": T.IntegerType(), "month": T.IntegerType(), "day_of_week": T.IntegerType(),
        "month_name": T.VarcharType(20), "quarter": T.IntegerType(), "is_weekend": T.BooleanType()}, {}),
    "dim_customer": _declared({"customer_id": T.VarcharType(50)}, {
        "customer_name": T.VarcharType(200), "segment": T.VarcharType(50), "region": T.VarcharType(50),
        "city": T.VarcharType(100), "state": T.VarcharType(100), "country": T.VarcharType(100)}),
    "dim_product": _declared({"product_id": T.VarcharType(50)}, {
        "product_name": T.VarcharType(200), "category": T.VarcharType(100), "sub_category": T.VarcharType(100),
        "brand": T.VarcharType(100)}),
    "fact_sales": _declared({
        "transaction_id": T.VarcharType(50), "date_key": T.DateType(), "customer_id": T.VarcharType(50),
        "product_id": T.VarcharType(50), "quantity": T.IntegerType(), "unit_price": T.DecimalType(12, 2),
        "net_revenue": _CENTS, "gross_revenue": _CENTS}, {"discount": T.DecimalType(5, 4)}),
    "kpi_daily_summary": _declared({"date_key": T.DateType()}, {
        "total_transactions": T.IntegerType(), "unique_customers": T.IntegerType(), "total_revenue": _CENTS,
        "avg_order_value": _CENTS, "total_discounts": _CENTS, "_computed_at": T.TimestampType()}),
}

# Declared text lengths of the warehouse's tables.
WAREHOUSE_LENGTHS = {table: {f.name: f.dataType.length for f in declared if isinstance(f.dataType, T.VarcharType)}
                     for table, declared in WAREHOUSE.items()}


def business_columns(columns: list[str]) -> list[str]:
    """Columns that carry business meaning: those not starting with an underscore."""
    return [c for c in columns if not c.startswith("_")]

FACT_SALES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date_key", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("net_revenue", T.DecimalType(38, 6)),
    T.StructField("gross_revenue", T.DecimalType(23, 2)),
])
