"""Data quality: null keys, the warehouse contract and star-schema key audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F, types as T

from lakemart.functions.hashing import with_row_hash
from lakemart.operators.dedup import latest_per_key
from lakemart.schemas import WAREHOUSE


class ContractViolation(Exception):
    """Raised when a table breaks the warehouse contract; carries the report."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a row when any one key column is null; empty text is kept."""
    if not keys:
        raise ValueError("at least one key column is required")
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def clean(df: DataFrame, keys: list[str], hash_columns: list[str] | None = None) -> DataFrame:
    """Silver cleansing: latest row per key, rows with a null key dropped, plus ``_row_hash``."""
    return with_row_hash(latest_per_key(drop_null_keys(df, keys), keys), hash_columns)


def _with_defaults(df: DataFrame, table: str) -> DataFrame:
    """The table with the warehouse's default in place of a missing ``discount`` or ``_computed_at``."""
    defaults = {"discount": F.lit(0).cast("decimal(5,4)"), "_computed_at": F.current_timestamp()}
    return df.withColumns({name: value for name, value in defaults.items()
                           if name in WAREHOUSE[table].names and name not in df.columns})


def _contract_checks(df: DataFrame, table: str) -> list[tuple]:
    """(rule, column, condition of a violation) of every rule that the columns' own types don't ensure."""
    checks = []
    for field in WAREHOUSE[table]:
        value, declared, given = F.col(field.name), field.dataType, df.schema[field.name].dataType
        if not field.nullable:
            checks.append(("not_null", field.name, value.isNull()))
        if isinstance(declared, T.VarcharType):
            checks.append((f"max_length_{declared.length}", field.name, F.length(value) > declared.length))
        elif isinstance(declared, T.DecimalType) and given != declared:
            whole_digits = declared.precision - declared.scale
            checks.append((f"fits_{declared.precision}_{declared.scale}", field.name,
                           F.abs(F.round(value, declared.scale)) >= F.lit(10 ** whole_digits)))
        elif isinstance(declared, T.IntegerType) and given != declared:
            checks.append(("fits_int", field.name, F.abs(value) >= F.lit(2 ** 31)))
    return checks


def contract_report(df: DataFrame, table: str) -> DataFrame:
    """Violation counts per rule and column of one of the warehouse's tables, in one pass.

    Rules: ``not_null`` (nulls), ``max_length_<n>`` (longer texts), ``fits_<p>_<s>``
    (values that, rounded to s digits, need more than p in all) and ``fits_int``.
    """
    df = _with_defaults(df, table)
    checks = _contract_checks(df, table)
    counts = df.agg(*[F.count_if(F.coalesce(broken, F.lit(False))).alias(f"v{i}")
                      for i, (_, _, broken) in enumerate(checks)])
    stack = ", ".join(f"'{rule}', '{column}', v{i}" for i, (rule, column, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (rule, column, violations)")


def fact_contract_report(fact: DataFrame) -> DataFrame:
    """Violation counts per rule and column over the whole sales fact."""
    return contract_report(fact, "fact_sales")


def column_report(df: DataFrame, table: str) -> DataFrame:
    """Per column of one of the warehouse's tables: nulls where none are allowed and values too
    large for the declared type, and whether the whole table is free of both (``accepted``)."""
    df = _with_defaults(df, table)
    checks = _contract_checks(df, table)

    def violations(name: str, nulls: bool):
        broken = [condition for rule, column, condition in checks if column == name and (rule == "not_null") == nulls]
        return F.count_if(F.coalesce(broken[0], F.lit(False))) if broken else F.lit(0).cast("long")

    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), violations(name, True).alias("null_violations"),
                                 violations(name, False).alias("size_violations")) for name in WAREHOUSE[table].names])
    accepted = F.forall("columns", lambda c: c.null_violations + c.size_violations == 0)
    return df.agg(columns.alias("columns")) \
        .select(F.lit(table).alias("table_name"), F.explode("columns").alias("__c"), accepted.alias("accepted")) \
        .select("table_name", "__c.*", "accepted")


def declared_rows(df: DataFrame, table: str) -> DataFrame:
    """The table with defaults filled in and types cast as the warehouse declares them, money rounded to cents."""
    stored = lambda kind: "string" if isinstance(kind, T.VarcharType) else kind
    return _with_defaults(df, table).select(*[F.col(f.name).cast(stored(f.dataType)) for f in WAREHOUSE[table]])


def warehouse_rows(df: DataFrame, table: str) -> DataFrame:
    """The table as ``declared_rows`` gives it.

    Raises ContractViolation, with the report, when any row breaks the declaration.
    """
    enforce([r.asDict() for r in contract_report(df, table).collect()])
    return declared_rows(df, table)


def enforce(report_rows: list) -> None:
    """Raise ContractViolation when any rule of a collected report has violations."""
    bad = [r for r in report_rows if r["violations"]]
    if bad:
        detail = ", ".join(f"{r['rule']}({r['column']})={r['violations']}" for r in bad)
        raise ContractViolation(f"gold contract violated: {detail}", report_rows)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value, nulls compared as equal (one-row count)."""
    return df.groupBy(key).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is null or missing from the dimension (one-row count)."""
    missing = fact.groupBy(key).count().join(dim.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))


def key_violations(dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                   fact: DataFrame, kpi: DataFrame) -> DataFrame:
    """Eight audit rows: five primary-key duplicate counts and three foreign-key orphan counts."""
    parts = [
        ("duplicate_key", "dim_date", "date_key", duplicate_keys(dim_date, "date_key")),
        ("duplicate_key", "dim_customer", "customer_id", duplicate_keys(dim_customer, "customer_id")),
        ("duplicate_key", "dim_product", "product_id", duplicate_keys(dim_product, "product_id")),
        ("duplicate_key", "fact_sales", "transaction_id", duplicate_keys(fact, "transaction_id")),
        ("duplicate_key", "kpi_daily_summary", "date_key", duplicate_keys(kpi, "date_key")),
        ("orphan_key", "fact_sales", "date_key", orphan_keys(fact, dim_date, "date_key")),
        ("orphan_key", "fact_sales", "customer_id", orphan_keys(fact, dim_customer, "customer_id")),
        ("orphan_key", "fact_sales", "product_id", orphan_keys(fact, dim_product, "product_id")),
    ]
    frames = [df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"), "violations")
              for check, table, column, df in parts]
    return reduce(DataFrame.unionAll, frames)
