"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest

from lakemart.session import build_session


def data_dir(scale: str) -> str:
    """A folder of landed tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("lakemart-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakemart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lakemart-test-")


TABLES = ["order_feed", "customer_feed", "product_catalog", "order_extract", "ingestion_config", "return_feed", "stock_levels",
          "customer_contacts", "extract_resend"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """Values as comparable plain Python: UTC-naive times, numbers as rounded decimals."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).normalize() if isinstance(v, decimal.Decimal) else decimal.Decimal(v)
    return v


def norm_row(r) -> tuple:
    return tuple(norm(v) for v in r)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    """The Spark result equals the SQL result as a multiset of rows (and in order when asked)."""
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_rows = [norm_row(r) for r in got]
    exp_rows = [norm_row(r) for r in expected]
    if ordered:
        assert got_rows == exp_rows
    else:
        cg, ce = Counter(got_rows), Counter(exp_rows)
        missing = list((ce - cg).items())[:5]
        extra = list((cg - ce).items())[:5]
        assert not missing and not extra, f"missing={missing} extra={extra}"
