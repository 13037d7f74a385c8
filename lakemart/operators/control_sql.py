"""DuckDB SQL stating what the jobs that settle, reconcile and close return, over the landed tables."""

from lakemart.operators.gold_sql import FACT, NET
from lakemart.operators.silver_sql import ORDER_LINE_LATEST_FIRST


def _latest(table: str, keys: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ingestion_timestamp", *columns])
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


RETURNS = _latest("(SELECT * FROM return_feed WHERE return_id IS NOT NULL)", "return_id",
                  ["transaction_id", "returned_on", "quantity", "reason", "_source_file", "_batch_id"])
COUNTS = _latest("stock_levels", "location_id, product_id, counted_on", ["units_on_hand", "units_received", "_source_file", "_batch_id"])

SETTLE_RETURNS = f"""
WITH c AS (SELECT r.return_id, r.transaction_id, r.quantity, r.returned_on, f.quantity AS sold, f.unit_price, f.discount,
                  CASE WHEN r.quantity >= 1 AND f.quantity >= 1 THEN r.quantity ELSE 0 END AS asked
           FROM {RETURNS} r LEFT JOIN {FACT} f USING (transaction_id)),
a AS (SELECT *, CASE WHEN asked = 0 THEN 0 ELSE greatest(0, least(asked, sold - coalesce((
          SELECT sum(o.asked) FROM c o WHERE o.transaction_id = c.transaction_id
          AND (coalesce(o.returned_on, '9999-01-01'), o.return_id) < (coalesce(c.returned_on, '9999-01-01'), c.return_id)), 0))) END AS accepted FROM c)
SELECT return_id, transaction_id, quantity, CAST(accepted AS INTEGER) AS accepted_quantity,
       CASE WHEN accepted = 0 THEN 0 ELSE CAST(round(CAST(accepted * unit_price * (1 - coalesce(discount, 0)) AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) END
         AS refund FROM a"""

RECONCILE_STOCK = f"""
WITH c AS (SELECT product_id, counted_on, CASE WHEN count(units_on_hand) = count(*) THEN sum(units_on_hand) END AS units,
                  coalesce(sum(units_received), 0) AS received FROM {COUNTS} GROUP BY ALL),
p AS (SELECT *, lag(counted_on) OVER w AS previous, lag(units) OVER w AS opening FROM c WINDOW w AS (PARTITION BY product_id ORDER BY counted_on)),
s AS (SELECT *, coalesce((SELECT sum(f.quantity) FROM {FACT} f WHERE f.product_id = p.product_id AND f.date_key > p.previous
                          AND f.date_key <= p.counted_on), 0) AS sold FROM p WHERE previous IS NOT NULL)
SELECT product_id, counted_on, previous AS previous_count, opening AS opening_units, received AS received_units, sold AS sold_units,
       units AS counted_units, units - (opening + received - sold) AS difference FROM s"""

CLOSE_MONTHS = f"""
WITH o AS (SELECT *, coalesce(date_trunc('month', _ingestion_timestamp), (SELECT date_trunc('month', min(_ingestion_timestamp)) FROM order_feed)) AS landed
           FROM order_feed WHERE transaction_id IS NOT NULL),
m AS (SELECT DISTINCT landed AS booked FROM o),
b AS (SELECT booked, date_trunc('month', date) AS sale, sum(coalesce({NET}, 0)) AS total FROM (
        SELECT * FROM m JOIN o ON o.landed <= m.booked
        QUALIFY row_number() OVER (PARTITION BY booked, transaction_id ORDER BY {ORDER_LINE_LATEST_FIRST}) = 1) GROUP BY ALL),
g AS (SELECT m.booked, s.sale, coalesce(b.total, 0) AS total FROM m CROSS JOIN (SELECT DISTINCT sale FROM b) s
      LEFT JOIN b ON b.booked = m.booked AND b.sale IS NOT DISTINCT FROM s.sale),
d AS (SELECT booked, sale, total - coalesce(lag(total) OVER (PARTITION BY sale ORDER BY booked), 0) AS net FROM g)
SELECT CAST(booked AS DATE) AS booked_month, CAST(sale AS DATE) AS sale_month, CAST(round(net, 2) AS DECIMAL(38,2)) AS booked_revenue FROM d WHERE net <> 0"""


def _profile(table: str, columns: list[str]) -> str:
    month = "coalesce(date_trunc('month', _ingestion_timestamp), TIMESTAMPTZ '0001-01-01')"
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(nullif(month, TIMESTAMPTZ '0001-01-01') AS DATE) AS landed_month, count(*) AS row_count,
       count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_values, count(DISTINCT CASE WHEN month = seen THEN v END) AS new_values
FROM (SELECT {c} AS v, {month} AS month, min({month}) OVER (PARTITION BY {c}) AS seen FROM {table}) GROUP BY month""" for c in columns)


PROFILE_DELIVERIES = " UNION ALL ".join([
    _profile("order_feed", ["transaction_id", "order_id", "date", "customer_id", "product_id", "quantity", "unit_price", "discount", "profit_margin",
                            "ship_mode", "handling_days"]),
    _profile("customer_feed", ["customer_id", "customer_name", "segment", "region", "city", "state", "country"]),
    _profile("product_catalog", ["product_id", "product_name", "category", "sub_category", "brand"]),
    _profile("return_feed", ["return_id", "transaction_id", "returned_on", "quantity", "reason"]),
    _profile("stock_levels", ["location_id", "product_id", "counted_on", "units_on_hand", "units_received"])])
