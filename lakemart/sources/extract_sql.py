"""DuckDB SQL stating what the order-extract queries return, over the landed tables."""

_NUM = "regexp_matches(trim({c}, ' \t\n\r'), '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')"
_INT = "regexp_matches(trim({c}, ' \t\n\r'), '^-?[0-9]+$')"


def _valid(c: str) -> str:
    return "coalesce(" + (_INT if c == "quantity" else _NUM).format(c=c) + ", false)"


_COLS = ["quantity", "unit_price", "discount", "gross_revenue", "net_revenue", "profit"]
_ALL_VALID = " AND ".join(_valid(c) for c in _COLS)

ORDER_EXTRACT_REJECTS = f"""
SELECT order_id,
       CASE {' '.join(f"WHEN NOT {_valid(c)} THEN '{c}'" for c in _COLS)} END AS "column",
       CASE {' '.join(f"WHEN NOT {_valid(c)} THEN {c}" for c in _COLS)} END AS raw_value
FROM order_extract WHERE NOT ({_ALL_VALID})"""


def _num(c: str, t: str) -> str:
    return f"TRY_CAST(trim({c}, ' \t\n\r') AS {t})"


CONFORM_ORDERS = f"""
SELECT order_id AS transaction_id,
       CASE WHEN regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(order_date AS DATE) END
         AS date_key,
       customer_id, product_id, {_num('quantity', 'INTEGER')} AS quantity,
       {_num('unit_price', 'DECIMAL(12,2)')} AS unit_price, {_num('discount', 'DECIMAL(5,4)')} AS discount,
       {_num('net_revenue', 'DECIMAL(14,2)')} AS net_revenue, {_num('gross_revenue', 'DECIMAL(14,2)')} AS gross_revenue
FROM order_extract WHERE {_ALL_VALID}"""

REVENUE_RECONCILIATION = f"""
WITH r AS (
  SELECT order_id, {_num('quantity', 'INTEGER')} AS q, {_num('unit_price', 'DECIMAL(20,6)')} AS p,
         {_num('discount', 'DECIMAL(20,8)')} AS d, {_num('gross_revenue', 'DECIMAL(14,2)')} AS stored_gross,
         {_num('net_revenue', 'DECIMAL(14,2)')} AS stored_net
  FROM order_extract WHERE {_ALL_VALID}),
g AS (SELECT *, CAST(round(q * p, 2) AS DECIMAL(14,2)) AS computed_gross FROM r),
n AS (SELECT *, CAST(round(computed_gross * (1 - d), 2) AS DECIMAL(14,2)) AS computed_net FROM g)
SELECT order_id, stored_gross, computed_gross, stored_net, computed_net,
       CAST(stored_net - computed_net AS DECIMAL(14,2)) AS net_difference
FROM n WHERE stored_gross IS DISTINCT FROM computed_gross OR stored_net IS DISTINCT FROM computed_net"""

EXTRACT_KPI_DAILY = f"""
WITH o AS ({CONFORM_ORDERS})
SELECT date_key, count(DISTINCT transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       round(sum(net_revenue), 2) AS total_revenue,
       coalesce(CASE WHEN count(DISTINCT transaction_id) > 0 THEN
         CAST(sign(CAST(sum(net_revenue) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(net_revenue) * 1000000 AS HUGEINT))
           + CAST(count(DISTINCT transaction_id) AS HUGEINT) * 10000)
           // (2 * CAST(count(DISTINCT transaction_id) AS HUGEINT) * 10000)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       END, 0) AS avg_order_value,
       round(sum(gross_revenue - net_revenue), 2) AS total_discounts
FROM o WHERE date_key IS NOT NULL GROUP BY date_key ORDER BY date_key DESC"""

_TYPES = dict(zip(_COLS, ["INTEGER", "DECIMAL(14,2)", "DECIMAL(5,4)", "DECIMAL(14,2)", "DECIMAL(14,2)", "DECIMAL(14,2)"]))
_READABLE = f"({_ALL_VALID} AND " + " AND ".join(f"{_num(c, t)} IS NOT NULL" for c, t in _TYPES.items()) + ")"
_TYPED = "order_id, order_date, ship_date, ship_mode, customer_id, product_id, " + ", ".join(f"{_num(c, t)} AS {c}" for c, t in _TYPES.items())

REPAIR_ORDER_EXTRACT = f"""
SELECT {_TYPED}, 'extract' AS origin FROM order_extract WHERE {_READABLE}
UNION ALL
SELECT {_TYPED}, 'resend' FROM (
  SELECT * FROM extract_resend WHERE {_READABLE} AND order_id IN (SELECT order_id FROM order_extract WHERE NOT {_READABLE})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp DESC,
    {', '.join(f"{c} DESC NULLS LAST" for c in ['order_date', 'ship_date', 'ship_mode', 'customer_id', 'product_id', *_COLS])}) = 1)"""
