"""DuckDB SQL stating what the gold, reporting and serving queries return, over the
landed tables registered as views under their names. Used to test the Spark jobs."""

from lakemart.operators.silver_sql import CLEAN_ORDERS, CUSTOMER_HISTORY, DEDUP_LATEST_CUSTOMERS, ORDER_LINE_LATEST_FIRST

SILVER = f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {ORDER_LINE_LATEST_FIRST}) AS rn
  FROM order_feed WHERE transaction_id IS NOT NULL) WHERE rn = 1)"""

NET = "CAST(quantity * unit_price * (1 - coalesce(discount, 0)) AS DECIMAL(38,6))"
GROSS = "CAST(quantity * unit_price AS DECIMAL(38,2))"

FACT_SALES = f"""
SELECT transaction_id, date AS date_key, customer_id, product_id, quantity, unit_price, discount,
       {NET} AS net_revenue, {GROSS} AS gross_revenue
FROM {SILVER}"""

FACT = f"({FACT_SALES})"


def cents_avg(total: str, count: str) -> str:
    """Exact quotient rounded half away from zero to cents, in integer arithmetic."""
    u = f"CAST(({total}) * 1000000 AS HUGEINT)"
    d = f"(CAST(({count}) AS HUGEINT) * 10000)"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(sign({u}) * ((2 * abs({u}) + {d}) // (2 * {d})) AS DECIMAL(38,0))"
            f" * CAST(0.01 AS DECIMAL(3,2)) END")


DIM_DATE = f"""
SELECT DISTINCT date_key, year(date_key) AS year, month(date_key) AS month,
       dayofweek(date_key) + 1 AS day_of_week, monthname(date_key) AS month_name,
       quarter(date_key) AS quarter, dayofweek(date_key) IN (0, 6) AS is_weekend
FROM {FACT} WHERE date_key IS NOT NULL"""

DIM_PRODUCT = """
SELECT product_id, product_name, category, sub_category,
       coalesce(brand, nullif(regexp_extract(product_name, '\\S+'), '')) AS brand
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _ingestion_timestamp DESC) AS rn
      FROM product_catalog) WHERE rn = 1"""

DIM_CUSTOMER = f"""
SELECT customer_id, customer_name, segment, region, city, state, country
FROM ({DEDUP_LATEST_CUSTOMERS}) WHERE customer_id IS NOT NULL"""

ORDER_ECONOMICS = f"""
WITH g AS (SELECT transaction_id, discount, profit_margin,
                  round(CAST(quantity * unit_price AS DECIMAL(38,6)), 2) AS gross FROM {SILVER}),
n AS (SELECT *, round(gross * (1 - coalesce(discount, 0)), 2) AS net FROM g)
SELECT transaction_id, CAST(gross AS DECIMAL(14,2)) AS gross_revenue, CAST(net AS DECIMAL(14,2)) AS net_revenue,
       CAST(round(net * profit_margin, 2) AS DECIMAL(14,2)) AS profit FROM n"""

SHIP_DATES = f"""
SELECT transaction_id, date, ship_mode, handling_days,
       CAST(date + INTERVAL 1 DAY * (CASE ship_mode WHEN 'Standard Class' THEN 5 WHEN 'Second Class' THEN 3
            WHEN 'First Class' THEN 2 WHEN 'Same Day' THEN 0 END + handling_days) AS DATE) AS ship_date
FROM {SILVER}"""

KPI_DAILY = f"""
SELECT date_key, count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       round(sum(net_revenue), 2) AS total_revenue,
       {cents_avg('sum(net_revenue)', 'count(net_revenue)')} AS avg_order_value,
       round(sum(gross_revenue - net_revenue), 2) AS total_discounts,
       TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _computed_at
FROM {FACT} GROUP BY date_key"""

KPI_DAILY_PER_ORDER = f"""
SELECT date AS date_key, count(DISTINCT order_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers, round(sum({NET}), 2) AS total_revenue,
       coalesce({cents_avg(f'sum({NET})', 'count(DISTINCT order_id)')}, 0) AS avg_order_value,
       round(sum({GROSS} - {NET}), 2) AS total_discounts
FROM {SILVER} WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY date ORDER BY date DESC"""

KPI_DATE_RANGE = f"""
SELECT * EXCLUDE (_computed_at) FROM ({KPI_DAILY})
WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' ORDER BY date_key DESC"""

MONTHLY_REVENUE = f"""
SELECT year(date_key) AS year, month(date_key) AS month, monthname(date_key) AS month_name,
       count(DISTINCT transaction_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       round(sum(net_revenue), 2) AS total_revenue,
       {cents_avg('sum(net_revenue)', 'count(net_revenue)')} AS avg_order_value
FROM {FACT} WHERE date_key IS NOT NULL GROUP BY ALL ORDER BY year, month"""

CUSTOMER_SEGMENTS = f"""
SELECT c.segment, c.region, count(DISTINCT f.customer_id) AS customer_count,
       round(sum(f.net_revenue), 2) AS total_revenue,
       {cents_avg('sum(f.net_revenue)', 'count(f.net_revenue)')} AS avg_revenue_per_order,
       count(DISTINCT f.transaction_id) AS total_orders
FROM {FACT} f JOIN ({DIM_CUSTOMER}) c ON f.customer_id = c.customer_id GROUP BY ALL"""

PRODUCT_PERFORMANCE = f"""
SELECT p.category, p.sub_category, count(DISTINCT f.transaction_id) AS total_orders,
       sum(f.quantity) AS total_units_sold, round(sum(f.net_revenue), 2) AS total_revenue,
       round(sum(f.gross_revenue - f.net_revenue), 2) AS total_discount_given
FROM {FACT} f JOIN ({DIM_PRODUCT}) p ON f.product_id = p.product_id GROUP BY ALL"""

REGION_MONTH_REVENUE = f"""
SELECT year(f.date_key) AS year, month(f.date_key) AS month, c.region,
       round(sum(f.net_revenue), 2) AS total_revenue, count(DISTINCT f.customer_id) AS unique_customers,
       count(DISTINCT f.transaction_id) AS total_orders
FROM {FACT} f JOIN ({DIM_CUSTOMER}) c ON f.customer_id = c.customer_id
WHERE f.date_key IS NOT NULL GROUP BY ALL"""

WEEKDAY_REVENUE_PROFILE = f"""
SELECT dayofweek(date_key) + 1 AS day_of_week, dayofweek(date_key) IN (0, 6) AS is_weekend,
       count(DISTINCT date_key) AS trading_days, round(sum(net_revenue), 2) AS total_revenue,
       {cents_avg('sum(net_revenue)', 'count(DISTINCT date_key)')} AS avg_daily_revenue
FROM {FACT} WHERE date_key IS NOT NULL GROUP BY ALL"""

CATEGORY_PROFIT = f"""
SELECT p.category, p.sub_category, sum(e.net_revenue) AS total_net, sum(e.profit) AS total_profit,
       CASE WHEN sum(e.net_revenue) <> 0 THEN CAST(sum(e.profit) AS DOUBLE) / CAST(sum(e.net_revenue) AS DOUBLE) END
         AS margin
FROM ({ORDER_ECONOMICS}) e JOIN {FACT} f USING (transaction_id)
JOIN ({DIM_PRODUCT}) p ON f.product_id = p.product_id GROUP BY ALL"""

CUSTOMER_PURCHASE_SUMMARY = f"""
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS lines,
       count(DISTINCT order_id) AS orders, round(sum({NET}), 2) AS total_revenue
FROM {SILVER} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

SALES_BY_CUSTOMER = f"SELECT * FROM {FACT} WHERE customer_id = 'CUST-0000000001'"

SALES_PAGE = f"""
SELECT * FROM {FACT} WHERE customer_id = 'CUST-0000000001'
ORDER BY date_key DESC NULLS LAST, transaction_id LIMIT 50 OFFSET 100"""

SALES_PAGE_INFO = f"""
SELECT 3 AS page, 50 AS page_size, count(*) AS total, (count(*) + 49) // 50 AS total_pages
FROM {FACT} WHERE customer_id = 'CUST-0000000001'"""

TOP_CUSTOMERS = f"""
SELECT f.customer_id, c.customer_name, c.segment, round(sum(f.net_revenue), 2) AS total_revenue,
       count(DISTINCT f.transaction_id) AS total_orders
FROM {FACT} f JOIN ({DIM_CUSTOMER}) c ON f.customer_id = c.customer_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, f.customer_id LIMIT 10"""

TOP_CUSTOMERS_WITH_UNKNOWN = f"""
WITH t AS (SELECT customer_id, sum(net_revenue) AS exact, count(DISTINCT transaction_id) AS total_orders
           FROM {FACT} WHERE customer_id IS NOT NULL GROUP BY customer_id
           ORDER BY exact DESC NULLS LAST, customer_id LIMIT 10)
SELECT t.customer_id, coalesce(c.customer_name, '') AS customer_name, coalesce(c.segment, '') AS segment,
       round(t.exact, 2) AS total_revenue, t.total_orders
FROM t LEFT JOIN ({DIM_CUSTOMER}) c USING (customer_id) ORDER BY t.exact DESC NULLS LAST, t.customer_id"""

STAR_JOIN = f"""
SELECT f.*, d.year, d.month, d.is_weekend, c.segment, c.region, p.category, p.sub_category
FROM {FACT} f JOIN ({DIM_DATE}) d ON f.date_key = d.date_key
JOIN ({DIM_CUSTOMER}) c ON f.customer_id = c.customer_id
JOIN ({DIM_PRODUCT}) p ON f.product_id = p.product_id"""

KEY_VIOLATIONS = f"""
WITH f AS {FACT}
SELECT 'duplicate_key' AS "check", 'dim_date' AS table_name, 'date_key' AS column_name,
       (SELECT count(*) - count(DISTINCT date_key) FROM ({DIM_DATE})) AS violations
UNION ALL SELECT 'duplicate_key', 'dim_customer', 'customer_id',
       (SELECT count(*) - count(DISTINCT customer_id) FROM ({DIM_CUSTOMER}))
UNION ALL SELECT 'duplicate_key', 'dim_product', 'product_id',
       (SELECT count(*) - count(DISTINCT product_id) FROM ({DIM_PRODUCT}))
UNION ALL SELECT 'duplicate_key', 'fact_sales', 'transaction_id', (SELECT count(*) - count(DISTINCT transaction_id) FROM f)
UNION ALL SELECT 'duplicate_key', 'kpi_daily_summary', 'date_key',
       (SELECT count(*) - count(DISTINCT coalesce(CAST(date_key AS VARCHAR), '~')) FROM ({KPI_DAILY}))
UNION ALL SELECT 'orphan_key', 'fact_sales', 'date_key',
       (SELECT count(*) FROM f WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM ({DIM_DATE})))
UNION ALL SELECT 'orphan_key', 'fact_sales', 'customer_id',
       (SELECT count(*) FROM f WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM ({DIM_CUSTOMER})))
UNION ALL SELECT 'orphan_key', 'fact_sales', 'product_id',
       (SELECT count(*) FROM f WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ({DIM_PRODUCT})))"""

FACT_CONTRACT_REPORT = f"""
WITH f AS {FACT}
SELECT 'not_null' AS rule, 'transaction_id' AS "column", count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM f
UNION ALL SELECT 'not_null', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM f
UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM f
UNION ALL SELECT 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM f
UNION ALL SELECT 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM f
UNION ALL SELECT 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM f
UNION ALL SELECT 'not_null', 'net_revenue', count(*) FILTER (WHERE net_revenue IS NULL) FROM f
UNION ALL SELECT 'not_null', 'gross_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM f
UNION ALL SELECT 'max_length_50', 'transaction_id', count(*) FILTER (WHERE length(transaction_id) > 50) FROM f
UNION ALL SELECT 'max_length_50', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50) FROM f
UNION ALL SELECT 'max_length_50', 'product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM f
UNION ALL SELECT 'fits_14_2', 'net_revenue', count(*) FILTER (WHERE abs(round(net_revenue, 2)) >= 1000000000000) FROM f
UNION ALL SELECT 'fits_14_2', 'gross_revenue', count(*) FILTER (WHERE abs(round(gross_revenue, 2)) >= 1000000000000) FROM f"""

STAGE_ROW_COUNTS = f"""
SELECT 'bronze_orders' AS stage, (SELECT count(*) FROM order_feed) AS row_count
UNION ALL SELECT 'orders_deduplicated', (SELECT count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) FROM order_feed)
UNION ALL SELECT 'silver_orders', (SELECT count(DISTINCT transaction_id) FROM order_feed)
UNION ALL SELECT 'bronze_customers', (SELECT count(*) FROM customer_feed)
UNION ALL SELECT 'silver_customers', (SELECT count(DISTINCT customer_id) FROM customer_feed)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM ({DIM_DATE}))
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM ({DIM_CUSTOMER}))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({DIM_PRODUCT}))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM {FACT})
UNION ALL SELECT 'kpi_daily_summary', (SELECT count(*) FROM ({KPI_DAILY}))"""

KPI_EARLY = KPI_DAILY.replace(
    "FROM order_feed WHERE transaction_id IS NOT NULL",
    "FROM order_feed WHERE transaction_id IS NOT NULL AND _ingestion_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'")

LATE_ARRIVAL_RESTATEMENT = f"""
WITH b AS (SELECT * FROM ({KPI_EARLY}) WHERE date_key IS NOT NULL),
a AS (SELECT * FROM ({KPI_DAILY}) WHERE date_key IS NOT NULL)
SELECT coalesce(a.date_key, b.date_key) AS date_key, b.total_revenue AS revenue_before,
       a.total_revenue AS revenue_after, b.total_transactions AS transactions_before,
       a.total_transactions AS transactions_after
FROM b FULL OUTER JOIN a ON a.date_key = b.date_key
WHERE a.date_key IS NULL OR b.date_key IS NULL
   OR a.total_transactions IS DISTINCT FROM b.total_transactions
   OR a.unique_customers IS DISTINCT FROM b.unique_customers
   OR a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.avg_order_value IS DISTINCT FROM b.avg_order_value
   OR a.total_discounts IS DISTINCT FROM b.total_discounts"""

KPI_REFRESH = f"""
WITH t AS (SELECT * REPLACE (TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _computed_at) FROM ({KPI_EARLY})),
s AS (SELECT * REPLACE (TIMESTAMPTZ '2025-07-03 06:00:00+00' AS _computed_at) FROM ({KPI_DAILY}))
SELECT * FROM t WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM s WHERE date_key IS NOT NULL)
UNION ALL SELECT * FROM s"""

CUSTOMER_REVENUE_ASOF = f"""
WITH h AS ({CUSTOMER_HISTORY}),
firsts AS (SELECT customer_id, min(_valid_from) AS first_from FROM h GROUP BY customer_id),
s AS (SELECT transaction_id, customer_id, date, {NET} AS net, CAST(date AS TIMESTAMPTZ) AS t
      FROM {SILVER} WHERE date IS NOT NULL),
m AS (SELECT s.*, h.segment FROM s
      LEFT JOIN firsts fi ON s.customer_id = fi.customer_id
      LEFT JOIN h ON h.customer_id = s.customer_id
        AND ((h._valid_from <= s.t AND (h._valid_to IS NULL OR h._valid_to > s.t))
             OR (s.t < fi.first_from AND h._valid_from = fi.first_from)))
SELECT date_trunc('month', date)::DATE AS month, segment, round(sum(net), 2) AS total_revenue,
       count(*) AS total_transactions
FROM m GROUP BY ALL"""

ENRICH_ORDERS = f"""
WITH c AS ({DEDUP_LATEST_CUSTOMERS}),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY _ingestion_timestamp DESC) AS rn FROM product_catalog) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.product_id, coalesce(c.customer_name, '') AS customer_name,
       coalesce(c.segment, '') AS segment, coalesce(c.region, '') AS region,
       coalesce(p.category, '') AS category, coalesce(p.sub_category, '') AS sub_category,
       coalesce(p.product_name, '') AS product_name
FROM order_extract o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id"""

WRITE_ORDER_CSV = f"""
SELECT f.transaction_id, CAST(f.date_key AS VARCHAR) AS date_key, f.customer_id, f.product_id,
       CAST(f.quantity AS VARCHAR) AS quantity, CAST(f.unit_price AS VARCHAR) AS unit_price,
       CAST(f.discount AS VARCHAR) AS discount, CAST(e.gross_revenue AS VARCHAR) AS gross_revenue,
       CAST(e.net_revenue AS VARCHAR) AS net_revenue, CAST(e.profit AS VARCHAR) AS profit
FROM {FACT} f JOIN ({ORDER_ECONOMICS}) e USING (transaction_id)"""

KPI_DAILY_BOOKED = f"""
WITH f AS (SELECT transaction_id, date_key, customer_id, CAST(round(net_revenue, 2) AS DECIMAL(14,2)) AS net_revenue,
                  CAST(round(gross_revenue, 2) AS DECIMAL(14,2)) AS gross_revenue FROM {FACT})
SELECT date_key, count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers, round(sum(net_revenue), 2) AS total_revenue,
       {cents_avg('sum(net_revenue)', 'count(net_revenue)')} AS avg_order_value,
       round(sum(gross_revenue - net_revenue), 2) AS total_discounts,
       TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _computed_at
FROM f GROUP BY date_key"""

KPI_BOOKING_DIFFERENCES = f"""
WITH e AS ({KPI_DAILY}), b AS ({KPI_DAILY_BOOKED})
SELECT e.date_key, e.total_revenue AS exact_revenue, b.total_revenue AS booked_revenue,
       CAST(b.total_revenue - e.total_revenue AS DECIMAL(38,2)) AS revenue_difference,
       e.total_discounts AS exact_discounts, b.total_discounts AS booked_discounts
FROM e JOIN b ON e.date_key IS NOT DISTINCT FROM b.date_key
WHERE e.total_revenue IS DISTINCT FROM b.total_revenue OR e.total_discounts IS DISTINCT FROM b.total_discounts"""

COHORT_RETENTION = f"""
WITH sales AS (
  SELECT customer_id, date_trunc('month', date_key)::DATE AS month, net_revenue
  FROM {FACT} WHERE date_key IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, round(sum(net_revenue), 2) AS revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM {SILVER} WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b"""

# Silver order lines without the batch that delivered most rows.
WITHOUT_LARGEST_BATCH = CLEAN_ORDERS.replace("FROM order_feed", """FROM order_feed WHERE _batch_id <> (
  SELECT _batch_id FROM order_feed GROUP BY _batch_id ORDER BY count(*) DESC, _batch_id LIMIT 1)""")


def _column_violations(table: str, rows: str, required: str, texts: str = "", decimals: str = "") -> str:
    """Violations per column of a table: ``texts`` as name:length, ``decimals`` as name:integer digits:scale."""
    longest = dict(t.split(":") for t in texts.split())
    digits = {name: (whole, scale) for name, whole, scale in (d.split(":") for d in decimals.split())}
    free = [n for n in [*longest, *digits] if n not in required.split()]
    selects = []
    for name in required.split() + free + (["_computed_at", "total_transactions", "unique_customers"]
                                           if table == "kpi_daily_summary" else []):
        size = (f"length({name}) > {longest[name]}" if name in longest else
                f"abs(round({name}, {digits[name][1]})) >= 1{'0' * int(digits[name][0])}" if name in digits else "false")
        missing = f"{name} IS NULL" if name in required.split() else "false"
        selects.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                       f"count(*) FILTER ({missing}) AS null_violations, count(*) FILTER ({size}) AS size_violations "
                       f"FROM ({rows})")
    return " UNION ALL ".join(selects)


WAREHOUSE_VIOLATIONS = "SELECT *, sum(null_violations + size_violations) OVER (PARTITION BY table_name) = 0 AS accepted " \
    "FROM (" + " UNION ALL ".join([
        _column_violations("dim_date", DIM_DATE, "date_key year month day_of_week month_name quarter is_weekend",
                           "month_name:20"),
        _column_violations("dim_customer", DIM_CUSTOMER, "customer_id",
                           "customer_id:50 customer_name:200 segment:50 region:50 city:100 state:100 country:100"),
        _column_violations("dim_product", DIM_PRODUCT, "product_id",
                           "product_id:50 product_name:200 category:100 sub_category:100 brand:100"),
        _column_violations("fact_sales", FACT_SALES,
                           "transaction_id date_key customer_id product_id quantity unit_price net_revenue gross_revenue",
                           "transaction_id:50 customer_id:50 product_id:50",
                           "unit_price:10:2 discount:1:4 net_revenue:12:2 gross_revenue:12:2"),
        _column_violations("kpi_daily_summary", KPI_DAILY, "date_key", "",
                           "total_revenue:12:2 avg_order_value:12:2 total_discounts:12:2"),
    ]) + ")"
