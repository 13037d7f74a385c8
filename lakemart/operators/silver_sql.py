"""DuckDB SQL stating what the bronze and silver queries return, over the landed
tables registered as views under their names. Used to test the Spark jobs."""

# Latest-version order of order lines: landing time (null oldest), then the
# remaining columns in table order, greatest first, null lowest.
ORDER_LINE_LATEST_FIRST = """_ingestion_timestamp DESC NULLS LAST, order_id DESC NULLS LAST,
  date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
  quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount DESC NULLS LAST,
  profit_margin DESC NULLS LAST, ship_mode DESC NULLS LAST, handling_days DESC NULLS LAST,
  _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST"""

CUSTOMER_LATEST_FIRST = """_ingestion_timestamp DESC NULLS LAST, customer_name DESC NULLS LAST,
  segment DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
  country DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST"""

ORDER_HASH = """md5(concat_ws('||', coalesce(CAST(transaction_id AS VARCHAR), 'NULL'),
  coalesce(CAST(order_id AS VARCHAR), 'NULL'), coalesce(CAST(date AS VARCHAR), 'NULL'),
  coalesce(CAST(customer_id AS VARCHAR), 'NULL'), coalesce(CAST(product_id AS VARCHAR), 'NULL'),
  coalesce(CAST(quantity AS VARCHAR), 'NULL'), coalesce(CAST(unit_price AS VARCHAR), 'NULL'),
  coalesce(CAST(discount AS VARCHAR), 'NULL'), coalesce(CAST(profit_margin AS VARCHAR), 'NULL'),
  coalesce(CAST(ship_mode AS VARCHAR), 'NULL'), coalesce(CAST(handling_days AS VARCHAR), 'NULL')))"""

CUSTOMER_HASH = """md5(concat_ws('||', coalesce(customer_id, 'NULL'), coalesce(customer_name, 'NULL'),
  coalesce(segment, 'NULL'), coalesce(region, 'NULL'), coalesce(city, 'NULL'),
  coalesce(state, 'NULL'), coalesce(country, 'NULL')))"""

DEDUP_LATEST_ORDERS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {ORDER_LINE_LATEST_FIRST}) AS rn
  FROM order_feed) WHERE rn = 1"""

DEDUP_LATEST_CUSTOMERS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_LATEST_FIRST}) AS rn
  FROM customer_feed) WHERE rn = 1"""

DROP_NULL_ORDER_KEYS = "SELECT * FROM order_feed WHERE order_id IS NOT NULL AND transaction_id IS NOT NULL"

CUSTOMER_ROW_HASH = f"SELECT *, {CUSTOMER_HASH} AS _row_hash FROM customer_feed"

CLEAN_ORDERS = f"""
SELECT *, {ORDER_HASH} AS _row_hash FROM ({DEDUP_LATEST_ORDERS}) WHERE transaction_id IS NOT NULL"""

CLEAN_CUSTOMERS = f"""
SELECT *, {CUSTOMER_HASH} AS _row_hash FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_LATEST_FIRST}) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1)"""

CLEAN_EARLY_CUSTOMERS = CLEAN_CUSTOMERS.replace(
    "FROM customer_feed WHERE customer_id IS NOT NULL",
    "FROM customer_feed WHERE customer_id IS NOT NULL AND _ingestion_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'")

CLEAN_LATE_CUSTOMERS = CLEAN_CUSTOMERS.replace(
    "FROM customer_feed WHERE customer_id IS NOT NULL",
    "FROM customer_feed WHERE customer_id IS NOT NULL AND _ingestion_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

# Type 2 history from replaying every delivery in landing order.
CUSTOMER_HISTORY = f"""
WITH steps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _ingestion_timestamp
                                 ORDER BY {CUSTOMER_LATEST_FIRST}) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, lag(customer_name) OVER w AS p_name, lag(segment) OVER w AS p_segment,
         lag(region) OVER w AS p_region, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state,
         lag(country) OVER w AS p_country, row_number() OVER w AS n
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY _ingestion_timestamp)),
versions AS (
  SELECT * FROM marked
  WHERE n = 1 OR customer_name IS DISTINCT FROM p_name OR segment IS DISTINCT FROM p_segment
     OR region IS DISTINCT FROM p_region OR city IS DISTINCT FROM p_city
     OR state IS DISTINCT FROM p_state OR country IS DISTINCT FROM p_country)
SELECT customer_id, customer_name, segment, region, city, state, country,
       _ingestion_timestamp, _source_file, _batch_id, {CUSTOMER_HASH} AS _row_hash,
       _ingestion_timestamp AS _valid_from,
       lead(_ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY _ingestion_timestamp) AS _valid_to,
       lead(_ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY _ingestion_timestamp) IS NULL AS _is_current
FROM versions"""

CUSTOMER_SNAPSHOT_2024_06_30 = f"""
SELECT customer_id, customer_name, segment, region, city, state, country FROM ({CUSTOMER_HISTORY})
WHERE _valid_from <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND (_valid_to IS NULL OR _valid_to > TIMESTAMPTZ '2024-06-30 23:59:59+00')"""

SEGMENT_MIGRATIONS = f"""
WITH h AS ({CUSTOMER_HISTORY}),
p AS (SELECT customer_id, lag(segment) OVER w AS from_segment, segment AS to_segment,
             row_number() OVER w AS n
      FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY _valid_from))
SELECT from_segment, to_segment, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE n > 1 AND from_segment IS DISTINCT FROM to_segment GROUP BY ALL"""

DIM_CUSTOMER = f"""
SELECT customer_id, customer_name, segment, region, city, state, country
FROM ({DEDUP_LATEST_CUSTOMERS}) WHERE customer_id IS NOT NULL"""

SCD2_INITIAL_LOAD = f"""
SELECT *, TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _valid_from, CAST(NULL AS TIMESTAMPTZ) AS _valid_to,
       true AS _is_current FROM ({CLEAN_EARLY_CUSTOMERS})"""

def _scd2_merge(insert_changed: bool) -> str:
    changed_insert = "OR changed" if insert_changed else ""
    return f"""
WITH d1 AS ({CLEAN_EARLY_CUSTOMERS}), d2 AS ({CLEAN_LATE_CUSTOMERS}),
j AS (
  SELECT d1.customer_id AS c_id, d2.customer_id AS s_id,
         (d1.customer_id IS NOT NULL AND d2.customer_id IS NOT NULL AND (
          d1.customer_name IS DISTINCT FROM d2.customer_name OR d1.segment IS DISTINCT FROM d2.segment
          OR d1.region IS DISTINCT FROM d2.region OR d1.city IS DISTINCT FROM d2.city
          OR d1.state IS DISTINCT FROM d2.state OR d1.country IS DISTINCT FROM d2.country)) AS changed
  FROM d1 FULL OUTER JOIN d2 ON d1.customer_id = d2.customer_id)
SELECT d1.*, TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _valid_from,
       CASE WHEN j.changed THEN TIMESTAMPTZ '2025-07-03 06:00:00+00' END AS _valid_to,
       NOT j.changed AS _is_current
FROM d1 JOIN j ON d1.customer_id = j.c_id
UNION ALL
SELECT d2.*, TIMESTAMPTZ '2025-07-03 06:00:00+00', CAST(NULL AS TIMESTAMPTZ), true
FROM d2 JOIN j ON d2.customer_id = j.s_id WHERE j.c_id IS NULL {changed_insert}"""

SCD2_MERGE_CUSTOMERS = _scd2_merge(True)
SCD2_MERGE_CLOSE_ONLY = _scd2_merge(False)

BUILD_SILVER_CUSTOMERS = f"""
SELECT *, TIMESTAMPTZ '2025-07-02 06:00:00+00' AS _valid_from, CAST(NULL AS TIMESTAMPTZ) AS _valid_to,
       true AS _is_current FROM ({CLEAN_CUSTOMERS})"""

DUPLICATE_DELIVERY_REPORT = """
WITH b AS (
  SELECT _batch_id, max(_ingestion_timestamp) AS batch_time, count(*) AS row_count,
         count(DISTINCT transaction_id) AS distinct_keys,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys
  FROM order_feed GROUP BY _batch_id),
r AS (SELECT _batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_feed) GROUP BY _batch_id),
k AS (SELECT DISTINCT o._batch_id, o.transaction_id, b.batch_time
      FROM order_feed o JOIN b USING (_batch_id) WHERE o.transaction_id IS NOT NULL),
red AS (SELECT k._batch_id, count(*) AS redelivered_keys FROM k
        WHERE EXISTS (SELECT 1 FROM k k2 WHERE k2.transaction_id = k.transaction_id
                      AND k2.batch_time < k.batch_time) GROUP BY k._batch_id)
SELECT b._batch_id, b.batch_time, b.row_count, b.distinct_keys, b.null_keys,
       b.row_count - r.distinct_rows AS exact_repeats, coalesce(red.redelivered_keys, 0) AS redelivered_keys
FROM b JOIN r USING (_batch_id) LEFT JOIN red USING (_batch_id)"""

LATE_ARRIVAL_REPORT = """
WITH l AS (SELECT transaction_id, min(_ingestion_timestamp) AS first_landing, max(date) AS date
           FROM order_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(timezone('UTC', first_landing) AS DATE) - date > 7) AS late_lines,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', first_landing) AS DATE) - date > 7) AS DOUBLE)
         / count(*) AS late_share
FROM l WHERE date IS NOT NULL GROUP BY date"""

ACTIVE_SOURCES = "SELECT * FROM ingestion_config WHERE is_active = 1"
