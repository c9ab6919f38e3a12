"""The warehouse's rules restated as plain SQL, for checking the Spark jobs.

Each constant is a complete statement over three tables named ``txn_feed``,
``product_master`` and ``customer_master``, written in the SQL dialect of
DuckDB.  They state what the jobs must return, independently of how the jobs
compute it: windows and row numbers here, partial aggregates and line-key
joins in the jobs.  Tests run both and compare.
"""

# Common steps: distinct lines, typed fields, master lookups, reasons, and the
# loaded facts with their dimensions.
STAR_STEPS = r"""
WITH lines AS (
    SELECT DISTINCT * FROM txn_feed
), kinds AS (
    SELECT *,
        coalesce(extra IS NULL
            AND lower(trim(order_id)) = 'order_id' AND lower(trim(order_date)) = 'order_date'
            AND lower(trim(product_id)) = 'product_id' AND lower(trim(quantity)) = 'quantity'
            AND lower(trim(customer_id)) = 'customer_id' AND lower(trim(time_id)) = 'time_id',
            false) AS is_header,
        (extra IS NULL
            AND coalesce(trim(order_id), '') = '' AND coalesce(trim(order_date), '') = ''
            AND coalesce(trim(product_id), '') = '' AND coalesce(trim(quantity), '') = ''
            AND coalesce(trim(customer_id), '') = '' AND coalesce(trim(time_id), '') = '') AS is_blank
    FROM lines
), data AS (
    SELECT src_file, src_line, arrived_at,
        order_id AS raw_order_id, order_date AS raw_order_date, product_id AS raw_product_id,
        quantity AS raw_quantity, customer_id AS raw_customer_id, time_id AS raw_time_id,
        extra AS raw_extra,
        CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN try_cast(trim(order_id) AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(regexp_replace(trim(order_date), ' [aApP][mM]$', ''),
                                    '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(regexp_replace(trim(order_date), ' [aApP][mM]$', ''), '%Y-%m-%d %H:%M:%S') END AS order_date,
        CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN try_cast(trim(product_id) AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN try_cast(trim(customer_id) AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(trim(time_id), '[+-]?[0-9]+') THEN try_cast(trim(time_id) AS BIGINT) END AS time_id,
        (order_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity IS NULL
            OR customer_id IS NULL OR time_id IS NULL OR extra IS NOT NULL) AS malformed
    FROM kinds WHERE NOT is_header AND NOT is_blank
), prec AS (
    SELECT DISTINCT product_id, product_name, product_price AS price_text,
        CASE WHEN regexp_matches(regexp_replace(product_price, '[^0-9.]', '', 'g'), '[0-9]')
              AND NOT regexp_matches(regexp_replace(product_price, '[^0-9.]', '', 'g'), '\..*\.')
             THEN try_cast(regexp_replace(product_price, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END AS price,
        supplier_id, supplier_name, store_id, store_name, delivered_at
    FROM product_master
), pdel AS (
    SELECT product_id, delivered_at, count(*) AS records,
        bool_or(product_name IS NULL OR price_text IS NULL OR supplier_id IS NULL
                OR supplier_name IS NULL OR store_id IS NULL OR store_name IS NULL) AS null_field,
        bool_or(price_text IS NOT NULL AND price IS NULL) AS bad_price,
        min(product_name) AS product_name, min(price) AS price, min(supplier_id) AS supplier_id,
        min(supplier_name) AS supplier_name, min(store_id) AS store_id, min(store_name) AS store_name
    FROM prec GROUP BY product_id, delivered_at
), pver AS (
    SELECT *, lead(delivered_at) OVER (PARTITION BY product_id ORDER BY delivered_at) AS valid_to,
        (records = 1 AND NOT null_field AND NOT bad_price) AS usable
    FROM pdel
), cust AS (
    SELECT customer_id, count(*) AS records,
        bool_or(customer_name IS NULL OR gender IS NULL) AS null_field,
        min(customer_name) AS customer_name, min(gender) AS gender
    FROM (SELECT DISTINCT customer_id, customer_name, gender FROM customer_master) GROUP BY customer_id
), enr AS (
    SELECT d.*,
        p.product_id IS NOT NULL AS product_found, p.usable AS product_usable,
        p.product_name, p.price, try_cast(p.price AS DECIMAL(10,2)) AS stored_price,
        p.supplier_id, p.supplier_name, p.store_id, p.store_name,
        c.customer_id IS NOT NULL AS customer_found,
        (c.records = 1 AND NOT c.null_field) AS customer_usable,
        c.customer_name, c.gender
    FROM data d
    LEFT JOIN pver p ON p.product_id = d.product_id AND d.arrived_at >= p.delivered_at
        AND (p.valid_to IS NULL OR d.arrived_at < p.valid_to)
    LEFT JOIN cust c ON c.customer_id = d.customer_id
), chk AS (
    SELECT *,
        try_cast(CAST(price AS DECIMAL(38,6)) * quantity AS DECIMAL(15,2)) AS sale,
        CASE WHEN malformed THEN 'malformed_row'
             WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                  OR customer_id IS NULL OR time_id IS NULL THEN 'bad_number'
             WHEN order_date IS NULL THEN 'bad_timestamp'
             WHEN NOT product_found THEN 'unknown_product'
             WHEN NOT customer_found THEN 'unknown_customer'
             WHEN NOT product_usable OR NOT customer_usable THEN 'bad_master'
             WHEN length(product_name) > 255 OR length(supplier_name) > 255
                  OR length(store_name) > 255 OR length(customer_name) > 50 OR length(gender) > 10
                  OR stored_price IS NULL
                  OR abs(try_cast(CAST(price AS DECIMAL(38,6)) * quantity AS DECIMAL(38,2))) >= 10000000000000 THEN 'constraint'
        END AS reason0
    FROM enr
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, reason0 IS NULL
                                 ORDER BY arrived_at, src_file, src_line) AS rn
    FROM chk
), val AS (
    SELECT *, CASE WHEN reason0 IS NULL AND rn > 1 THEN 'duplicate_order_id' ELSE reason0 END AS reason,
        concat_ws(',', raw_order_id, raw_order_date, raw_product_id, raw_quantity,
                  raw_customer_id, raw_time_id, raw_extra) AS raw_record
    FROM ranked
), facts AS (
    SELECT * FROM val WHERE reason IS NULL
), dim_product AS (
    SELECT product_id,
        arg_max(product_name, (arrived_at, src_file, src_line)) AS product_name,
        arg_max(stored_price, (arrived_at, src_file, src_line)) AS product_price,
        arg_max(supplier_id, (arrived_at, src_file, src_line)) AS supplier_id,
        arg_max(supplier_name, (arrived_at, src_file, src_line)) AS supplier_name,
        arg_max(store_id, (arrived_at, src_file, src_line)) AS store_id,
        arg_max(store_name, (arrived_at, src_file, src_line)) AS store_name
    FROM facts GROUP BY product_id
), dim_customer AS (
    SELECT customer_id,
        arg_max(customer_name, (arrived_at, src_file, src_line)) AS customer_name,
        arg_max(gender, (arrived_at, src_file, src_line)) AS gender
    FROM facts GROUP BY customer_id
), dim_time0 AS (
    SELECT time_id, arg_max(order_date, (arrived_at, src_file, src_line)) AS order_date
    FROM facts GROUP BY time_id
), dim_time AS (
    SELECT time_id, order_date,
        CAST(day(order_date) AS INTEGER) AS day, CAST(month(order_date) AS INTEGER) AS month,
        CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(year(order_date) AS INTEGER) AS year,
        CAST(CASE WHEN isoyear(order_date) < year(order_date) THEN 0
                  WHEN isoyear(order_date) > year(order_date) THEN 53
                  ELSE weekofyear(order_date) END AS INTEGER) AS week,
        CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week
    FROM dim_time0
), sj AS (
    SELECT f.order_id, f.quantity, f.sale, p.product_name, p.product_price, p.supplier_id,
        p.supplier_name, p.store_id, p.store_name, t.year, t.quarter, t.month, t.day_of_week,
        f.customer_id
    FROM facts f JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_time t ON f.time_id = t.time_id
)
"""

FACT_SALES_SQL = STAR_STEPS + """
SELECT order_id, order_date, time_id, product_id, customer_id, quantity, sale FROM facts
"""

REJECTED_LINES_SQL = STAR_STEPS + """
SELECT src_file, src_line, reason AS reject_reason, raw_record FROM val WHERE reason IS NOT NULL
"""

ENRICHED_LINES_SQL = STAR_STEPS + """
SELECT src_file, src_line, order_id, order_date, product_id, quantity, customer_id, time_id,
    product_name, price AS product_price, supplier_id, supplier_name, store_id, store_name,
    customer_name, gender
FROM val WHERE reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')
"""

UNMATCHED_LINES_SQL = STAR_STEPS + """
SELECT src_file, src_line, order_id, product_id, customer_id, reason
FROM val WHERE reason IN ('unknown_product', 'unknown_customer')
"""

REJECT_COUNTS_SQL = STAR_STEPS + """
SELECT reason AS reject_reason, count(*) AS lines FROM val WHERE reason IS NOT NULL GROUP BY reason
"""

SALE_AMOUNTS_SQL = STAR_STEPS + """
SELECT order_id, price AS unit_price, quantity, sale FROM facts
"""

DIM_PRODUCT_SQL = STAR_STEPS + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = STAR_STEPS + "SELECT * FROM dim_customer"
DIM_TIME_SQL = STAR_STEPS + "SELECT * FROM dim_time"

STAR_JOIN_SQL = STAR_STEPS + """
SELECT order_id, quantity, sale, product_name, product_price, supplier_id, supplier_name,
    store_id, store_name, year, quarter, month, day_of_week FROM sj
"""

TOP_PRODUCT_MONTHS_SQL = STAR_STEPS + """
SELECT product_name, month,
    CAST(sum(CASE WHEN day_of_week BETWEEN 1 AND 5 THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS total_weekday_revenue,
    CAST(sum(CASE WHEN day_of_week IN (6, 7) THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS total_weekend_revenue,
    CAST(sum(sale) AS DECIMAL(25,2)) AS total_revenue
FROM sj WHERE year = 2019
GROUP BY product_name, month
ORDER BY total_revenue DESC, product_name, month
LIMIT 50
"""

TOP_PRODUCT_MONTHS_SAT_SUN_SQL = STAR_STEPS + """
SELECT product_name, month,
    CAST(sum(CASE WHEN day_of_week BETWEEN 2 AND 6 THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS total_weekday_revenue,
    CAST(sum(CASE WHEN day_of_week IN (7, 1) THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS total_weekend_revenue,
    CAST(sum(sale) AS DECIMAL(25,2)) AS total_revenue
FROM sj WHERE year = 2019
GROUP BY product_name, month
ORDER BY total_revenue DESC, product_name, month
LIMIT 50
"""

STORE_QUARTER_SQL = STAR_STEPS + """
SELECT store_name, quarter, CAST(sum(sale) AS DECIMAL(25,2)) AS total_revenue
FROM sj WHERE year = 2019 GROUP BY store_name, quarter ORDER BY store_name, quarter
"""

SUPPLIER_CONTRIBUTION_SQL = STAR_STEPS + """
SELECT p.store_id, p.store_name, p.supplier_id, p.supplier_name, p.product_name,
    CAST(sum(f.quantity * p.product_price) AS DECIMAL(31,2)) AS total_sales_contributed
FROM facts f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.store_id, p.store_name, p.supplier_id, p.supplier_name, p.product_name
ORDER BY p.store_id, p.supplier_id, p.product_name
"""

SEASONAL_SQL = STAR_STEPS + """
SELECT product_name,
    CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
         WHEN month IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
    CAST(sum(sale) AS DECIMAL(25,2)) AS total_sales
FROM sj GROUP BY ALL ORDER BY product_name, season
"""

REVENUE_ROLLUP_SQL = STAR_STEPS + """
SELECT store_name, supplier_name, product_name, year, CAST(sum(sale) AS DECIMAL(25,2)) AS total_revenue
FROM sj GROUP BY ROLLUP (store_name, supplier_name, product_name, year)
HAVING count(*) > 0
ORDER BY store_name NULLS FIRST, supplier_name NULLS FIRST, product_name NULLS FIRST, year NULLS FIRST
"""

HALF_YEAR_SQL = STAR_STEPS + """
SELECT product_name,
    CAST(sum(CASE WHEN month BETWEEN 1 AND 6 THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS h1_revenue,
    CAST(sum(CASE WHEN month BETWEEN 1 AND 6 THEN quantity ELSE 0 END) AS BIGINT) AS h1_quantity,
    CAST(sum(CASE WHEN month BETWEEN 7 AND 12 THEN sale ELSE 0 END) AS DECIMAL(25,2)) AS h2_revenue,
    CAST(sum(CASE WHEN month BETWEEN 7 AND 12 THEN quantity ELSE 0 END) AS BIGINT) AS h2_quantity,
    CAST(sum(sale) AS DECIMAL(25,2)) AS yearly_revenue,
    CAST(sum(quantity) AS BIGINT) AS yearly_quantity
FROM sj GROUP BY product_name ORDER BY product_name
"""

STORE_QUARTERLY_SQL = STAR_STEPS + """
SELECT store_id, store_name, year, quarter, CAST(sum(sale) AS DECIMAL(25,2)) AS total_sales
FROM sj GROUP BY store_id, store_name, year, quarter ORDER BY store_name, year, quarter
"""

REVALUATION_GAP_SQL = STAR_STEPS + """
SELECT * FROM (
    SELECT f.product_id, CAST(sum(f.sale) AS DECIMAL(25,2)) AS stored_sales,
        CAST(sum(f.quantity * p.product_price) AS DECIMAL(31,2)) AS revalued_sales,
        CAST(sum(f.quantity * p.product_price) - sum(f.sale) AS DECIMAL(32,2)) AS gap
    FROM facts f JOIN dim_product p ON f.product_id = p.product_id GROUP BY f.product_id)
WHERE gap <> 0
"""

DAILY_STORE_REVENUE_SQL = STAR_STEPS + """
SELECT p.store_id, CAST(f.order_date AS DATE) AS order_day, count(*) AS facts,
    CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sale) AS DECIMAL(25,2)) AS revenue
FROM facts f JOIN dim_product p ON f.product_id = p.product_id GROUP BY ALL
"""

DUPLICATE_ORDERS_SQL = STAR_STEPS + """
SELECT order_id, count(*) AS lines,
    arg_min(src_file, (arrived_at, src_file, src_line)) AS kept_file,
    arg_min(src_line, (arrived_at, src_file, src_line)) AS kept_line,
    count(DISTINCT (order_date, product_id, quantity, customer_id, time_id)) > 1 AS differs
FROM val WHERE reason IS NULL OR reason = 'duplicate_order_id'
GROUP BY order_id HAVING count(*) >= 2
"""

COLUMN_LIMITS_SQL = STAR_STEPS + """
SELECT src_file, src_line, column_name, length FROM (
    SELECT src_file, src_line, 'product_name' AS column_name, length(product_name) AS length FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND length(product_name) > 255
    UNION ALL SELECT src_file, src_line, 'supplier_name', length(supplier_name) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND length(supplier_name) > 255
    UNION ALL SELECT src_file, src_line, 'store_name', length(store_name) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND length(store_name) > 255
    UNION ALL SELECT src_file, src_line, 'customer_name', length(customer_name) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND length(customer_name) > 50
    UNION ALL SELECT src_file, src_line, 'gender', length(gender) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND length(gender) > 10
    UNION ALL SELECT src_file, src_line, 'product_price',
            length(CAST(floor(abs(try_cast(price AS DECIMAL(20,2)))) AS VARCHAR)) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id')) AND stored_price IS NULL
    UNION ALL SELECT src_file, src_line, 'sale',
            length(CAST(floor(abs(try_cast(CAST(price AS DECIMAL(38,6)) * quantity AS DECIMAL(38,2)))) AS VARCHAR)) FROM val
        WHERE (reason IS NULL OR reason IN ('constraint', 'duplicate_order_id'))
          AND abs(try_cast(CAST(price AS DECIMAL(38,6)) * quantity AS DECIMAL(38,2))) >= 10000000000000)
"""

CALENDAR_DAYS_SQL = STAR_STEPS + """
SELECT d AS order_day, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
    CAST(CASE WHEN isoyear(d) < year(d) THEN 0 WHEN isoyear(d) > year(d) THEN 53
              ELSE weekofyear(d) END AS INTEGER) AS week,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer'
         WHEN month(d) IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
    CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS half,
    dayofweek(d) + 1 IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM facts)
"""

TIME_ID_CONFLICTS_SQL = STAR_STEPS + """
SELECT time_id, count(DISTINCT CAST(order_date AS DATE)) AS days, count(*) AS facts,
    arg_max(order_date, (arrived_at, src_file, src_line)) AS kept_date
FROM facts GROUP BY time_id HAVING count(DISTINCT CAST(order_date AS DATE)) >= 2
"""

ARRIVAL_LATENESS_SQL = STAR_STEPS + """
SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS arrival_month, count(*) AS facts,
    count(*) FILTER (WHERE arrived_at > order_date + INTERVAL 1 DAY) AS late_1d,
    count(*) FILTER (WHERE arrived_at > order_date + INTERVAL 30 DAY) AS late_30d,
    CAST(max(floor((epoch_us(arrived_at) - epoch_us(order_date)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM facts GROUP BY ALL
"""

FILE_AUDIT_SQL = STAR_STEPS + """
SELECT k.src_file, count(*) AS lines,
    count(*) FILTER (WHERE k.is_header OR k.is_blank) AS ignored,
    count(*) FILTER (WHERE v.reason IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE NOT (k.is_header OR k.is_blank) AND v.reason IS NULL) AS loaded,
    CAST(coalesce(sum(v.quantity) FILTER (WHERE NOT (k.is_header OR k.is_blank) AND v.reason IS NULL), 0) AS BIGINT) AS loaded_quantity,
    CAST(coalesce(sum(v.sale) FILTER (WHERE NOT (k.is_header OR k.is_blank) AND v.reason IS NULL), 0) AS DECIMAL(25,2)) AS loaded_sale
FROM kinds k LEFT JOIN val v ON k.src_file = v.src_file AND k.src_line = v.src_line
GROUP BY k.src_file
"""

REPEATED_LINES_SQL = """
SELECT src_file, src_line, count(*) AS copies FROM txn_feed
GROUP BY src_file, src_line HAVING count(*) > 1
"""

PRICE_TABLE_SQL = """
SELECT price_text, price, try_cast(price AS DECIMAL(10,2)) AS stored_price FROM (
    SELECT DISTINCT product_price AS price_text,
        CASE WHEN regexp_matches(regexp_replace(product_price, '[^0-9.]', '', 'g'), '[0-9]')
              AND NOT regexp_matches(regexp_replace(product_price, '[^0-9.]', '', 'g'), '\\..*\\.')
             THEN try_cast(regexp_replace(product_price, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END AS price
    FROM product_master WHERE product_price IS NOT NULL)
"""

CURRENT_PRODUCTS_SQL = STAR_STEPS + """
SELECT product_id, product_name, try_cast(price AS DECIMAL(10,2)) AS product_price, supplier_id,
    supplier_name, store_id, store_name, delivered_at
FROM pver WHERE valid_to IS NULL AND usable
"""

MASTER_PROBLEMS_SQL = STAR_STEPS + """
SELECT 'product' AS master, product_id AS id, delivered_at, 'conflicting_records' AS problem FROM pdel WHERE records > 1
UNION ALL SELECT 'product', product_id, delivered_at, 'null_field' FROM pdel WHERE null_field
UNION ALL SELECT 'product', product_id, delivered_at, 'bad_price' FROM pdel WHERE bad_price
UNION ALL SELECT 'customer', customer_id, NULL, 'conflicting_records' FROM cust WHERE records > 1
UNION ALL SELECT 'customer', customer_id, NULL, 'null_field' FROM cust WHERE null_field
"""

ORDER_DATE_TEXTS_SQL = STAR_STEPS + """
SELECT DISTINCT order_date AS order_date_text,
    CASE WHEN regexp_full_match(regexp_replace(trim(order_date), ' [aApP][mM]$', ''),
                                '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(regexp_replace(trim(order_date), ' [aApP][mM]$', ''), '%Y-%m-%d %H:%M:%S') END AS order_date
FROM kinds WHERE NOT is_header AND order_date IS NOT NULL
"""

TYPED_LINES_SQL = STAR_STEPS + """
SELECT src_file, src_line, arrived_at, order_id, order_date, product_id, quantity, customer_id,
    time_id, malformed FROM data
"""

LOAD_RECONCILIATION_SQL = STAR_STEPS + """
SELECT (SELECT count(*) FROM txn_feed) AS raw_rows,
    (SELECT count(*) FROM kinds) AS distinct_lines,
    (SELECT count(*) FROM kinds WHERE is_header OR is_blank) AS ignored,
    (SELECT count(*) FROM val WHERE reason IS NOT NULL) AS rejected,
    (SELECT count(*) FROM facts) AS loaded,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM facts) AS total_quantity,
    (SELECT CAST(coalesce(sum(sale), 0) AS DECIMAL(25,2)) FROM facts) AS total_sale,
    (SELECT CAST(coalesce(sum(sale), 0) AS DECIMAL(25,2)) FROM sj) AS rollup_total,
    (SELECT count(*) FROM kinds) = (SELECT count(*) FROM kinds WHERE is_header OR is_blank)
        + (SELECT count(*) FROM val) AS balanced
"""

INTEGER_FIELD_TEXTS_SQL = STAR_STEPS + """
SELECT DISTINCT field, text,
    CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+')
         THEN CASE WHEN field = 'quantity' THEN CAST(try_cast(trim(text) AS INTEGER) AS BIGINT)
                   ELSE try_cast(trim(text) AS BIGINT) END END AS value
FROM (UNPIVOT (SELECT order_id, product_id, quantity, customer_id, time_id FROM kinds WHERE NOT is_header)
      ON order_id, product_id, quantity, customer_id, time_id INTO NAME field VALUE text)
"""

PRODUCT_RECORDS_SQL = STAR_STEPS + """
SELECT product_id, product_name, price_text, price, supplier_id, supplier_name, store_id,
    store_name, delivered_at FROM prec
"""

CUSTOMER_RECORDS_SQL = "SELECT DISTINCT customer_id, customer_name, gender FROM customer_master"

REJECTS_PER_ARRIVAL_DAY_SQL = STAR_STEPS + """
SELECT CAST(arrived_at AS DATE) AS arrival_day, reason AS reject_reason, count(*) AS lines
FROM val WHERE reason IS NOT NULL GROUP BY ALL
"""

PRODUCT_HISTORY_SQL = STAR_STEPS + """
, steps AS (
    SELECT *, lag((usable, product_name, price, supplier_id, supplier_name, store_id, store_name)) OVER w
        IS DISTINCT FROM (usable, product_name, price, supplier_id, supplier_name, store_id, store_name) AS starts
    FROM pver WINDOW w AS (PARTITION BY product_id ORDER BY delivered_at)
), versions AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY product_id ORDER BY delivered_at) AS version FROM steps
)
SELECT product_id, min(delivered_at) AS valid_from,
    CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS valid_to,
    min(product_name) AS product_name, min(price) AS product_price, min(supplier_id) AS supplier_id,
    min(supplier_name) AS supplier_name, min(store_id) AS store_id, min(store_name) AS store_name
FROM versions WHERE usable GROUP BY product_id, version
"""

CUSTOMER_COHORTS_SQL = STAR_STEPS + """
, bought AS (
    SELECT customer_id, make_date(year, month, 1) AS month, sale,
        min(make_date(year, month, 1)) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sj WHERE quantity > 0
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS customers, CAST(sum(sale) AS DECIMAL(25,2)) AS revenue
FROM bought GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_STEPS + """
, items AS (
    SELECT DISTINCT f.customer_id, CAST(t.order_date AS DATE) AS day, f.product_id
    FROM facts f JOIN dim_time t ON f.time_id = t.time_id WHERE f.quantity > 0
), single AS (
    SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, baskets,
    baskets * (SELECT CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT customer_id, day FROM items)) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

LATE_LINES_BY_STORE_SQL = STAR_STEPS + """
SELECT p.store_id, CAST(date_trunc('month', f.arrived_at) AS DATE) AS arrival_month,
    count(*) FILTER (WHERE f.arrived_at > f.order_date + INTERVAL 30 DAY) AS late_lines, count(*) AS lines
FROM facts f JOIN dim_product p ON f.product_id = p.product_id GROUP BY ALL HAVING late_lines > 0
"""

RETURNS_WITHOUT_PURCHASE_SQL = STAR_STEPS + """
, past AS (
    SELECT *, list(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY order_date, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM facts
), stock AS (
    SELECT *, CAST(-quantity AS BIGINT) AS returned,
        CAST(list_reduce(list_prepend(0, coalesce(earlier, [])), lambda held, moved: greatest(held + moved, 0)) AS BIGINT) AS held
    FROM past WHERE quantity < 0
)
SELECT order_id, customer_id, product_id, order_date, returned, held, returned - held AS unbacked, sale
FROM stock WHERE returned > held
"""
