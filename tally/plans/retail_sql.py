"""Reference SQL (DuckDB dialect) stating what the retail reports return.

Each constant reads the input tables as views of the same names. Doubles
are rounded through their shortest decimal text, which matches Spark's
half-away-from-zero rounding of doubles.
"""

# Unicode white space for RE2: ASCII controls, next line and the Z classes.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_ITEM_FINANCE_CTE = """
item_finance AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity,
         p.category, p.name, p.unit_cost, p.unit_price,
         i.quantity * p.unit_price AS revenue,
         i.quantity * p.unit_cost AS cost,
         i.quantity * p.unit_price - i.quantity * p.unit_cost AS margin
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM retail_order_items) i
  JOIN products p ON p.product_id = i.product_id
)"""

_ORDER_FINANCE_CTE = _ITEM_FINANCE_CTE + """,
order_finance AS (
  SELECT o.order_id, o.customer_id, o.order_date, s.order_revenue, s.order_cost, s.order_margin
  FROM retail_orders o
  JOIN (SELECT order_id, sum(revenue) AS order_revenue, sum(cost) AS order_cost,
               sum(margin) AS order_margin
        FROM item_finance GROUP BY order_id) s ON s.order_id = o.order_id
)"""

_RFM_CTE = _ORDER_FINANCE_CTE + """,
rfm_ref AS (SELECT max(order_date) AS d FROM retail_orders),
rfm_per AS (
  SELECT customer_id, min(order_date) AS f, max(order_date) AS l, count(order_id) AS n,
         CAST(sum(CAST(CAST(order_revenue AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS rev
  FROM order_finance GROUP BY customer_id
),
rfm_scores AS (
  SELECT customer_id, f AS first_order_date, l AS last_order_date, CAST(n AS BIGINT) AS order_count,
         CAST(round(CAST(CAST(rev AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total_revenue,
         CAST(date_diff('day', l, rfm_ref.d) AS INTEGER) AS recency_days,
         CAST(CASE WHEN date_diff('day', l, rfm_ref.d) <= 30 THEN 5
                   WHEN date_diff('day', l, rfm_ref.d) <= 90 THEN 4
                   WHEN date_diff('day', l, rfm_ref.d) <= 180 THEN 3
                   WHEN date_diff('day', l, rfm_ref.d) <= 365 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
         CAST(CASE WHEN n >= 12 THEN 5 WHEN n >= 8 THEN 4 WHEN n >= 5 THEN 3
                   WHEN n >= 2 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
         CAST(CASE WHEN rev >= 2000 THEN 5 WHEN rev >= 1200 THEN 4 WHEN rev >= 600 THEN 3
                   WHEN rev >= 200 THEN 2 ELSE 1 END AS INTEGER) AS m_score
  FROM rfm_per, rfm_ref
)"""

RETAIL_ITEM_FINANCE = "WITH" + _ITEM_FINANCE_CTE + "\nSELECT * FROM item_finance"

RETAIL_ORDER_FINANCE = "WITH" + _ORDER_FINANCE_CTE + "\nSELECT * FROM order_finance"

CUSTOMER_COHORTS = """
SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY customer_id
"""

COHORT_SIZES = """
SELECT cohort_month, CAST(count(*) AS BIGINT) AS customers FROM (""" + CUSTOMER_COHORTS + """) c
GROUP BY cohort_month
"""

CUSTOMER_ORDER_MONTHS = """
SELECT customer_id, strftime(order_date, '%Y-%m') AS order_month
FROM retail_orders WHERE order_date IS NOT NULL
"""

COHORT_RETENTION = """
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m
  FROM retail_orders WHERE order_date IS NOT NULL
),
c AS (SELECT customer_id, min(m) AS cohort FROM m GROUP BY customer_id),
a AS (
  SELECT c.cohort, (year(m.m) * 12 + month(m.m)) - (year(c.cohort) * 12 + month(c.cohort)) AS idx,
         count(*) AS active
  FROM m JOIN c ON c.customer_id = m.customer_id GROUP BY 1, 2
),
s AS (SELECT cohort, active AS size FROM a WHERE idx = 0)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, CAST(a.idx AS INTEGER) AS month_index,
       CAST(round(CAST(CAST(a.active / s.size AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS retention_rate
FROM a JOIN s ON s.cohort = a.cohort
WHERE a.idx < 12
"""

RFM_SCORES = "WITH" + _RFM_CTE + "\nSELECT * FROM rfm_scores"

RFM_SCORE_COUNTS = "WITH" + _RFM_CTE + """,
long AS (
  SELECT 'r' AS d, r_score AS s FROM rfm_scores
  UNION ALL SELECT 'f', f_score FROM rfm_scores
  UNION ALL SELECT 'm', m_score FROM rfm_scores
),
spine AS (SELECT t.d, r.s FROM (VALUES ('r'), ('f'), ('m')) t(d), range(1, 6) r(s))
SELECT spine.d AS dimension, CAST(spine.s AS INTEGER) AS score, CAST(count(long.s) AS BIGINT) AS customers
FROM spine LEFT JOIN long ON spine.d = long.d AND spine.s = long.s
GROUP BY 1, 2
"""

RFM_TOP_CUSTOMERS = "WITH" + _RFM_CTE + """
SELECT CAST(row_number() OVER (ORDER BY r_score DESC, f_score DESC, m_score DESC, customer_id) AS INTEGER)
         AS position, *
FROM rfm_scores
ORDER BY position
LIMIT 20
"""

RFM_SEGMENTS = "WITH" + _RFM_CTE + """
SELECT customer_id, r_score, f_score, m_score, total_revenue,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champions'
            WHEN f_score >= 4 AND r_score >= 3 THEN 'loyal'
            WHEN m_score >= 4 THEN 'high_value'
            WHEN r_score >= 4 AND f_score = 1 THEN 'new'
            WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'at_risk'
            WHEN r_score <= 2 THEN 'hibernating'
            ELSE 'others' END AS segment
FROM rfm_scores
"""

CATEGORY_MARGIN = "WITH" + _ITEM_FINANCE_CTE + """,
per AS (
  SELECT category,
         CAST(sum(CAST(CAST(revenue AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS r,
         CAST(sum(CAST(CAST(cost AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS c,
         CAST(sum(CAST(CAST(margin AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS m
  FROM item_finance GROUP BY category
),
tot AS (SELECT sum(m) AS t FROM per)
SELECT category,
       CAST(round(CAST(CAST(r AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(CAST(c AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS cost,
       CAST(round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS margin,
       CAST(round(CAST(CAST(m / nullif(t, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS pct_of_total_margin
FROM per, tot
"""

PRODUCT_REVENUE_LEADERBOARD = "WITH" + _ITEM_FINANCE_CTE + """,
per AS (
  SELECT product_id, sum(quantity) AS units, sum(revenue) AS revenue, sum(margin) AS margin
  FROM item_finance GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY per.revenue DESC NULLS LAST, per.product_id) AS INTEGER) AS revenue_rank,
       per.product_id, p.category, p.name, CAST(per.units AS BIGINT) AS units, per.revenue, per.margin
FROM per JOIN products p ON p.product_id = per.product_id
ORDER BY revenue_rank
LIMIT 20
"""

CHANNEL_REVENUE_SUMMARY = "WITH" + _ORDER_FINANCE_CTE + f""",
cust AS (
  SELECT customer_id, lower(regexp_replace(acquisition_channel, '{_WS}', '', 'g')) AS channel,
         signup_date, 1 AS is_customer
  FROM customers
),
po AS (SELECT customer_id, count(*) AS n, min(order_date) AS first_order FROM retail_orders GROUP BY customer_id),
pr AS (SELECT customer_id, sum(order_revenue) AS rev FROM order_finance GROUP BY customer_id),
j AS (
  SELECT c.channel, c.signup_date, c.is_customer, po.n, po.first_order, pr.rev
  FROM cust c
  FULL JOIN po ON po.customer_id = c.customer_id
  FULL JOIN pr ON pr.customer_id = coalesce(c.customer_id, po.customer_id)
)
SELECT channel, CAST(count(is_customer) AS BIGINT) AS customers, CAST(count(n) AS BIGINT) AS buyers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS orders, sum(rev) AS revenue,
       avg(date_diff('day', signup_date, first_order)) AS avg_days_to_first_order
FROM j GROUP BY channel
"""

ORDER_FINANCE_MONTHLY = "WITH" + _ORDER_FINANCE_CTE + """,
m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders, sum(order_revenue) AS revenue,
         sum(order_cost) AS cost, sum(order_margin) AS margin
  FROM order_finance WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_month, CAST(orders AS BIGINT) AS orders, revenue, cost, margin,
       margin / nullif(revenue, 0) AS margin_rate
FROM m
"""

DAILY_REVENUE_TREND = "WITH" + _ORDER_FINANCE_CTE + """,
d AS (
  SELECT order_date, count(*) AS orders, sum(order_revenue) AS revenue, sum(order_margin) AS margin
  FROM order_finance WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, CAST(orders AS BIGINT) AS orders, revenue, margin,
       sum(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS trailing_7d_revenue
FROM d
"""

# Exact distinct counts; the report estimates them within a stated error.
ACTIVE_CUSTOMERS_EXACT = """
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS orders
FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_ORDER_GAPS = """
WITH o AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
  FROM retail_orders WHERE order_date IS NOT NULL
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       date_diff('day', min(order_date), max(order_date)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(date_diff('day', prev, order_date)) AS INTEGER) AS max_gap_days,
       max(order_date) AS last_order_date
FROM o GROUP BY customer_id HAVING count(*) >= 2
"""

ITEM_SURROGATE_KEYS = """
SELECT order_item_id, order_id, CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS seq
FROM (SELECT DISTINCT order_item_id, order_id FROM retail_order_items)
"""

RETAIL_ORDER_SAMPLE = """
SELECT order_id, customer_id, order_date FROM retail_orders
WHERE CAST('0x' || substr(md5('42|' || CAST(order_id AS VARCHAR)), 1, 13) AS BIGINT) / 4503599627370496.0 < 0.6
"""

RETAIL_KEY_AUDIT = """
SELECT 'products' AS table_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'customers', customer_id, CAST(count(*) AS BIGINT)
FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'retail_orders', order_id, CAST(count(*) AS BIGINT)
FROM retail_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'retail_order_items', order_item_id, CAST(count(*) AS BIGINT)
FROM retail_order_items GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
"""

RETAIL_ROW_RULE_AUDIT = """
SELECT 'products' AS table_name, 'not_null:category' AS rule, CAST(count_if(category IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products', 'not_null:name', CAST(count_if(name IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'not_null:unit_cost', CAST(count_if(unit_cost IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'not_null:unit_price', CAST(count_if(unit_price IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'customers', 'not_null:signup_date', CAST(count_if(signup_date IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'not_null:acquisition_channel', CAST(count_if(acquisition_channel IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'channel_allowed',
  CAST(count_if(NOT (acquisition_channel IN ('ads', 'organic', 'referral', 'partner'))) AS BIGINT) FROM customers
UNION ALL SELECT 'retail_orders', 'not_null:customer_id', CAST(count_if(customer_id IS NULL) AS BIGINT) FROM retail_orders
UNION ALL SELECT 'retail_orders', 'not_null:order_date', CAST(count_if(order_date IS NULL) AS BIGINT) FROM retail_orders
UNION ALL SELECT 'retail_order_items', 'not_null:order_id', CAST(count_if(order_id IS NULL) AS BIGINT) FROM retail_order_items
UNION ALL SELECT 'retail_order_items', 'not_null:product_id', CAST(count_if(product_id IS NULL) AS BIGINT) FROM retail_order_items
UNION ALL SELECT 'retail_order_items', 'not_null:quantity', CAST(count_if(quantity IS NULL) AS BIGINT) FROM retail_order_items
UNION ALL SELECT 'retail_order_items', 'quantity_positive', CAST(count_if(NOT (quantity > 0)) AS BIGINT) FROM retail_order_items
"""

RETAIL_ORPHAN_AUDIT = """
SELECT 'retail_orders.customer_id -> customers' AS link, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_keys
FROM retail_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'retail_order_items.order_id -> retail_orders', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM retail_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'retail_order_items.product_id -> products', CAST(count(*) AS BIGINT), CAST(count(DISTINCT product_id) AS BIGINT)
FROM retail_order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

RETAIL_TABLE_SHAPES = """
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM products
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER) FROM customers
UNION ALL SELECT 'retail_orders', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER) FROM retail_orders
UNION ALL SELECT 'retail_order_items', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER) FROM retail_order_items
"""

COHORT_LIFETIME_VALUE = "WITH" + _ORDER_FINANCE_CTE + """,
c AS (
  SELECT customer_id, date_trunc('month', min(order_date)) AS cohort
  FROM retail_orders WHERE order_date IS NOT NULL GROUP BY customer_id
),
s AS (
  SELECT cohort, count(*) AS customers, i.i AS month_index FROM c, range(0, 12) i(i)
  WHERE cohort + to_months(CAST(i.i AS INTEGER)) <= (SELECT max(order_date) FROM retail_orders)
  GROUP BY cohort, i.i
),
r AS (
  SELECT c.cohort, date_diff('month', c.cohort, date_trunc('month', f.order_date)) AS month_index,
         sum(f.order_revenue) AS revenue
  FROM order_finance f JOIN c ON c.customer_id = f.customer_id WHERE f.order_date IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT s.*, coalesce(r.revenue, 0) AS revenue
  FROM s LEFT JOIN r ON r.cohort = s.cohort AND r.month_index = s.month_index
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(month_index AS INTEGER) AS month_index,
       CAST(customers AS BIGINT) AS customers, revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY month_index) AS cumulative_revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY month_index) / customers AS value_per_customer
FROM j
"""

PRODUCT_PAIR_AFFINITY = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM retail_order_items),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
o AS (SELECT count(DISTINCT order_id) AS orders FROM retail_order_items),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, CAST(together AS BIGINT) AS orders_together, together / orders AS support,
       together / na.n AS confidence_ab, together / nb.n AS confidence_ba,
       (together / orders) / ((na.n / orders) * (nb.n / orders)) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b, o
"""

RETAIL_LOAD_REJECTIONS = """
WITH p AS (SELECT * FROM (
  SELECT product_id AS row_key, unnest([
    CASE WHEN category IS NULL THEN 'not_null:category' END, CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN unit_cost IS NULL THEN 'not_null:unit_cost' END, CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END
  ]) AS rule FROM products) WHERE rule IS NOT NULL
),
c AS (SELECT * FROM (
  SELECT customer_id AS row_key, unnest([
    CASE WHEN signup_date IS NULL THEN 'not_null:signup_date' END,
    CASE WHEN acquisition_channel IS NULL THEN 'not_null:acquisition_channel' END,
    CASE WHEN acquisition_channel NOT IN ('ads', 'organic', 'referral', 'partner') THEN 'channel_allowed' END
  ]) AS rule FROM customers) WHERE rule IS NOT NULL
),
good_c AS (SELECT customer_id FROM customers WHERE customer_id NOT IN (SELECT row_key FROM c)),
o AS (
  SELECT order_id AS row_key, 'not_null:customer_id' AS rule FROM retail_orders WHERE customer_id IS NULL
  UNION ALL SELECT order_id, 'not_null:order_date' FROM retail_orders WHERE order_date IS NULL
  UNION ALL SELECT order_id, 'parent:customer_id' FROM retail_orders WHERE customer_id NOT IN (SELECT customer_id FROM good_c)
),
good_o AS (SELECT order_id FROM retail_orders WHERE order_id NOT IN (SELECT row_key FROM o)),
items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM retail_order_items),
i AS (
  SELECT order_item_id AS row_key, 'not_null:order_id' AS rule FROM items WHERE order_id IS NULL
  UNION ALL SELECT order_item_id, 'not_null:product_id' FROM items WHERE product_id IS NULL
  UNION ALL SELECT order_item_id, 'not_null:quantity' FROM items WHERE quantity IS NULL
  UNION ALL SELECT order_item_id, 'quantity_positive' FROM items WHERE quantity <= 0
  UNION ALL SELECT order_item_id, 'parent:order_id' FROM items WHERE order_id NOT IN (SELECT order_id FROM good_o)
  UNION ALL SELECT order_item_id, 'parent:product_id' FROM items
  WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id NOT IN (SELECT row_key FROM p))
)
SELECT 'products' AS table_name, * FROM p
UNION ALL SELECT 'customers', * FROM c
UNION ALL SELECT 'retail_orders', * FROM o
UNION ALL SELECT 'retail_order_items', * FROM i
"""
