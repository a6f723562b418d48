"""DuckDB reference SQL for the exact sales reports, written for clarity rather than scale."""

from tallyhouse.queries.models_sql import (
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_SALES,
    PROCESSED_SALES,
    sum_amounts_sql,
)

_LINES_CTE = f"WITH lines AS ({PROCESSED_SALES})"
_REVENUE = sum_amounts_sql("net_amount")

INVOICE_TOTALS = f"""{_LINES_CTE}
SELECT invoice_no, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id,
    count(*) AS line_count, count(*) FILTER (is_returned) AS returned_lines,
    count(*) - count(total_amount) AS unpriced_lines, sum(quantity)::BIGINT AS units,
    {sum_amounts_sql("gross_amount")}::DOUBLE AS gross_amount, {_REVENUE}::DOUBLE AS net_amount,
    {sum_amounts_sql("total_amount")}::DOUBLE AS total_amount
FROM lines GROUP BY invoice_no"""

MONTHLY_REVENUE_GROWTH = f"""{_LINES_CTE},
months AS (
    SELECT invoice_year, invoice_month, invoice_year * 12 + invoice_month AS number,
        count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count,
        {_REVENUE} AS revenue, {sum_amounts_sql("if(is_guest_customer, net_amount, NULL)")} AS guest_revenue
    FROM lines GROUP BY invoice_year, invoice_month)
SELECT m.invoice_year, m.invoice_month, m.order_count, m.customer_count,
    m.revenue::DOUBLE AS revenue, m.guest_revenue::DOUBLE AS guest_revenue,
    sum(m.revenue) OVER (PARTITION BY m.invoice_year ORDER BY m.invoice_month)::DOUBLE
        AS ytd_revenue,
    (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS month_growth,
    (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth
FROM months m
LEFT JOIN months p ON p.number = m.number - 1 LEFT JOIN months y ON y.number = m.number - 12"""

DAILY_REVENUE_ROLLING = f"""{_LINES_CTE},
calendar AS (
    SELECT sales_channel, unnest(generate_series(
        min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS date_key
    FROM lines GROUP BY sales_channel),
days AS (
    SELECT calendar.sales_channel, date_key, count(invoice_date) AS line_count, {_REVENUE} AS amount
    FROM calendar LEFT JOIN lines ON invoice_date::DATE = date_key
        AND lines.sales_channel IS NOT DISTINCT FROM calendar.sales_channel
    GROUP BY 1, 2)
SELECT sales_channel, date_key, line_count, amount::DOUBLE AS revenue,
    sum(amount) OVER (channel RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
    sum(amount) OVER (channel RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d
FROM days WINDOW channel AS (PARTITION BY sales_channel ORDER BY date_key)"""

REVENUE_CUBE = f"""{_LINES_CTE}
SELECT grouping(invoice_year, country, category, sales_channel)::INTEGER AS rolled_up,
    invoice_year, country, category, sales_channel, count(*) AS line_count,
    count(DISTINCT invoice_no) AS order_count, {sum_amounts_sql("gross_amount")}::DOUBLE AS gross_amount,
    {_REVENUE}::DOUBLE AS net_amount
FROM lines GROUP BY CUBE (invoice_year, country, category, sales_channel) HAVING count(*) > 0"""

RETURN_RATES = f"""{_LINES_CTE}
SELECT category, sales_channel,
    CASE WHEN discount IS NULL THEN 'UNKNOWN' WHEN discount = 0 THEN 'NONE'
        WHEN discount <= 0.2 THEN 'LOW' ELSE 'HIGH' END AS discount_band,
    count(*) AS line_count, count(*) FILTER (is_returned) AS returned_lines,
    returned_lines / line_count AS return_rate, {_REVENUE}::DOUBLE AS revenue,
    {sum_amounts_sql("if(is_returned, net_amount, NULL)")}::DOUBLE AS returned_revenue
FROM lines WHERE quantity > 0 GROUP BY 1, 2, 3"""

SHIPPING_COSTS = f"""{_LINES_CTE}
SELECT shipment_provider, warehouse_location, order_priority, count(*) AS line_count,
    count(cost) AS costed_lines, fsum(cost) AS total_cost, favg(cost) AS mean_cost,
    list_sort(list(cost))[(count(cost) + 1) // 2] AS median_cost,
    list_sort(list(cost))[(count(cost) * 95 + 99) // 100] AS p95_cost
FROM (SELECT *, if(isfinite(shipping_cost), shipping_cost, NULL) AS cost FROM lines)
GROUP BY 1, 2, 3"""

CREDIT_MATCHING = f"""{_LINES_CTE}
SELECT c.invoice_no, c.stock_code, c.customer_id, c.invoice_date, c.quantity,
    p.invoice_no AS purchase_invoice_no, p.invoice_date AS purchase_date,
    p.quantity AS purchase_quantity,
    (c.invoice_date::DATE - p.invoice_date::DATE)::INTEGER AS days_since_purchase
FROM (FROM lines WHERE quantity < 0) c LEFT JOIN (FROM lines WHERE quantity > 0) p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code
    AND p.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY c.invoice_no, c.stock_code ORDER BY p.invoice_date DESC, p.invoice_no DESC) = 1"""

DIM_CUSTOMERS_CURRENT = f"""{_LINES_CTE}
SELECT * FROM (
    SELECT customer_id, country, payment_method, sales_channel FROM lines
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY invoice_date DESC, invoice_no DESC, stock_code DESC NULLS LAST) = 1)
JOIN (
    SELECT customer_id, min(invoice_date) AS first_purchase_date,
        max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_no) AS total_orders,
        {_REVENUE}::DOUBLE AS lifetime_revenue
    FROM lines GROUP BY customer_id) USING (customer_id)"""

CUSTOMER_RFM = f"""{_LINES_CTE}
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id,
        ((SELECT max(invoice_date)::DATE FROM lines) - max(invoice_date)::DATE)::INTEGER
            AS recency_days,
        count(DISTINCT invoice_no) AS frequency, {_REVENUE}::DOUBLE AS monetary
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

COHORT_RETENTION = f"""{_LINES_CTE},
bought AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM lines WHERE customer_id IS NOT NULL AND quantity > 0),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, {_REVENUE}::DOUBLE AS revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

DIM_PRODUCTS_HISTORY = f"""{_LINES_CTE},
days AS (
    SELECT stock_code, description, category, invoice_date::DATE AS valid_from
    FROM lines WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, valid_from ORDER BY invoice_date DESC, invoice_no DESC) = 1),
changes AS (
    FROM days WINDOW sold AS (PARTITION BY stock_code ORDER BY valid_from)
    QUALIFY row_number() OVER sold = 1 OR description IS DISTINCT FROM lag(description) OVER sold
        OR category IS DISTINCT FROM lag(category) OVER sold)
SELECT stock_code, (row_number() OVER versions)::INTEGER AS version_no, description, category,
    valid_from, lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY stock_code ORDER BY valid_from)"""

TOP_PRODUCTS = f"""{_LINES_CTE}
SELECT invoice_year, invoice_month, category,
    row_number() OVER (PARTITION BY invoice_year, invoice_month, category
        ORDER BY {_REVENUE} DESC, stock_code)::INTEGER AS sales_rank,
    stock_code, {_REVENUE}::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM lines WHERE stock_code IS NOT NULL
GROUP BY invoice_year, invoice_month, category, stock_code QUALIFY sales_rank <= 5"""

PRODUCT_ABC = f"""{_LINES_CTE},
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(amount) OVER best AS so_far,
        sum(amount) OVER () AS total
    FROM (SELECT stock_code, {_REVENUE} AS amount FROM lines GROUP BY stock_code)
    WHERE stock_code IS NOT NULL AND amount > 0 WINDOW best AS (ORDER BY amount DESC, stock_code))
SELECT stock_code, amount::DOUBLE AS revenue, sales_rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

PRODUCT_PAIRS = f"""{_LINES_CTE},
items AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM lines WHERE stock_code IS NOT NULL AND quantity > 0)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
WHERE a.baskets >= 3 AND b.baskets >= 3
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets HAVING count(*) >= 3"""

PRODUCT_ALIAS_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT stock_code, nullif(translate(trim(description, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name
    FROM ({DIM_PRODUCTS}) WHERE stock_code IS NOT NULL),
hubs AS (
    SELECT stock_code, min(stock_code) OVER (PARTITION BY name) AS hub
    FROM named WHERE name IS NOT NULL),
links (here, there) AS (SELECT stock_code, hub FROM hubs UNION SELECT hub, stock_code FROM hubs),
reached (origin, stock_code) AS (
    SELECT stock_code, stock_code FROM named
    UNION SELECT origin, there FROM reached JOIN links ON here = stock_code WHERE there > origin)
SELECT stock_code, min(origin) AS product_key,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY stock_code"""

SALES_WIDE = f"""
SELECT invoice_no, f.stock_code, customer_id, date_key, quantity, net_amount, total_amount,
    is_returned, day_name, week_number, quarter, country AS customer_country,
    total_orders AS customer_orders, version_no AS product_version,
    description AS product_description, category AS product_category
FROM ({FACT_SALES}) f JOIN ({DIM_DATE}) USING (date_key)
LEFT JOIN ({DIM_CUSTOMERS_CURRENT}) USING (customer_id)
LEFT JOIN ({DIM_PRODUCTS_HISTORY}) v ON v.stock_code = f.stock_code
    AND valid_from <= date_key AND date_key < coalesce(valid_to, DATE 'infinity')"""
