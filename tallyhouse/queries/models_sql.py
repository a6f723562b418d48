"""DuckDB reference SQL for the initial build of the models and their data quality checks."""

FIRST_RUN_TIME = "TIMESTAMPTZ '2022-04-01 10:00:00+00'"
SECOND_RUN_TIME = "TIMESTAMPTZ '2022-07-01 10:00:00+00'"

_LABELS_V2 = (
    "country, payment_method, category, sales_channel, return_status, shipment_provider, "
    "warehouse_location"
)
_LABELS_V1 = f"{_LABELS_V2}, order_priority"


def parse_timestamp_sql(expr: str) -> str:
    """Return an expression that parses a `yyyy-MM-dd HH:mm:ss` string, giving null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND ({expr}) NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def label(expr: str) -> str:
    """Return an expression that normalizes a label by trimming and uppercasing it."""
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def amount(expr: str) -> str:
    """Return an expression that rounds to two decimal places, half away from zero.

    Casts through VARCHAR because a direct cast loses half-cent precision on very large amounts.
    """
    return f"round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 8)), 2)::DOUBLE"


def sum_amounts_sql(expr: str) -> str:
    """Return an aggregate expression for the exact decimal sum of amounts, defaulting to 0."""
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38, 2))), 0)"


def staged(
    landing_relation: str, run_time_sql: str, *, second_layout: bool = False
) -> str:
    """Return a query that builds staging rows from a relation of landing records."""
    label_exprs = ", ".join(
        f"{label(name.replace('_', ''))} AS {name}"
        for name in (_LABELS_V2 if second_layout else _LABELS_V1).split(", ")
    )
    return f"""
    SELECT invoiceno AS invoice_no, stockcode AS stock_code, description, quantity,
        unitprice AS unit_price, discount, shippingcost AS shipping_cost,
        customerid AS customer_id, {parse_timestamp_sql("invoicedate")} AS invoice_date, {label_exprs},
        {run_time_sql} AS stg_loaded_at,
        year(invoice_date)::INTEGER AS invoice_year, month(invoice_date)::INTEGER AS invoice_month,
        coalesce(({VIOLATED_RULES})[1], 'VALID') AS data_quality_flag
        {", couponcode AS coupon_code" if second_layout else ""}
    FROM {landing_relation}"""


# The data quality rules that a staging row violates, in order of precedence.
VIOLATED_RULES = """list_filter([
    if(invoice_date IS NULL, 'INVALID_DATE', NULL),
    if(quantity IS NULL, 'INVALID_QUANTITY', NULL),
    if(unit_price IS NULL, 'INVALID_PRICE', NULL),
    if(shipping_cost < 0, 'NEGATIVE_SHIPPING', NULL),
    if(discount NOT BETWEEN 0 AND 1, 'INVALID_DISCOUNT', NULL),
    if(invoice_no IS NULL, 'NULL_INVOICE', NULL)], lambda label: label IS NOT NULL)"""


def build_version_rank_sql(*, second_layout: bool = False) -> str:
    """Return a window expression that ranks each key's staging rows; deduplication keeps rank 1."""
    return f"""row_number() OVER (PARTITION BY invoice_no, stock_code
        ORDER BY stg_loaded_at DESC, data_quality_flag <> 'VALID', description, quantity,
            unit_price, discount, shipping_cost, customer_id, invoice_date,
            {_LABELS_V2 if second_layout else _LABELS_V1})"""


def processed(
    staging_relation: str, run_time_sql: str, *, second_layout: bool = False
) -> str:
    """Return a query that builds processed lines from a relation of staging rows."""
    return f"""
    SELECT invoice_no, stock_code, description, quantity, unit_price, discount, shipping_cost,
        customer_id, invoice_date, invoice_year, invoice_month,
        {_LABELS_V2 if second_layout else _LABELS_V1},
        {amount("gross")} AS gross_amount, {amount("net")} AS net_amount,
        {amount("net + coalesce(shipping_cost, 0)")} AS total_amount,
        return_status IS NOT DISTINCT FROM 'RETURNED' AS is_returned,
        customer_id IS NULL AS is_guest_customer, stg_loaded_at, {run_time_sql} AS processed_at
    FROM (
        SELECT *, quantity * unit_price AS gross, gross * (1 - discount) AS net
        FROM {staging_relation} QUALIFY {build_version_rank_sql(second_layout=second_layout)} = 1)
    WHERE data_quality_flag = 'VALID'"""


def facts(processed_relation: str) -> str:
    """Return a query that builds fact rows from a relation of processed lines."""
    return f"""
    SELECT invoice_no, stock_code, customer_id, CAST(invoice_date AS DATE) AS date_key, quantity,
        unit_price, discount, shipping_cost, gross_amount, net_amount, total_amount, is_returned,
        processed_at
    FROM {processed_relation}"""


def build_dim_customers_sql(processed_relation: str) -> str:
    """Return a query that builds the customer dimension from a relation of processed lines."""
    return f"""
    SELECT customer_id, country, payment_method, sales_channel, false AS is_guest_customer,
        min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
        count(DISTINCT invoice_no) AS total_orders
    FROM {processed_relation} WHERE NOT is_guest_customer GROUP BY ALL"""


STG_SALES = staged("raw_sales", FIRST_RUN_TIME)

PROCESSED_SALES = processed(f"({STG_SALES})", FIRST_RUN_TIME)

FACT_SALES = facts(f"({PROCESSED_SALES})")

DIM_CUSTOMERS = build_dim_customers_sql(f"({PROCESSED_SALES})")

DIM_PRODUCTS = (
    f"SELECT stock_code, description, category FROM ({PROCESSED_SALES}) GROUP BY ALL"
)

DIM_DATE = f"""
SELECT date_key, year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month,
    day(date_key)::INTEGER AS day, strftime(date_key, '%a') AS day_name,
    strftime(date_key, '%V')::INTEGER AS week_number, quarter(date_key)::INTEGER AS quarter
FROM ({FACT_SALES}) GROUP BY date_key"""

DROP_NEGATIVE = (
    f"SELECT * FROM ({PROCESSED_SALES}) WHERE NOT (quantity < 0 OR unit_price < 0)"
)

CHECK_NOT_NULL = f"""
WITH staging AS ({STG_SALES})
SELECT 'invoice_no' AS failed_column, * FROM staging WHERE invoice_no IS NULL
UNION ALL SELECT 'invoice_date', * FROM staging WHERE invoice_date IS NULL
UNION ALL SELECT 'quantity', * FROM staging WHERE quantity IS NULL
UNION ALL SELECT 'unit_price', * FROM staging WHERE unit_price IS NULL"""

CHECK_UNIQUE = f"""
SELECT invoice_no, count(*) AS row_count
FROM ({PROCESSED_SALES}) WHERE invoice_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def build_check_results_sql(staging_relation: str, processed_relation: str) -> str:
    """Return a query that runs the data quality checks on named staging and processed relations."""
    null_counts = "".join(
        f" UNION ALL SELECT 'processed_sales.{column}.not_null', count(*) - count({column})"
        f" FROM {processed_relation}"
        for column in ("invoice_no", "invoice_date", "quantity", "unit_price")
    )
    return f"""
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'stg_sales.invoice_no.not_null' AS check_name,
            count(*) - count(invoice_no) AS failures
        FROM {staging_relation}
        UNION ALL SELECT 'processed_sales.invoice_no.unique', count(*)
        FROM (SELECT invoice_no FROM {processed_relation} GROUP BY ALL HAVING count(invoice_no) > 1)
        {null_counts})"""


CHECK_SUITE = f"""
WITH staging AS ({STG_SALES}), lines AS ({PROCESSED_SALES}) {build_check_results_sql("staging", "lines")}"""
