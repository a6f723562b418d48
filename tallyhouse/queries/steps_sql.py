"""DuckDB SQL equivalents of the individual loader and model steps."""

from tallyhouse.queries.loading_sql import EXPORT_RECORDS, MONTH_COUNTS
from tallyhouse.queries.merging_sql import NEW_PERIODS, add_period_columns_sql
from tallyhouse.queries.models_sql import (
    FIRST_RUN_TIME,
    PROCESSED_SALES,
    STG_SALES,
    amount,
    label,
    parse_timestamp_sql,
)

_INVOICE_TIME = parse_timestamp_sql("invoicedate")
_KEY_COLUMNS = "invoiceno, stockcode"

TABLE_SCAN = "SELECT * FROM raw_sales"

CREATE_IF_ABSENT = TABLE_SCAN

APPEND_ROWS = f"{TABLE_SCAN} UNION ALL SELECT * EXCLUDE (landed_at) FROM raw_arrivals"

REPLACE_TABLE = "SELECT * FROM raw_sales_v2"

SYNC_SCHEMA = """
SELECT * EXCLUDE (orderpriority) REPLACE (quantity::DOUBLE AS quantity), NULL::VARCHAR AS couponcode
FROM raw_sales"""

PERIOD_COLUMNS = add_period_columns_sql("raw_sales")

INCREMENTAL_BUILD = f"""
WITH held AS ({PERIOD_COLUMNS}), passed AS (SELECT * EXCLUDE (landed_at) FROM ({NEW_PERIODS})),
single AS (FROM passed QUALIFY count(*) OVER (PARTITION BY {_KEY_COLUMNS}) = 1)
SELECT * FROM held ANTI JOIN single USING ({_KEY_COLUMNS})
UNION ALL SELECT single.* FROM held JOIN single USING ({_KEY_COLUMNS})
UNION ALL FROM passed ANTI JOIN held USING ({_KEY_COLUMNS})"""

PROJECT_COLUMNS = """
SELECT invoiceno AS invoice_no, stockcode AS stock_code, description, quantity,
    unitprice AS unit_price, discount, shippingcost AS shipping_cost, customerid AS customer_id,
    invoicedate AS invoice_date, country, paymentmethod AS payment_method, category,
    saleschannel AS sales_channel, returnstatus AS return_status,
    shipmentprovider AS shipment_provider, warehouselocation AS warehouse_location,
    orderpriority AS order_priority
FROM raw_sales"""

AUDIT_STAMP = f"SELECT *, {FIRST_RUN_TIME} AS stg_loaded_at FROM raw_sales"

NORMALIZE_TEXT = f"""
SELECT column_name, spelling, count(*) AS row_count, {label("spelling")} AS label
FROM raw_sales UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
    country, paymentmethod, category, saleschannel, returnstatus, shipmentprovider,
    warehouselocation, orderpriority))
GROUP BY column_name, spelling"""

TRY_PARSE_TIMESTAMP = f"SELECT {_KEY_COLUMNS}, invoicedate, {_INVOICE_TIME} AS invoice_date FROM raw_sales"

FORMAT_TIMESTAMP = f"""
SELECT * REPLACE (strftime(invoicedate, '%Y-%m-%d %H:%M:%S') AS invoicedate)
FROM ({EXPORT_RECORDS})"""

MONTH_LABEL = f"""
SELECT *, strftime(make_date(yr, mn, 1), '%Y-%m (%B %Y)') AS month_label FROM ({MONTH_COUNTS})"""

DATE_KEY = f"SELECT ({_INVOICE_TIME})::DATE AS date_key, count(*) AS row_count FROM raw_sales GROUP BY 1"

CALENDAR_PARTS = f"""
SELECT *, year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month,
    day(date_key)::INTEGER AS day, strftime(date_key, '%a') AS day_name,
    strftime(date_key, '%V')::INTEGER AS week_number, quarter(date_key)::INTEGER AS quarter
FROM ({DATE_KEY})"""

QUALITY_FLAG = (
    f"SELECT data_quality_flag, count(*) AS row_count FROM ({STG_SALES}) GROUP BY 1"
)

KEEP_VALID = f"SELECT * FROM ({STG_SALES}) WHERE data_quality_flag = 'VALID'"

DROP_NULL_KEYS = f"SELECT * FROM ({PROCESSED_SALES}) WHERE NOT is_guest_customer"

RETURNED_FLAG = f"""
SELECT return_status, count(*) AS row_count,
    return_status IS NOT DISTINCT FROM 'RETURNED' AS is_returned
FROM ({STG_SALES}) GROUP BY return_status"""

GUEST_FLAG = f"""
SELECT sales_channel, customer_id IS NULL AS is_guest_customer, count(*) AS row_count
FROM ({STG_SALES}) GROUP BY 1, 2"""

_PRICE_COLUMNS = "invoice_no, stock_code, quantity, unit_price"
_STAGED_WITH_AMOUNTS = f"""(
    SELECT *, quantity * unit_price AS gross, gross * (1 - discount) AS net FROM ({STG_SALES}))"""

GROSS_AMOUNT = f"SELECT {_PRICE_COLUMNS}, {amount('gross')} AS gross_amount FROM {_STAGED_WITH_AMOUNTS}"

NET_AMOUNT = f"SELECT {_PRICE_COLUMNS}, discount, {amount('net')} AS net_amount FROM {_STAGED_WITH_AMOUNTS}"

TOTAL_AMOUNT = f"""
SELECT {_PRICE_COLUMNS}, discount, shipping_cost,
    {amount("net + coalesce(shipping_cost, 0)")} AS total_amount
FROM {_STAGED_WITH_AMOUNTS}"""
