"""DuckDB reference queries for the exact (non-approximate) audits."""

from tallyhouse.queries.merging_sql import add_period_columns_sql
from tallyhouse.queries.models_sql import (
    VIOLATED_RULES,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_SALES,
    PROCESSED_SALES,
    STG_SALES,
    parse_timestamp_sql,
    build_version_rank_sql,
)
from tallyhouse.sources.schemas import LANDING_SCHEMA

QUALITY_BY_MONTH = f"""
SELECT invoice_year, invoice_month, data_quality_flag, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY invoice_year, invoice_month) AS share
FROM ({STG_SALES}) GROUP BY 1, 2, 3"""

RULE_OVERLAP = f"""
SELECT if(len(labels) = 0, 'VALID', array_to_string(labels, '+')) AS broken_rules,
    len(labels)::INTEGER AS rule_count, data_quality_flag, count(*) AS row_count
FROM (SELECT {VIOLATED_RULES} AS labels, data_quality_flag FROM ({STG_SALES})) GROUP BY ALL"""

DROPPED_ROWS = f"""
SELECT *, if(data_quality_flag = 'VALID', 'DUPLICATE', data_quality_flag) AS drop_reason
FROM ({STG_SALES}) QUALIFY {build_version_rank_sql()} > 1 OR data_quality_flag <> 'VALID'"""

DUPLICATE_KEY_AUDIT = f"""
SELECT invoice_no, stock_code, count(*) AS row_count, count(DISTINCT staged) AS version_count,
    count(*) FILTER (data_quality_flag = 'VALID') AS valid_rows,
    count(DISTINCT date_trunc('month', invoice_date)) AS month_count,
    CASE WHEN month_count > 1 THEN 'ACROSS_MONTHS' WHEN version_count > 1 THEN 'CONFLICT'
        ELSE 'COPY' END AS kind
FROM ({STG_SALES}) staged GROUP BY invoice_no, stock_code HAVING count(*) > 1"""

PRICE_OUTLIERS = f"""
WITH priced AS (FROM ({PROCESSED_SALES}) WHERE isfinite(unit_price) AND unit_price > 0),
usual AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
        count(*) AS priced_lines
    FROM priced GROUP BY stock_code)
SELECT invoice_no, stock_code, unit_price, median_price, priced_lines,
    if(unit_price > median_price, 'HIGH', 'LOW') AS direction
FROM priced JOIN usual USING (stock_code)
WHERE priced_lines >= 5 AND (unit_price > 5 * median_price OR unit_price * 5 < median_price)"""

_SAME_ROW_CONDITION = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM late.{name}" for name in LANDING_SCHEMA.names
)
LATE_ROWS_AUDIT = f"""
SELECT invoice_year, invoice_month, kind, count(*) AS row_count,
    max(days_late)::INTEGER AS max_days_late
FROM (
    SELECT invoice_year, invoice_month,
        CASE WHEN EXISTS (FROM raw_sales held WHERE {_SAME_ROW_CONDITION}) THEN 'RESEND'
            WHEN EXISTS (FROM raw_sales held
                WHERE held.invoiceno = late.invoiceno AND held.stockcode = late.stockcode)
            THEN 'CORRECTION' ELSE 'NEW_LINE' END AS kind,
        make_timestamp(epoch_us(landed_at))::DATE - ({parse_timestamp_sql("invoicedate")})::DATE AS days_late
    FROM ({add_period_columns_sql("raw_arrivals")}) late
    SEMI JOIN ({add_period_columns_sql("raw_sales")}) USING (invoice_year, invoice_month))
GROUP BY ALL"""

STAR_JOIN_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, count(*) AS fact_rows,
        count(*) FILTER ({join_key} IS NULL) AS null_key_rows,
        count(*) FILTER ({join_key} IS NOT NULL AND matches IS NULL) AS orphan_rows,
        count(*) FILTER (matches > 1) AS multi_match_rows,
        coalesce(sum(matches), 0)::BIGINT AS joined_rows, coalesce(max(matches), 0) AS max_matches
    FROM ({FACT_SALES})
    LEFT JOIN (SELECT {join_key}, count(*) AS matches FROM ({dimension_sql}) GROUP BY ALL) USING ({join_key})"""
    for name, join_key, dimension_sql in (
        ("dim_customers", "customer_id", DIM_CUSTOMERS),
        ("dim_products", "stock_code", DIM_PRODUCTS),
        ("dim_date", "date_key", DIM_DATE),
    )
)
