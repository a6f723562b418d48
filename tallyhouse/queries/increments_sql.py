"""DuckDB reference queries for the incremental model runs.

The CTEs `staging_n`, `lines_n` and `facts_n` hold the state of the tables after run n.
"""

from tallyhouse.queries.models_sql import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    STG_SALES,
    amount,
    sum_amounts_sql,
    build_dim_customers_sql,
    facts,
    processed,
    staged,
    parse_timestamp_sql,
    build_version_rank_sql,
)

_SAME_KEY_CONDITION = "a.invoice_no = b.invoice_no AND a.stock_code = b.stock_code"
_SAME_MONTH_CONDITION = (
    "date_trunc('month', a.invoice_date) = date_trunc('month', b.invoice_date)"
)
_ALL_LANDED_ROWS = (
    "(FROM raw_sales UNION ALL SELECT * EXCLUDE (landed_at) FROM raw_arrivals)"
)


def build_first_run_ctes(*, second_layout: bool = False) -> str:
    """Build the CTEs for run 1, the initial load from `raw_sales`."""
    landed_sql = "(SELECT *, NULL::VARCHAR AS couponcode FROM raw_sales)"
    return f"""
    staging_1 AS ({staged(landed_sql, FIRST_RUN_TIME, second_layout=second_layout)}),
    lines_1 AS ({processed("staging_1", FIRST_RUN_TIME, second_layout=second_layout)}),
    facts_1 AS ({facts("lines_1")})"""


def build_staging_ctes(
    n: int, landed_sql: str, run_time_sql: str, *, second_layout: bool = False
) -> str:
    """Build the CTEs that derive `staging_n` from `staging_<n - 1>`."""
    previous_staging = f"staging_{n - 1}"
    return f"""
    fresh_{n} AS ({staged(landed_sql, run_time_sql, second_layout=second_layout)}),
    batch_{n} AS (
        FROM (FROM fresh_{n} WHERE invoice_date IS NOT NULL) a
        ANTI JOIN {previous_staging} b ON {_SAME_MONTH_CONDITION}),
    single_{n} AS (FROM batch_{n} QUALIFY count(*) OVER (PARTITION BY invoice_no, stock_code) = 1),
    dated_{n} AS (FROM {previous_staging} WHERE invoice_date IS NOT NULL),
    staging_{n} AS (
        FROM dated_{n} a ANTI JOIN single_{n} b ON {_SAME_KEY_CONDITION}
        UNION ALL SELECT b.* FROM dated_{n} a JOIN single_{n} b ON {_SAME_KEY_CONDITION}
        UNION ALL FROM batch_{n} a ANTI JOIN dated_{n} b ON {_SAME_KEY_CONDITION}
        UNION ALL FROM fresh_{n} WHERE invoice_date IS NULL)"""


def build_processing_ctes(
    n: int, run_time_sql: str, *, second_layout: bool = False
) -> str:
    """Build the CTEs that derive `lines_n` and `facts_n` from `staging_n`."""
    previous_lines = f"lines_{n - 1}"
    return f"""
    added_{n} AS (
        FROM ({processed(f"staging_{n}", run_time_sql, second_layout=second_layout)}) a
        ANTI JOIN {previous_lines} b ON {_SAME_MONTH_CONDITION}),
    lines_{n} AS (FROM {previous_lines} a ANTI JOIN added_{n} b ON {_SAME_KEY_CONDITION} UNION ALL FROM added_{n}),
    facts_{n} AS ({facts(f"lines_{n}")})"""


def build_model_row_counts_sql(n: int) -> str:
    """Build a query for the row count (`size`) of each `model` after run n."""
    return f"""
    SELECT 'stg_sales' AS model, count(*) AS size FROM staging_{n}
    UNION ALL SELECT 'processed_sales', count(*) FROM lines_{n}
    UNION ALL SELECT 'fact_sales', count(*) FROM facts_{n}
    UNION ALL SELECT 'dim_customers', count(*) FROM ({build_dim_customers_sql(f"lines_{n}")})
    UNION ALL SELECT 'dim_products', count(*)
        FROM (SELECT stock_code, description, category FROM lines_{n} GROUP BY ALL)
    UNION ALL SELECT 'dim_date', count(DISTINCT date_key) FROM facts_{n}"""


_ARRIVALS_CTES = f"""
WITH {build_first_run_ctes()}, {build_staging_ctes(2, _ALL_LANDED_ROWS, SECOND_RUN_TIME)},
    {build_processing_ctes(2, SECOND_RUN_TIME)}"""

_BOTH_LAYOUTS = "(FROM raw_sales UNION ALL BY NAME FROM raw_sales_v2)"
_LAYOUT_CHANGE_CTES = f"""
WITH {build_first_run_ctes(second_layout=True)},
    {build_staging_ctes(2, _BOTH_LAYOUTS, SECOND_RUN_TIME, second_layout=True)},
    {build_processing_ctes(2, SECOND_RUN_TIME, second_layout=True)}"""

STG_SALES_INCREMENTAL = f"{_ARRIVALS_CTES} SELECT * FROM staging_2"

PROCESSED_SALES_INCREMENTAL = f"{_ARRIVALS_CTES} SELECT * FROM lines_2"

FACT_SALES_INCREMENTAL = f"{_ARRIVALS_CTES} SELECT * FROM facts_2"

DIM_CUSTOMERS_REFRESH = f"{_ARRIVALS_CTES} {build_dim_customers_sql('lines_2')}"

STG_SALES_SCHEMA_SYNC = f"{_LAYOUT_CHANGE_CTES} SELECT * FROM staging_2"

FACT_SALES_SCHEMA_KEPT = f"""{_LAYOUT_CHANGE_CTES}
SELECT a.* FROM facts_1 a ANTI JOIN added_2 b ON {_SAME_KEY_CONDITION}
UNION ALL SELECT * REPLACE (TRY_CAST(round(quantity) AS BIGINT) AS quantity)
FROM ({facts("added_2")})"""

MODEL_RUN_REPORT = f"""{_ARRIVALS_CTES},
updates AS (
    SELECT 'stg_sales' AS model, count(*) AS updated
    FROM dated_2 a SEMI JOIN single_2 b ON {_SAME_KEY_CONDITION}
    UNION ALL SELECT unnest(['processed_sales', 'fact_sales']), count(*)
    FROM lines_1 a SEMI JOIN added_2 b ON {_SAME_KEY_CONDITION})
SELECT model, if(updated IS NULL, 'replace', 'merge') AS write_mode, earlier.size AS rows_before,
    later.size - if(updated IS NULL, 0, earlier.size) AS rows_inserted,
    coalesce(updated, 0) AS rows_updated, later.size AS rows_after
FROM ({build_model_row_counts_sql(1)}) earlier JOIN ({build_model_row_counts_sql(2)}) later USING (model)
LEFT JOIN updates USING (model)"""

MODEL_RERUN = f"""
WITH {build_first_run_ctes()}
SELECT model, size AS rows_before, size AS rows_after, 0::BIGINT AS rows_changed,
    if(model = 'stg_sales', (SELECT count(*) - count(invoice_date) FROM staging_1), 0)
        AS rows_restamped
FROM ({build_model_row_counts_sql(1)})"""

_REBUILT_LINES = processed(
    f"({staged(_ALL_LANDED_ROWS, SECOND_RUN_TIME)})", SECOND_RUN_TIME
)
FULL_REFRESH = facts(f"({_REBUILT_LINES})")

_ALL_VERSIONS = f"({STG_SALES} UNION ALL {staged('raw_arrivals', 'landed_at')})"
LATE_ROWS_RESTATEMENT = (
    f"SELECT * EXCLUDE (processed_at) FROM ({processed(_ALL_VERSIONS, 'NULL')})"
)

_RESTATED_AT = (
    f"if(stg_loaded_at = {FIRST_RUN_TIME}, {FIRST_RUN_TIME}, {SECOND_RUN_TIME})"
)
FACT_SALES_RESTATED = facts(f"({processed(_ALL_VERSIONS, _RESTATED_AT)})")

LAYER_RECONCILIATION = f"""{_ARRIVALS_CTES},
entries AS (
    SELECT 'landed' AS layer, {parse_timestamp_sql("invoicedate")} AS time, NULL::DOUBLE AS total
    FROM {_ALL_LANDED_ROWS}
    UNION ALL SELECT 'staged', invoice_date, NULL FROM staging_2
    UNION ALL SELECT 'valid', invoice_date, NULL FROM staging_2 WHERE data_quality_flag = 'VALID'
    UNION ALL SELECT 'processed', invoice_date, total_amount FROM lines_2
    UNION ALL SELECT 'fact', date_key, total_amount FROM facts_2)
SELECT year(time)::INTEGER AS invoice_year, month(time)::INTEGER AS invoice_month,
    count(*) FILTER (layer = 'landed') AS landed_rows,
    count(*) FILTER (layer = 'staged') AS staged_rows,
    count(*) FILTER (layer = 'valid') AS valid_rows,
    count(*) FILTER (layer = 'processed') AS processed_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    {sum_amounts_sql("if(layer = 'processed', total, NULL)")}::DOUBLE AS processed_total,
    {sum_amounts_sql("if(layer = 'fact', total, NULL)")}::DOUBLE AS fact_total,
    processed_rows = fact_rows AND processed_total = fact_total AS fact_agrees
FROM entries GROUP BY 1, 2"""

INCREMENTAL_DRIFT = f"""{_ARRIVALS_CTES}
SELECT * FROM (
    SELECT * EXCLUDE (processed_at, rebuilt), count(*) FILTER (NOT rebuilt) AS incremental_rows,
        count(*) FILTER (rebuilt) AS rebuilt_rows
    FROM (SELECT *, false AS rebuilt FROM facts_2 UNION ALL SELECT *, true FROM ({FULL_REFRESH}))
    GROUP BY ALL)
WHERE incremental_rows <> rebuilt_rows"""

INVOICE_LINE_HISTORY = f"""
WITH winners AS (
    SELECT *, quantity * unit_price AS gross, gross * (1 - discount) AS net
    FROM ({STG_SALES} UNION ALL {staged("raw_arrivals", "landed_at::TIMESTAMPTZ")})
    QUALIFY {build_version_rank_sql().replace("PARTITION BY", "PARTITION BY stg_loaded_at,")} = 1),
states AS (
    SELECT invoice_no, stock_code, stg_loaded_at AS valid_from,
        CASE WHEN data_quality_flag = 'VALID' THEN struct_pack(
            customer_id, date_key := invoice_date::DATE, quantity, unit_price, discount,
            shipping_cost, gross_amount := {amount("gross")}, net_amount := {amount("net")},
            total_amount := {amount("net + coalesce(shipping_cost, 0)")},
            is_returned := (return_status IS NOT DISTINCT FROM 'RETURNED')) END AS state
    FROM winners),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY invoice_no, stock_code ORDER BY valid_from)),
periods AS (
    SELECT *, lead(valid_from) OVER timeline AS valid_to, lead(state) OVER timeline AS next_state
    FROM changes WINDOW timeline AS (PARTITION BY invoice_no, stock_code ORDER BY valid_from))
SELECT invoice_no, stock_code, state.*,
    row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY valid_from)::INTEGER
        AS version_no,
    valid_from, valid_to,
    CASE WHEN valid_to IS NOT NULL THEN if(next_state IS NULL, 'WITHDRAWN', 'CORRECTED') END
        AS end_reason
FROM periods WHERE state IS NOT NULL"""
