"""DuckDB reference SQL for the upsert, incremental filters and deduplication of raw batches."""

from tallyhouse.queries.models_sql import parse_timestamp_sql
from tallyhouse.sources.schemas import LANDING_SCHEMA

_INVOICE_TIME = parse_timestamp_sql("invoicedate")
_KEY_COLUMNS = "invoiceno, stockcode"


def add_period_columns_sql(landing_relation: str) -> str:
    """Return a query that adds `invoice_year` and `invoice_month` to landing records."""
    return f"""SELECT *, year({_INVOICE_TIME})::INTEGER AS invoice_year,
        month({_INVOICE_TIME})::INTEGER AS invoice_month FROM {landing_relation}"""


_SOURCE_CTES = f"""
WITH source AS (SELECT * EXCLUDE (landed_at) FROM raw_arrivals),
single AS (FROM source QUALIFY count(*) OVER (PARTITION BY {_KEY_COLUMNS}) = 1)"""

MERGE_UPSERT = f"""{_SOURCE_CTES}
SELECT *, 'KEPT' AS merge_action FROM raw_sales ANTI JOIN single USING ({_KEY_COLUMNS})
UNION ALL SELECT single.*, 'UPDATED' FROM raw_sales JOIN single USING ({_KEY_COLUMNS})
UNION ALL SELECT *, 'INSERTED' FROM source ANTI JOIN raw_sales USING ({_KEY_COLUMNS})"""

_ROW_CHANGED_CONDITION = " OR ".join(
    f"a.{name} IS DISTINCT FROM b.{name}" for name in LANDING_SCHEMA.names
)
MERGE_COUNTS = f"""{_SOURCE_CTES}
SELECT count(*) FILTER (merge_action = 'INSERTED') AS rows_inserted,
    count(*) FILTER (merge_action = 'UPDATED') AS rows_updated,
    (SELECT count(*) FROM raw_sales a JOIN single b USING ({_KEY_COLUMNS}) WHERE {_ROW_CHANGED_CONDITION})
        AS rows_changed,
    count(*) FILTER (merge_action = 'KEPT') AS rows_kept,
    (SELECT count(*) FROM source SEMI JOIN raw_sales USING ({_KEY_COLUMNS}) ANTI JOIN single USING ({_KEY_COLUMNS}))
        AS rows_set_aside,
    count(*) AS rows_after
FROM ({MERGE_UPSERT})"""

MERGE_CONFLICTS = f"""{_SOURCE_CTES}
SELECT {_KEY_COLUMNS}, target_rows, source_rows, source_versions
FROM (SELECT {_KEY_COLUMNS}, count(*) AS target_rows FROM raw_sales GROUP BY ALL)
JOIN (SELECT {_KEY_COLUMNS}, count(*) AS source_rows FROM source GROUP BY ALL) USING ({_KEY_COLUMNS})
JOIN (SELECT {_KEY_COLUMNS}, count(*) AS source_versions FROM (SELECT DISTINCT * FROM source) GROUP BY ALL)
    USING ({_KEY_COLUMNS})
WHERE source_rows > 1"""

NEW_PERIODS = f"""
SELECT * FROM ({add_period_columns_sql("raw_arrivals")})
ANTI JOIN ({add_period_columns_sql("raw_sales")}) USING (invoice_year, invoice_month)"""

NEW_PERIODS_NOT_IN = f"""
WITH held AS (
    SELECT invoice_year * 100 + invoice_month AS period FROM ({add_period_columns_sql("raw_sales")})),
source AS (
    SELECT invoice_year, invoice_month, count(*) AS source_rows
    FROM ({add_period_columns_sql("raw_arrivals")}) GROUP BY ALL)
SELECT 'ALL' AS target_scope, *,
    if(invoice_year * 100 + invoice_month NOT IN (FROM held), source_rows, 0) AS passed_rows
FROM source
UNION ALL SELECT 'DATED', *, if(
    invoice_year * 100 + invoice_month NOT IN (FROM held WHERE period IS NOT NULL), source_rows, 0)
FROM source"""

AFTER_HIGH_WATER = f"""
WITH mark AS (SELECT max({_INVOICE_TIME}) FROM raw_sales)
SELECT * FROM raw_arrivals WHERE (FROM mark) IS NULL OR {_INVOICE_TIME} > (FROM mark)"""

DEDUPE_LATEST = f"""
SELECT *, count(*) OVER (PARTITION BY {_KEY_COLUMNS}) AS version_count
FROM raw_arrivals
QUALIFY row_number() OVER (
    PARTITION BY {_KEY_COLUMNS} ORDER BY landed_at DESC, {", ".join(LANDING_SCHEMA.names)}) = 1"""
