"""DuckDB reference SQL for parsing the export and reporting the landing table's load status."""

from tallyhouse.queries.models_sql import parse_timestamp_sql
from tallyhouse.sources.export import NULL_TOKENS
from tallyhouse.sources.schemas import LANDING_SCHEMA, LANDING_NUMERIC_TYPES

_COLUMNS = ", ".join(LANDING_SCHEMA.names)
_CSV_FIELD_PATTERN = r'("([^"\r\n]|"")*"|[^",\r\n]*)'


def _parse_number_sql(column: str) -> str:
    if column == "quantity":
        return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST({column} AS BIGINT) END"""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
        AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""


_TYPED_NUMBERS = ", ".join(
    f"{_parse_number_sql(name)} AS {name}" for name in LANDING_NUMERIC_TYPES
)
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"{n} IS NOT NULL AND {_parse_number_sql(n)} IS NULL" for n in LANDING_NUMERIC_TYPES
)
_EXPORT_TIME = parse_timestamp_sql("invoicedate || ':00'")
_NAMED_FIELDS = ", ".join(
    f"if(fields[{position}] IN {NULL_TOKENS}, NULL, fields[{position}]) AS {name}"
    for position, name in enumerate(LANDING_SCHEMA.names, start=1)
)

_PARSED_LINES = f"""
SELECT * REPLACE ({_TYPED_NUMBERS}, {_EXPORT_TIME} AS invoicedate),
    CASE WHEN NOT regexp_full_match(csv_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{16}}') THEN 'BAD_SHAPE'
        WHEN invoicedate IS NOT NULL AND {_EXPORT_TIME} IS NULL THEN 'BAD_DATE'
        WHEN {_INVALID_NUMBER_CONDITION} THEN 'BAD_NUMBER'
        WHEN invoicedate IS NULL THEN 'NO_DATE' END AS reason
FROM (
    SELECT line_no, csv_text, {_NAMED_FIELDS}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM sales_csv))"""

EXPORT_RECORDS = f"""
SELECT {_COLUMNS} FROM ({_PARSED_LINES}) WHERE reason IS NULL OR reason = 'NO_DATE'"""

CSV_REJECTS = (
    f"SELECT line_no, csv_text, reason FROM ({_PARSED_LINES}) WHERE reason IS NOT NULL"
)

DATASET_PROFILE = f"""
SELECT count(*) AS row_count, count(*) - count(invoicedate) AS undated_rows,
    (SELECT count(*) FROM sales_csv) - count(*) AS malformed_lines,
    min(invoicedate) AS first_invoice_date, max(invoicedate) AS last_invoice_date,
    count(DISTINCT date_trunc('month', invoicedate)) AS month_count
FROM ({EXPORT_RECORDS})"""

_LANDED_KEYS = f"""
SELECT *, year(time)::INTEGER AS yr, month(time)::INTEGER AS mn
FROM (SELECT invoiceno, stockcode, {parse_timestamp_sql("invoicedate")} AS time FROM raw_sales)
WHERE time IS NOT NULL"""

_EXPORTED_KEYS = f"""
SELECT invoiceno, stockcode, year(invoicedate)::INTEGER AS yr, month(invoicedate)::INTEGER AS mn
FROM ({EXPORT_RECORDS}) WHERE invoicedate IS NOT NULL"""

LOADED_MONTHS = f"""
WITH landed AS ({_LANDED_KEYS}),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH))
        AS start
    FROM landed)
SELECT year(start)::INTEGER AS yr, month(start)::INTEGER AS mn, count(time) AS row_count,
    count(DISTINCT time::DATE) AS day_count, count(time) > 0 AS is_loaded
FROM calendar LEFT JOIN landed ON date_trunc('month', time) = start GROUP BY start"""

MONTH_COUNTS = (
    f"SELECT yr, mn, count(*) AS row_count FROM ({_EXPORTED_KEYS}) GROUP BY ALL"
)

PENDING_MONTHS = (
    f"SELECT * FROM ({MONTH_COUNTS}) ANTI JOIN ({_LANDED_KEYS}) USING (yr, mn)"
)

NEXT_MONTH = f"{PENDING_MONTHS} ORDER BY yr, mn LIMIT 1"

MONTH_LOAD_PLAN = f"""
SELECT yr, mn, strftime(make_date(yr, mn, 1), '%Y-%m (%B %Y)') AS month_label,
    row_count AS source_rows,
    CASE WHEN load_order IS NULL THEN 'LOADED' WHEN load_order = 1 THEN 'NEXT' ELSE 'PENDING' END
        AS status,
    load_order
FROM ({MONTH_COUNTS}) LEFT JOIN (
    SELECT yr, mn, row_number() OVER (ORDER BY yr, mn)::INTEGER AS load_order
    FROM ({PENDING_MONTHS})) USING (yr, mn)"""

LOAD_SUMMARY = f"""
WITH plan AS ({MONTH_LOAD_PLAN})
SELECT count(*)::INTEGER AS uploaded_months, min(month_label) AS uploaded_label,
    coalesce(min(source_rows), 0) AS uploaded_rows,
    (SELECT count(*)::INTEGER FROM plan
        WHERE month_label < ALL (SELECT month_label FROM plan WHERE status = 'NEXT'))
        AS skipped_months,
    count(*) = 0 AS up_to_date
FROM plan WHERE status = 'NEXT'"""

SOURCE_LANDING_RECONCILIATION = f"""
WITH keys AS (
    SELECT yr, mn, count(*) FILTER (exported) AS sent, count(*) FILTER (NOT exported) AS held
    FROM (SELECT *, true AS exported FROM ({_EXPORTED_KEYS})
        UNION ALL BY NAME SELECT *, false AS exported FROM ({_LANDED_KEYS}))
    GROUP BY yr, mn, invoiceno, stockcode)
SELECT yr, mn, sum(sent)::BIGINT AS source_rows, sum(held)::BIGINT AS landed_rows,
    sum(greatest(sent - held, 0))::BIGINT AS missing_rows,
    sum(greatest(held - sent, 0))::BIGINT AS extra_rows,
    CASE WHEN landed_rows = 0 THEN 'NOT_LOADED' WHEN source_rows = 0 THEN 'NOT_IN_SOURCE'
        WHEN bool_and(sent = held) THEN 'MATCHED' ELSE 'DIFFERS' END AS status
FROM keys GROUP BY yr, mn"""

SAFE_CAST = f"SELECT * REPLACE ({_TYPED_NUMBERS}) FROM raw_sales_text"

_CAST_EXPRESSIONS = {
    **{name: _parse_number_sql(name) for name in LANDING_NUMERIC_TYPES},
    "invoicedate": parse_timestamp_sql("invoicedate"),
}
CAST_FAILURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count
    FROM raw_sales_text WHERE {name} IS NOT NULL AND {cast_expr} IS NULL GROUP BY {name}"""
    for name, cast_expr in _CAST_EXPRESSIONS.items()
)
