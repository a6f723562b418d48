"""Streaming ingestion of export files, as an alternative to loading one month per daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import period_columns
from tallyhouse.operators.periods import Month, is_in_months, collect_months
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.scratch import cached
from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_SCHEMA
from tallyhouse.streaming.batches import FileStreamSource, append_once, start
from tallyhouse.warehouse import Warehouse

_OPEN_MONTHS_KEY = "months_begun_by_stream"


def land_export_files(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Append the dated records of incoming CSV files to the landing table exactly once.

    Months loaded by another writer are closed and skipped. Months started by this stream stay open;
    that state is committed with the data, so it survives restarts. Rejected lines are quarantined,
    as are entire files with an invalid header, which would otherwise fail their batch on every
    restart.
    """
    landing = warehouse.raw_sales
    landing.create_if_absent(LANDING_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        open_months = {Month(*month) for month in landing.note(_OPEN_MONTHS_KEY, [])}
        with cached(export.parse_files(lines, reject_files=True)) as parsed_df:
            accepted_df = (
                parsed_df.where(isnull("reason"))
                .withColumns(period_columns(col("invoicedate")))
                .where(~is_in_months(landing.months() - open_months))
            )
            notes = {
                _OPEN_MONTHS_KEY: sorted(open_months | collect_months(accepted_df))
            }
            append_once(
                warehouse.rejected_stream_lines,
                export.rejected_lines(parsed_df),
                batch_id,
            )
            rows = conform_to_schema(
                export.to_landing_rows(accepted_df), landing.version().schema
            )
            append_once(landing, rows, batch_id, notes)

    text_stream = (
        inbox.reader(warehouse.spark).options(**export.TEXT_OPTIONS).text(inbox.path)
    )
    return start(export.with_source_file(text_stream), inbox, landing, process_batch)
