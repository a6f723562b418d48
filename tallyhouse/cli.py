"""Command-line interface. Exits with status 1 if a blocking check fails and 2 on invalid input."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.jobs import daily, loader, restatement
from tallyhouse.jobs.models import MODELS, RunOptions, StaleRunTimeError, run_models
from tallyhouse.jobs.reload import reload_months
from tallyhouse.jobs.reporting import EXPORT_REPORTS, REPORTS, write_line_history
from tallyhouse.jobs.run_reports import build_write_report
from tallyhouse.operators.checks import Check, get_blocking_failures
from tallyhouse.plans.history import get_lines_as_of
from tallyhouse.plans.staging import LAYOUT_V1, LAYOUT_V2, stage_deliveries
from tallyhouse.scratch import cached
from tallyhouse.session import build_session
from tallyhouse.sources.export import MalformedExportError, read_export
from tallyhouse.sources.sinks import AmbiguousMergeError
from tallyhouse.sources.tables import SchemaMismatchError
from tallyhouse.streaming import deliveries, landing
from tallyhouse.streaming.batches import FileStreamSource
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

OK, CHECK_FAILED, BAD_INPUT = 0, 1, 2

# Spark raises `AnalysisException` for missing paths, missing columns and invalid SQL.
_INPUT_ERRORS = (
    AmbiguousMergeError,
    AnalysisException,
    FileNotFoundError,
    SchemaMismatchError,
    MalformedExportError,
    StaleRunTimeError,
)

_MAX_DISPLAY_ROWS = 50

_LAYOUTS = {"v1": LAYOUT_V1, "v2": LAYOUT_V2}

_STREAMS = {
    "landing": landing.land_export_files,
    "staging": deliveries.stage_continuously,
    "processed": deliveries.upsert_processed,
    "revenue": deliveries.track_revenue,
    "quality": deliveries.monitor_quality,
}


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        layout=_LAYOUTS[args.layout],
        strict=args.strict,
        drop_negative=args.drop_negative,
    )


def _build_checks(args: Namespace) -> list[Check]:
    return [
        replace(check, blocking=check.name not in args.warn)
        for check in daily.SALES_CHECKS
    ]


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _get_exit_code(failed_checks: Sequence[str]) -> int:
    if failed_checks:
        log.error("blocking checks failed: %s", ", ".join(failed_checks))
    return CHECK_FAILED if failed_checks else OK


def _cmd_inspect(warehouse: Warehouse, args: Namespace) -> int:
    """Profile an export, plan its load or reconcile it with landing, without modifying tables."""
    export_df = read_export(warehouse.spark, args.export)
    _write_or_show(EXPORT_REPORTS[args.figures](export_df, warehouse), args.output)
    return OK


def _cmd_load(warehouse: Warehouse, args: Namespace) -> int:
    """Load the earliest export month missing from landing and report each month's status."""
    if args.all:
        loader.load_all_months(args.export, warehouse, strict=args.strict)
    else:
        report_df = loader.load_and_report(args.export, warehouse, strict=args.strict)
        _write_or_show(report_df.orderBy("month_label"), args.output)
    return OK


def _cmd_reload(warehouse: Warehouse, args: Namespace) -> int:
    """Overwrite loaded months that differ from the export, in landing and in every model."""
    months = reload_months(args.export, warehouse, args.run_time, _LAYOUTS[args.layout])
    log.info("reloaded %s", ", ".join(map(str, months)) or "no month")
    return OK


def _cmd_land(warehouse: Warehouse, args: Namespace) -> int:
    """Cast Parquet records to the landing schema and append them to the landing table."""
    loader.land_delivery(
        args.records, warehouse, _LAYOUTS[args.layout], strict=args.strict
    )
    return OK


def _cmd_run(warehouse: Warehouse, args: Namespace) -> int:
    """Run all six models, or a selected subset, and report the rows written."""
    options = replace(_build_run_options(args), full_refresh=args.full_refresh)
    model_runs = run_models(warehouse, args.run_time, options, select=args.select)
    _show(build_write_report(model_runs).orderBy("model"))
    return OK


def _cmd_test(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data quality checks against the stored tables."""
    checks = _build_checks(args)
    with cached(daily.check_warehouse(warehouse, checks)) as report_df:
        _show(report_df)
        return _get_exit_code(get_blocking_failures(report_df, checks))


def _cmd_daily(warehouse: Warehouse, args: Namespace) -> int:
    """Load one month, update the models, run the checks and report the results."""
    result = daily.run_daily_job(
        args.export,
        warehouse,
        args.run_time,
        _build_run_options(args),
        _build_checks(args),
    )
    _show(result.report.orderBy("kind", "name"))
    return _get_exit_code(result.failed_checks)


def _cmd_catch_up(warehouse: Warehouse, args: Namespace) -> int:
    """Backfill by repeating the daily job until every export month is in landing."""
    result = daily.catch_up(
        args.export,
        warehouse,
        args.run_time,
        _build_run_options(args),
        _build_checks(args),
        interval=timedelta(seconds=args.seconds_apart),
    )
    if result is None:
        log.info("no month is missing")
        return OK
    _show(result.report.orderBy("kind", "name"))
    return _get_exit_code(result.failed_checks)


def _cmd_restate(warehouse: Warehouse, args: Namespace) -> int:
    """Apply late-arriving Parquet records to the processed table and the marts."""
    late_df = warehouse.spark.read.parquet(args.records)
    restatement.restate(warehouse, late_df, args.run_time, _LAYOUTS[args.layout])
    restatement.restate_marts(warehouse)
    return OK


def _cmd_history(warehouse: Warehouse, args: Namespace) -> int:
    """Write each invoice line's version history from staging and optional Parquet deliveries."""
    staged_df = warehouse.stg_sales.read()
    if args.deliveries:
        late_df = warehouse.spark.read.parquet(args.deliveries)
        staged_df = staged_df.unionByName(
            stage_deliveries(late_df, _LAYOUTS[args.layout])
        )
    write_line_history(warehouse, staged_df)
    return OK


def _cmd_as_of(warehouse: Warehouse, args: Namespace) -> int:
    """Query the history table for the invoice lines as of a point in time."""
    _write_or_show(
        get_lines_as_of(warehouse.invoice_line_history.read(), args.instant),
        args.output,
    )
    return OK


def _cmd_stream(warehouse: Warehouse, args: Namespace) -> int:
    """Run a streaming query that updates a table from files arriving in a directory."""
    source = FileStreamSource(args.inbox, args.files_per_batch, args.poll_every)
    _STREAMS[args.stream](source, warehouse).awaitTermination()
    return OK


def _cmd_report(warehouse: Warehouse, args: Namespace) -> int:
    """Generate an audit, report or estimate from the stored tables."""
    _write_or_show(REPORTS[args.report](warehouse), args.output)
    return OK


def _sql(warehouse: Warehouse, args: Namespace) -> int:
    """Run a Spark SQL query on the stored tables."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.query), args.output)
    return OK


def _cmd_compact(warehouse: Warehouse, args: Namespace) -> int:
    """Compact monthly partitions that many small writes have fragmented."""
    for name, table in warehouse.stored_tables().items():
        if months := table.compact(args.max_writes):
            log.info("compacted %d months of %s", len(months), name)
    return OK


def _cmd_unused(warehouse: Warehouse, _args: Namespace) -> int:
    """List directories and files that no current table references, for a retention job to expire."""
    for table in warehouse.stored_tables().values():
        for path in table.unused_parts():
            print(path)
    return OK


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "--root": {"required": True, "help": "the warehouse's folder"},
    "--export": {"required": True, "help": "a CSV file, or a folder of them"},
    "--records": {"required": True, "help": "a Parquet file, or a folder of them"},
    "--run-time": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "ISO time, by default in UTC",
    },
    "--all": {"action": "store_true", "help": "go on until no month is missing"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild everything from landing",
    },
    "--select": {
        "nargs": "+",
        "default": MODELS,
        "choices": MODELS,
        "metavar": "MODEL",
        "help": "run only these of: %(choices)s",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on rows that would be set aside",
    },
    "--drop-negative": {
        "action": "store_true",
        "help": "bar negative quantities and prices",
    },
    "--layout": {"choices": _LAYOUTS, "default": "v1", "help": "the source's layout"},
    "--warn": {
        "action": "append",
        "default": [],
        "choices": [check.name for check in daily.SALES_CHECKS],
        "metavar": "CHECK",
        "help": "report this check without failing on it; may be repeated",
    },
    "--seconds-apart": {
        "type": float,
        "default": 0.001,
        "help": "step between the runs' stamps",
    },
    "stream": {"choices": _STREAMS},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "--poll-every": {"help": "keep running, at an interval such as '5 minutes'"},
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "figures": {
        "choices": EXPORT_REPORTS,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--deliveries": {
        "help": "Parquet records with their landed_at that staging does not hold"
    },
    "instant": {"type": _parse_timestamp, "help": "ISO time, by default in UTC"},
    "query": {"help": "such as 'SELECT count(*) FROM fact_sales'"},
    "--output": {
        "help": "a new Parquet folder for all rows; otherwise the first are shown"
    },
    "--max-writes": {
        "type": int,
        "default": 8,
        "help": "the most writes a month may consist of",
    },
}

_MODEL_ARGUMENTS = ("--run-time", "--layout", "--strict", "--drop-negative")

_COMMANDS: dict[str, tuple[Callable[[Warehouse, Namespace], int], tuple[str, ...]]] = {
    "daily": (_cmd_daily, ("--export", *_MODEL_ARGUMENTS, "--warn")),
    "catch-up": (
        _cmd_catch_up,
        ("--export", *_MODEL_ARGUMENTS, "--warn", "--seconds-apart"),
    ),
    "inspect": (_cmd_inspect, ("figures", "--export", "--output")),
    "load": (_cmd_load, ("--export", "--all", "--strict", "--output")),
    "reload": (_cmd_reload, ("--export", "--run-time", "--layout")),
    "land": (_cmd_land, ("--records", "--layout", "--strict")),
    "run": (_cmd_run, (*_MODEL_ARGUMENTS, "--full-refresh", "--select")),
    "test": (_cmd_test, ("--warn",)),
    "restate": (_cmd_restate, ("--records", "--run-time", "--layout")),
    "history": (_cmd_history, ("--deliveries", "--layout")),
    "as-of": (_cmd_as_of, ("instant", "--output")),
    "stream": (_cmd_stream, ("stream", "--inbox", "--files-per-batch", "--poll-every")),
    "report": (_cmd_report, ("report", "--output")),
    "sql": (_sql, ("query", "--output")),
    "compact": (_cmd_compact, ("--max-writes",)),
    "unused": (_cmd_unused, ()),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in ("--root", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.handler(Warehouse(build_session(), args.root), args)
    except _INPUT_ERRORS as exc:
        log.error("%s", exc)
        return BAD_INPUT
