"""Reconciliation between the source export, the warehouse layers and the marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import (
    PERIOD_COLUMNS,
    month_label,
    period_columns,
    utc_date,
)
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.compare import (
    count_by_side,
    compare_aggregates,
    prune_matching_groups,
)
from tallyhouse.operators.joins import lookup_join, possible_matches
from tallyhouse.operators.periods import (
    YEAR_MONTH_COLUMNS,
    Month,
    is_in_months,
    collect_months,
    build_not_in_period_filter,
)
from tallyhouse.operators.quality import is_valid
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.plans.marts import FACT_INPUT_COLUMNS, fact_sales
from tallyhouse.plans.processed import PROCESSED_AT, build_processed_columns_eagerly
from tallyhouse.plans.staging import LAYOUT_V1, SourceLayout, stg_sales
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import (
    LANDING_SCHEMA,
    LANDING_KEY,
    invoice_time,
    with_period,
)

# Join key between the fact table and each dimension.
_DIMENSION_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "stock_code",
    "dim_date": "date_key",
}

_DATE_RANGE_AGGS = {"first_invoice_date": F.min, "last_invoice_date": F.max}


def source_landing_reconciliation(source_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare landing with the export by key and count missing and extra rows per month."""
    monthly_df = (
        _compare_months(source_df, landed)
        .where(isnotnull("yr"))
        .drop(*_DATE_RANGE_AGGS)
    )
    status = (
        when(col("landed_rows") == 0, "NOT_LOADED")
        .when(col("source_rows") == 0, "NOT_IN_SOURCE")
        .when(col("missing_rows") + col("extra_rows") == 0, "MATCHED")
        .otherwise("DIFFERS")
    )
    return monthly_df.withColumn("status", status)


def load_run_report(
    source_df: DataFrame,
    landed: DataFrame,
    uploaded_month: Month | None,
    appended_rows: int,
) -> DataFrame:
    """Summarize a loader run from the export's records and the post-load landing table.

    Each export month is marked UPLOADED, SKIPPED (passed over by the loader) or NOT_REACHED, with
    its row count, date range and differences from landing. The ALL row holds the totals and
    includes undated records in its source row count.
    """
    is_dated = isnotnull("yr")
    month_key = col("yr") * 100 + col("mn")
    uploaded_key = (
        uploaded_month.year * 100 + uploaded_month.month if uploaded_month else None
    )
    action = when(month_key == uploaded_key, "UPLOADED").when(
        month_key > uploaded_key, "NOT_REACHED"
    )
    label = when(is_dated, month_label(col("yr"), col("mn")))
    month_row = struct(
        label.alias("month_label"), action.otherwise("SKIPPED").alias("action")
    )
    total_row = struct(lit("ALL").alias("month_label"), lit(None).alias("action"))
    exploded_df = (
        _compare_months(source_df, landed)
        .where("source_rows > 0")
        .select("*", inline(array_compact(array(when(is_dated, month_row), total_row))))
        .withColumn("appended_rows", when(month_key == uploaded_key, appended_rows))
    )
    default_total_df = source_df.sparkSession.range(1).select(
        lit("ALL").alias("month_label")
    )
    dated_metrics = ("appended_rows", "landed_rows", "missing_rows", "extra_rows")
    return (
        exploded_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("month_label", "action")
        .agg(
            zeroifnull(F.sum("source_rows")).alias("source_rows"),
            *(agg_fn(name).alias(name) for name, agg_fn in _DATE_RANGE_AGGS.items()),
            *(
                zeroifnull(F.sum(when(is_dated, col(name)))).alias(name)
                for name in dated_metrics
            ),
        )
    )


def _compare_months(source_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Return both sides' row counts, key-level differences and the source date range per month."""
    is_source = col("exported")
    combined_df = source_df.select(
        *LANDING_KEY, "invoicedate", lit(True).alias("exported")
    ).union(landed.select(*LANDING_KEY, invoice_time(), lit(False)))
    invoice_ts = col("invoicedate")
    key_counts_df = (
        combined_df.withColumns(period_columns(invoice_ts, YEAR_MONTH_COLUMNS))
        .groupBy(*YEAR_MONTH_COLUMNS, *LANDING_KEY)
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("landed_rows"),
            *(
                agg_fn(when(is_source, invoice_ts)).alias(name)
                for name, agg_fn in _DATE_RANGE_AGGS.items()
            ),
        )
    )
    count_diff = col("source_rows") - col("landed_rows")
    return key_counts_df.groupBy(*YEAR_MONTH_COLUMNS).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("landed_rows").alias("landed_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
        *(agg_fn(name).alias(name) for name, agg_fn in _DATE_RANGE_AGGS.items()),
    )


def late_rows_audit(landed: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Count late-arriving rows that the incremental month filter skips.

    Rows for already loaded months are classified as resends, corrections or new lines.
    """
    landed = with_period(landed)
    late_df = materialize(
        with_period(deliveries_df).where(is_in_months(collect_months(landed) - {None}))
    )
    candidates_df = possible_matches(landed, late_df, LANDING_KEY).withColumn(
        "found", lit(True)
    )
    same_months_df = candidates_df.where(is_in_months(collect_months(late_df)))
    existing_rows_df = same_months_df.select(
        *LANDING_SCHEMA.names, col("found").alias("resent")
    ).distinct()
    existing_keys_df = candidates_df.select(
        *LANDING_KEY, col("found").alias("known")
    ).distinct()
    late_df = lookup_join(
        late_df, existing_rows_df, LANDING_SCHEMA.names, nulls_match=True
    )
    late_df = lookup_join(late_df, existing_keys_df, LANDING_KEY)

    change_type = (
        when(col("resent"), "RESEND")
        .when(col("known"), "CORRECTION")
        .otherwise("NEW_LINE")
    )
    days_late = datediff(utc_date(col("landed_at")), invoice_time())
    return late_df.groupBy(*PERIOD_COLUMNS, change_type.alias("kind")).agg(
        count("*").alias("row_count"), F.max(days_late).alias("max_days_late")
    )


def not_in_filter_audit(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count source rows per month that pass a `NOT IN` filter.

    The filter is evaluated both with and without the target's undated rows.
    """
    target_months = collect_months(target_df)
    scopes = {"ALL": target_months, "DATED": target_months - {None}}
    passed_counts = {
        scope: when(build_not_in_period_filter(months), col("source_rows")).otherwise(0)
        for scope, months in scopes.items()
    }
    return (
        source_df.groupBy(*PERIOD_COLUMNS)
        .agg(count("*").alias("source_rows"))
        .withColumns(passed_counts)
        .unpivot(
            [*PERIOD_COLUMNS, "source_rows"],
            list(scopes),
            "target_scope",
            "passed_rows",
        )
        .select("target_scope", *PERIOD_COLUMNS, "source_rows", "passed_rows")
    )


def layer_reconciliation(
    landed: DataFrame, staged: DataFrame, processed: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare monthly row counts and amounts across layers, aggregating each independently."""
    row_count = count("*")
    amount_sum = exact_sum("total_amount")
    monthly_df = compare_aggregates(
        PERIOD_COLUMNS,
        (with_period(landed), {"landed_rows": row_count}),
        (staged, {"staged_rows": row_count, "valid_rows": count_if(is_valid())}),
        (processed, {"processed_rows": row_count, "processed_total": amount_sum}),
        (
            fact.withColumns(period_columns(col("date_key"))),
            {"fact_rows": row_count, "fact_total": amount_sum},
        ),
    )
    return monthly_df.select(
        *PERIOD_COLUMNS,
        "landed_rows",
        "staged_rows",
        "valid_rows",
        "processed_rows",
        "fact_rows",
        col("processed_total").cast("double"),
        col("fact_total").cast("double"),
        expr("fact_rows = processed_rows AND fact_total = processed_total").alias(
            "fact_agrees"
        ),
    )


def incremental_drift(
    landed: DataFrame, fact: DataFrame, layout: SourceLayout = LAYOUT_V1
) -> DataFrame:
    """Return fact rows whose counts differ between the stored table and a full rebuild.

    Invoices are compared by checksum first; only mismatched ones are compared row by row.
    """
    now = datetime.now(UTC)
    processed_df = build_processed_columns_eagerly(
        stg_sales(landed, now, layout), now, FACT_INPUT_COLUMNS
    )
    compare_cols = [name for name in fact.columns if name != PROCESSED_AT]
    rebuilt_df = conform_to_schema(fact_sales(processed_df), fact.schema)
    stored_df, rebuilt_df = prune_matching_groups(
        fact[compare_cols], rebuilt_df[compare_cols], ["invoice_no"]
    )
    counts_df = count_by_side(
        compare_cols, incremental_rows=stored_df, rebuilt_rows=rebuilt_df
    )
    return counts_df.where("incremental_rows != rebuilt_rows")


def star_join_audit(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Report null keys, orphaned fact rows and join fan-out for each dimension.

    Multiplies the per-key row counts of both sides, so the join itself is never executed.
    """
    audit_dfs = []
    for name, dimension_df in dimensions.items():
        join_key = col(_DIMENSION_KEYS[name])
        counts_df = count_by_side(
            [_DIMENSION_KEYS[name]], facts=fact, members=dimension_df
        )
        fact_count = col("facts")
        match_count = when(join_key.isNotNull() & (fact_count > 0), col("members"))
        metrics = {
            "fact_rows": F.sum(fact_count),
            "null_key_rows": F.sum(when(join_key.isNull(), fact_count)),
            "orphan_rows": F.sum(when(match_count == 0, fact_count)),
            "multi_match_rows": F.sum(when(match_count > 1, fact_count)),
            "joined_rows": F.sum(fact_count * match_count),
            "max_matches": F.max(match_count),
        }
        agg_exprs = (
            zeroifnull(metric).alias(label) for label, metric in metrics.items()
        )
        audit_dfs.append(counts_df.agg(lit(name).alias("dimension"), *agg_exprs))
    return reduce(DataFrame.unionByName, audit_dfs)
