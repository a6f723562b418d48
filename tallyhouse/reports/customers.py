"""Reports on registered customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    struct,
    trunc,
)

from tallyhouse.functions.money import exact_sum, money_sum
from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.operators.ordering import compute_exact_percentiles
from tallyhouse.plans.marts import CUSTOMER_ATTRIBUTES
from tallyhouse.scratch import materialize

# The columns of the processed lines needed for recency, frequency and monetary (RFM) measures.
RFM_INPUT_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "net_amount")

_QUINTILE_EDGES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def dim_customers_current(processed: DataFrame) -> DataFrame:
    """Return each customer's latest attributes and lifetime metrics, unique on `customer_id`."""
    latest_line = F.max(
        struct("invoice_date", "invoice_no", "stock_code", *CUSTOMER_ATTRIBUTES)
    )
    return (
        drop_null_keys(processed, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            *(latest_line[name].alias(name) for name in CUSTOMER_ATTRIBUTES),
            F.min("invoice_date").alias("first_purchase_date"),
            latest_line["invoice_date"].alias("last_purchase_date"),
            count_distinct("invoice_no").alias("total_orders"),
            money_sum("net_amount").alias("lifetime_revenue"),
        )
    )


def compute_rfm_measures(processed: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase, order count and total spend.

    Recency is relative to the latest sale date in the data, including guest purchases.
    """
    customer_agg_df = materialize(
        processed.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase"),
            count_distinct("invoice_no").alias("frequency"),
            money_sum("net_amount").alias("monetary"),
        )
    )
    last_sale_date = customer_agg_df.agg(F.max("last_purchase")).scalar()
    return drop_null_keys(customer_agg_df, ["customer_id"]).select(
        "customer_id",
        datediff(last_sale_date, "last_purchase").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(processed: DataFrame) -> DataFrame:
    """Add a quintile score from 1 (worst) to 5 (best) to each measure of `compute_rfm_measures`.

    A score is one plus the number of quintile edges that the value exceeds. This needs only
    twelve edges rather than a global ranking of customers, and gives equal values equal scores.
    """
    rfm_df = compute_rfm_measures(processed)
    score_inputs = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    unpivoted_df = rfm_df.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    histogram_df = unpivoted_df.groupBy("score", "merit").count()
    percentile_rows = compute_exact_percentiles(
        histogram_df, ["score"], "merit", _QUINTILE_EDGES
    ).collect()
    edges_by_score = {
        row.score: [row[edge] for edge in _QUINTILE_EDGES] for row in percentile_rows
    }
    return rfm_df.withColumns(
        {
            score: sum(
                (
                    (measure > edge).cast("int")
                    for edge in edges_by_score.get(score, ())
                ),
                lit(1),
            )
            for score, measure in score_inputs.items()
        }
    )


def cohort_retention(processed: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    customer_months_df = (
        drop_null_keys(processed.where("quantity > 0"), ["customer_id"])
        .groupBy("customer_id", trunc("invoice_date", "month").alias("month"))
        .agg(exact_sum("net_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts_df = customer_months_df.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), money_sum("revenue").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
