"""Revenue and exact order counts for every combination of four dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.money import exact_sum

# The bit set in the `rolled_up` grouping ID when each dimension is rolled up.
_GROUPING_BITS = {"invoice_year": 8, "country": 4, "category": 2, "sales_channel": 1}
_MARKET_COLUMNS = ("invoice_year", "country", "sales_channel")
_AMOUNT_COLUMNS = ("gross_amount", "net_amount")

# The columns of the processed lines that the cube reads.
CUBE_INPUT_COLUMNS = ("invoice_no", *_GROUPING_BITS, *_AMOUNT_COLUMNS)


def revenue_cube(processed: DataFrame) -> DataFrame:
    """Aggregate lines, orders and amounts by year, country, category and channel, with subtotals.

    A plain `cube` with a distinct count would shuffle each invoice sixteen times. An invoice
    often spans categories, but nearly always belongs to one market (year, country and channel).
    Single-market invoices are therefore pre-aggregated into additive counts, and only
    multi-market invoices need a distinct count.
    """
    category_cols = ("all_categories", "category")
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", *_AMOUNT_COLUMNS)]
    invoice_agg_df = (
        processed.groupBy("invoice_no", *_GROUPING_BITS)
        .agg(
            count("*").alias("line_count"),
            *(exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        # Skew is bounded: after aggregation, an invoice has at most one row per cube cell.
        .repartition("invoice_no")
        .withColumn("all_categories", explode(lit([False, True])))
        .withColumn("category", when(~col("all_categories"), col("category")))
        .groupBy("invoice_no", *category_cols, *_MARKET_COLUMNS)
        .agg(*sum_exprs)
    )
    market_count = count("*").over(Window.partitionBy("invoice_no", *category_cols))
    market_agg_df = (
        invoice_agg_df.withColumn(
            "straddler", when(market_count > 1, col("invoice_no"))
        )
        .groupBy("straddler", *category_cols, *_MARKET_COLUMNS)
        .agg(count_if(isnull("straddler")).alias("orders"), *sum_exprs)
    )

    grouping_sets = [
        [*category_cols, *subset]
        for size in range(4)
        for subset in combinations(_MARKET_COLUMNS, size)
    ]
    is_rolled_up = {
        "category": col("all_categories"),
        **{name: grouping(name) for name in _MARKET_COLUMNS},
    }
    cube_df = market_agg_df.groupingSets(
        grouping_sets, *category_cols, *_MARKET_COLUMNS
    ).agg(
        sum(
            is_rolled_up[name].cast("int") * bit for name, bit in _GROUPING_BITS.items()
        ).alias("rolled_up"),
        (F.sum("orders") + count_distinct("straddler")).alias("order_count"),
        *sum_exprs,
    )
    amounts = (col(name).cast("double") for name in _AMOUNT_COLUMNS)
    return cube_df.select(
        "rolled_up", *_GROUPING_BITS, "line_count", "order_count", *amounts
    )
