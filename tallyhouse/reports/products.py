"""Product reports. Stock codes are compared exactly, and lines with a null code are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.functions.money import exact_sum, money_sum
from tallyhouse.functions.text import fold_ascii
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linkage import group_by_shared_value
from tallyhouse.operators.ordering import add_running_totals, get_top_n_per_group
from tallyhouse.plans.marts import with_date_key


def _drop_null_stock_codes(df: DataFrame) -> DataFrame:
    return drop_null_keys(df, ["stock_code"])


def build_daily_product_versions(processed: DataFrame) -> DataFrame:
    """Return the latest description, category and version number per stock code and sale date.

    `starts` marks a new version, where either attribute differs from the code's previous sale
    date. The window runs over daily aggregates rather than lines, so best sellers cause no skew.
    """
    latest_line = F.max(struct("invoice_date", "invoice_no", "description", "category"))
    daily_df = (
        with_date_key(_drop_null_stock_codes(processed))
        .groupBy("stock_code", "date_key")
        .agg(*(latest_line[name].alias(name) for name in ("description", "category")))
    )
    product_window = Window.partitionBy("stock_code").orderBy("date_key")
    attributes = struct("description", "category")
    return daily_df.withColumn(
        "starts", ~attributes.eqNullSafe(lag(attributes).over(product_window))
    ).withColumn("version_no", count_if("starts").over(product_window).cast("int"))


def dim_products_history(processed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product description and category; `valid_to` is exclusive."""
    valid_to = lead("date_key").over(
        Window.partitionBy("stock_code").orderBy("date_key")
    )
    return (
        build_daily_product_versions(processed)
        .where("starts")
        .select(
            "stock_code",
            "version_no",
            "description",
            "category",
            col("date_key").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def top_products(processed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` stock codes by revenue for each month and category."""
    group_cols = [*PERIOD_COLUMNS, "category"]
    product_sales_df = (
        _drop_null_stock_codes(processed)
        .groupBy(*group_cols, "stock_code")
        .agg(money_sum("net_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    top_df = get_top_n_per_group(
        product_sales_df,
        group_cols,
        [desc("revenue"), "stock_code"],
        limit,
        "sales_rank",
    )
    return top_df.select(*group_cols, "sales_rank", "stock_code", "revenue", "units")


def product_abc(
    processed: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank stock codes with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of the higher-ranked codes.
    """
    revenue_df = (
        _drop_null_stock_codes(processed)
        .groupBy("stock_code")
        .agg(exact_sum("net_amount").alias("revenue"))
        .where("revenue > 0")
    )
    measures = {"revenue": col("revenue"), "codes": lit(1)}
    ranked_df = add_running_totals(
        revenue_df, [], [desc("revenue"), "stock_code"], measures
    )
    running_total = col("running_revenue")
    total = col("total_revenue")
    scaled_prior_revenue = 100 * (running_total - col("revenue"))
    abc_class = when(scaled_prior_revenue < a_percent * total, "A").when(
        scaled_prior_revenue < b_percent * total, "B"
    )
    return ranked_df.select(
        "stock_code",
        col("revenue").cast("double"),
        col("running_codes").alias("sales_rank"),
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_pairs(processed: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find stock code pairs bought together on at least `min_baskets` invoices, with their lift."""
    purchases_df = _drop_null_stock_codes(processed).where("quantity > 0")
    basket_items_df = purchases_df.select(
        col("invoice_no").alias("basket"), col("stock_code").alias("item")
    )
    basket_count = basket_items_df.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(basket_items_df, min_baskets).select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        col("shared").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (col("shared") * basket_count / lift_denominator).alias("lift"),
    )


def product_alias_groups(products: DataFrame) -> DataFrame:
    """Assign one `product_key` per connected component of stock codes that share descriptions."""
    normalized_name = nullif(fold_ascii(col("description")), lit(""))
    normalized_df = _drop_null_stock_codes(products).withColumn("name", normalized_name)
    groups_df = group_by_shared_value(
        normalized_df, "stock_code", "name", "product_key"
    )
    group_sizes_df = groups_df.groupBy("product_key").agg(
        count("*").alias("group_size")
    )
    return lookup_join(groups_df, group_sizes_df, ["product_key"], "inner")
