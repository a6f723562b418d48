"""Recommend products that each customer has not purchased yet.

A product's score is its share of recent demand, multiplied by the customer's affinity for its
category relative to other customers. All customers therefore rank the products within a category
in the same order, and the best candidates are near the top of a few shared ranking lists. This
avoids scoring any customer against the full catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    datediff,
    desc,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.learning.features import split_latest_month
from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# Columns that the model reads from the processed lines.
INPUTS = (
    "customer_id",
    "stock_code",
    "category",
    "quantity",
    "invoice_date",
    *PERIOD_COLUMNS,
)

# Half-life, in days, of a buyer's contribution to a product's demand.
_HALF_LIFE = 180

# Smoothing prior: each customer gets this many pseudo-purchases in the overall category mix,
# so that a few real purchases shift their category affinity only slightly.
_USUAL_PURCHASES = 10.0

# Name of the global ranking list. Category list names are prefixed, so they cannot collide with it.
_ALL = "all"

# Partition by row count: these rows compress so well that byte size poorly predicts task memory.
_ROWS_PER_TASK = 500_000

# A customer's purchases are collected in chunks of this many consecutive ranks of a list.
_RUN_LENGTH = 4096

# Maximum number of top-ranked rows to broadcast, across all lists.
_BROADCAST_PLACES = 50_000


def product_recommendations(processed: DataFrame, limit: int = 10) -> DataFrame:
    """Rank `limit` unpurchased products per customer, training on all but the latest month."""
    sales = drop_null_keys(
        processed.where("quantity > 0"), ["customer_id", "stock_code"]
    )
    history, _ = split_latest_month(sales)
    category_key = concat_ws("=", lit("category"), "category")
    purchases = materialize(
        history.groupBy("customer_id", "stock_code").agg(
            F.max("invoice_date").alias("last_bought"),
            F.max(category_key).alias("shelf"),
        )
    )
    rankings = materialize(_rank_products(purchases))

    profiles = materialize(_summarize_purchases(purchases, rankings, limit))
    open_ranks = profiles.select(
        "customer_id", "list", "owned", explode("free").alias("place")
    )

    # Nearly all customers join to the same few top ranks, so broadcast those to avoid skew.
    is_top = col("place") <= _BROADCAST_PLACES // max(
        rankings.where("place = 1").count(), 1
    )
    join_keys = ["list", "place"]
    top = lookup_join(
        open_ranks.where(is_top), broadcast(rankings.where(is_top)), join_keys, "inner"
    )
    candidates = top.union(
        lookup_join(
            open_ranks.where(~is_top), rankings.where(~is_top), join_keys, "inner"
        )
    )
    affinity = when(col("list") != _ALL, col("owned")).otherwise(0) / _USUAL_PURCHASES
    score = col("overall_share") + affinity * col("list_share")
    pair_keys = ["customer_id", "stock_code"]
    scored = candidates.select(*pair_keys, score.alias("score"))
    by_customer = _repartition_by_size(scored, profiles.count() * limit, "customer_id")
    deduplicated = by_customer.groupBy(*pair_keys).agg(F.max("score").alias("score"))
    ordered = sort_array(collect_list(struct(-col("score"), "stock_code", "score")))
    top_n = deduplicated.groupBy("customer_id").agg(
        F.slice(ordered, 1, limit).alias("best")
    )
    return top_n.select(
        "customer_id", posexplode("best").alias("ahead", "product")
    ).selectExpr(
        "customer_id",
        "ahead + 1 AS recommendation_rank",
        "product.stock_code",
        "product.score",
    )


def _summarize_purchases(
    purchases: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Count purchases (`owned`) and find the top unpurchased ranks (`free`) per customer and list.

    Each result holds up to `limit` ranks. Lists are processed in chunks, so no single task collects
    all the purchases of a large customer.
    """
    product_ranks = rankings.groupBy("stock_code").agg(
        collect_list(struct("list", "place")).alias("on")
    )
    purchased_ranks = (
        lookup_join(
            purchases.select("customer_id", "stock_code"),
            product_ranks,
            ["stock_code"],
            "inner",
        )
        .select("customer_id", inline("on"))
        .withColumn("run", floor((col("place") - 1) / _RUN_LENGTH))
    )

    def first_ranks(chunk: Column, length: Column) -> Column:
        offset = chunk * _RUN_LENGTH
        return sequence(offset + 1, offset + least(length, lit(_RUN_LENGTH)))

    def get_open_ranks(chunk: Column) -> Column:
        return coalesce(try_element_at("free", chunk), first_ranks(chunk, lit(limit)))

    # With `n` ranks purchased, the first `n + limit` include the first `limit` unpurchased ones.
    unpurchased = array_except(
        first_ranks(col("run"), F.size("taken") + limit), "taken"
    )
    last_chunk = floor((col("owned") + limit - 1) / _RUN_LENGTH)
    open_ranks = flatten(transform(sequence(lit(0), last_chunk), get_open_ranks))
    size = 2 * purchases.count()
    group_keys = ["customer_id", "list"]
    chunks = (
        _repartition_by_size(purchased_ranks, size, *group_keys, "run")
        .groupBy(*group_keys, "run")
        .agg(collect_list("place").alias("taken"))
        .withColumns({"owned": F.size("taken"), "free": F.slice(unpurchased, 1, limit)})
        # Most chunks start with unpurchased ranks, so that default does not need to be stored.
        .withColumn("free", nullif("free", first_ranks(col("run"), lit(limit))))
        .drop("taken")
    )
    chunk_entries = collect_list(when(isnotnull("free"), struct("run", "free")))
    return (
        _repartition_by_size(chunks, size, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("owned").alias("owned"), map_from_entries(chunk_entries).alias("free")
        )
        .withColumn("free", F.slice(open_ranks, 1, limit))
    )


def _repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition up to `size` rows by `keys`, using enough partitions to keep each task small."""
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), size // _ROWS_PER_TASK), *keys
    )


def _explode_ranking_lists(products: DataFrame) -> DataFrame:
    return products.withColumn("list", explode(array("shelf", lit(_ALL))))


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Return each product's rank and demand share, within its primary category and overall."""
    age_days = datediff(purchases.agg(F.max("last_bought")).scalar(), "last_bought")
    weighted = purchases.withColumn(
        "demand", F.pow(0.5, least(age_days / _HALF_LIFE, lit(50)))
    )
    products = (
        weighted.groupBy("stock_code", "shelf")
        .agg(F.sum("demand").alias("demand"))
        .groupBy("stock_code")
        .agg(
            F.max(struct("demand", "shelf"))["shelf"].alias("shelf"),
            F.sum("demand").alias("demand"),
        )
    )
    weights = {"places": lit(1), "demand": col("demand")}
    ranked = add_running_totals(
        _explode_ranking_lists(products),
        ["list"],
        [desc("demand"), "stock_code"],
        weights,
    )
    return ranked.select(
        "list",
        col("running_places").alias("place"),
        "stock_code",
        "shelf",
        (col("demand") / col("total_demand")).alias("list_share"),
        (col("demand") / weighted.agg(F.sum("demand")).scalar()).alias("overall_share"),
    )
