"""Exact item co-occurrence counts that avoid enumerating all pairs in the largest baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import get_top_n_per_group
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions


def find_frequent_pairs(
    basket_items_df: DataFrame, min_shared: int, block_size: int = 128
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_shared` baskets.

    `basket_items_df` has one row per `basket` and `item`, and is scanned several times. In the
    result, `shared` is the co-occurrence count, and `baskets_a` and `baskets_b` are the total
    number of baskets containing each item.

    Candidates are generated by prefix filtering. Items in too few baskets are dropped, and each
    remaining item defers (excludes from its prefix) up to `min_shared - 1` of its largest baskets.
    A frequent pair must share a basket that at least one of its items has not deferred, so items
    are never paired in a basket that both deferred. Those baskets are counted afterwards by
    intersecting the two short deferred lists. For example, a basket holding a third of all items
    is deferred by every one of them and yields no candidates. Any remaining work for a large
    basket is split into blocks that run in separate tasks.
    """
    large_baskets_df = materialize(
        basket_items_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > block_size)
    )
    large_basket_items_df = lookup_join(
        basket_items_df, large_baskets_df, ["basket"], "inner"
    )
    top_baskets_df = get_top_n_per_group(
        large_basket_items_df,
        ["item"],
        [desc("size"), "basket"],
        min_shared - 1,
        "place",
    )
    deferred_df = top_baskets_df.groupBy("item").agg(
        collect_list("basket").alias("deferred")
    )
    frequent_items_df = materialize(
        basket_items_df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_shared)
        .join(deferred_df, "item", "left")
        .withColumn("deferred", coalesce("deferred", array()))
    )

    entries_df = lookup_join(
        lookup_join(basket_items_df, large_baskets_df, ["basket"]),
        frequent_items_df,
        ["item"],
        "inner",
    ).select(
        "basket",
        "item",
        array_contains("deferred", col("basket")).alias("defers"),
        coalesce(ceil(col("size") / block_size), lit(1)).alias("blocks"),
    )
    pairs_df = generate_candidate_pairs(entries_df).groupBy("item_a", "item_b").count()

    for side in "ab":
        suffixed_items_df = frequent_items_df.toDF(
            *(f"{name}_{side}" for name in frequent_items_df.columns)
        )
        pairs_df = lookup_join(pairs_df, suffixed_items_df, [f"item_{side}"], "inner")
    shared_count = col("count") + array_size(
        array_intersect("deferred_a", "deferred_b")
    )
    return pairs_df.select(
        "item_a", "item_b", shared_count.alias("shared"), "baskets_a", "baskets_b"
    ).where(col("shared") >= min_shared)


def generate_candidate_pairs(entries_df: DataFrame) -> DataFrame:
    """Return one row per `basket` and item pair in which at most one item `defers` the basket.

    The self-join is salted: each basket's items are hashed into its `blocks`, and every
    non-deferring item is replicated to all of them.
    """
    probe_df = entries_df.where("NOT defers").select(
        "basket",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        col("item").alias("seeker"),
    )
    salted_df = entries_df.withColumn("block", pmod(xxhash64("item"), "blocks"))
    # Repartition explicitly: Spark would size this join by its small input and produce its much
    # larger output in only a few tasks.
    num_partitions = get_shuffle_partitions(entries_df.sparkSession)
    join_keys = ["basket", "block"]
    return (
        probe_df.repartition(num_partitions, *join_keys)
        .join(salted_df.repartition(num_partitions, *join_keys), join_keys)
        .where("defers OR seeker < item")
        .selectExpr("least(seeker, item) AS item_a", "greatest(seeker, item) AS item_b")
    )
