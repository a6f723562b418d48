"""Split a corpus into shards balanced by byte size, token count and row count.

Groups are assigned with the dot product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import (
    WHITESPACE_CHARS,
    nest_row,
    digest,
    unnest_row,
    text_or_empty,
)
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.scratch import materialize

DIMENSIONS = ("size", "n_tokens", "rows")

# Bytes per row in a shard in addition to the text, used for the id.
ROW_OVERHEAD = 8

# A group is large if it exceeds this fraction of a shard in any dimension. This limits large
# groups to 3 / LARGE_ITEM_FRACTION per shard, regardless of corpus size.
LARGE_ITEM_FRACTION = 1 / 512

_LARGE_POOL_ID = -1


def add_document_weights(
    docs: DataFrame, token_count: Column | None = None
) -> DataFrame:
    """Add the columns `assign_shards` requires: `size`, `n_tokens` and `group` (the text digest).

    `n_tokens` defaults to the whitespace-separated word count unless `token_count` is given.
    """
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))
    return docs.withColumns(
        {
            "group": digest(text_or_empty()),
            "size": octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD,
            "n_tokens": (word_count if token_count is None else token_count).cast(
                "long"
            ),
        }
    )


def assign_shards(
    weighted_df: DataFrame, num_shards: int, pool_size: int = 4096
) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based position within the shard.

    Shards are balanced by size first, then by tokens and rows as far as possible. A group stays in
    one shard, ordered by id, unless it is larger than a shard, in which case its rows are assigned
    individually. Null groups form a single group and null weights count as 0. Duplicate rows and
    rows with a null id each get a slot. With few groups, some shards may be empty.

    Large groups are assigned first. The rest are hash-partitioned into pools of about `pool_size`,
    each of which fills a proportional share of every shard's remaining capacity. Packing uses only
    the weights: the other columns are materialized once and shuffled at most once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_session(weighted_df.sparkSession)
    rows_df = materialize(
        nest_row(
            weighted_df,
            doc_id=col("doc_id"),
            group=coalesce(col("group").cast("string").cast("binary"), lit(b"")),
            size=zeroifnull("size").cast("long"),
            n_tokens=zeroifnull("n_tokens").cast("long"),
            rows=lit(1),
            serial=monotonically_increasing_id(),
        )
    )
    totals = np.array(
        [max(total or 0, 1) for total in rows_df.agg(*_sum_dimensions()).head()]
    )
    members_df = materialize(
        _split_oversized(rows_df.drop("row"), int(totals[0]) / num_shards)
    )
    items_df = materialize(members_df.groupBy("group", "part").agg(*_sum_dimensions()))
    placements_df = _place_items(items_df, totals / num_shards, num_shards, pool_size)
    assigned_df = rows_df.select("serial", "row").join(
        _assign_slots(members_df, placements_df), "serial"
    )
    return unnest_row(assigned_df, {name: col(name) for name in ("shard", "slot")})


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each shard's files in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each demand's bin, chosen by the highest dot product with residual capacity.

    Demands are assigned largest first. Only bins with enough capacity in the first dimension are
    eligible. If there are none, the bin with the most capacity in that dimension is used.
    """
    residual = capacity.astype(float)
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(-demands[:, 0], kind="stable"):
        demand = demands[item]
        fits = residual[:, 0] >= demand[0]
        scores = (
            np.where(fits, residual @ demand, -np.inf) if fits.any() else residual[:, 0]
        )
        bins[item] = scores.argmax()
        residual[bins[item]] -= demand
    return bins


def _sum_dimensions() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _split_oversized(rows_df: DataFrame, shard_size: float) -> DataFrame:
    """Split oversized groups into single-row parts, adding `part` and the position `within` it."""
    order = [col("doc_id").asc_nulls_last(), "serial"]
    totals_df = add_running_totals(
        rows_df, ["group"], order, {"rows": col("rows"), "size": col("size")}
    )
    is_oversized = col("total_size") > shard_size
    position = col("running_rows") - 1
    return totals_df.select(
        "serial",
        "group",
        *DIMENSIONS,
        when(is_oversized, position).otherwise(0).alias("part"),
        when(is_oversized, 0).otherwise(position).alias("within"),
    )


def _place_items(
    items_df: DataFrame, target_load: np.ndarray, num_shards: int, pool_size: int
) -> DataFrame:
    fractions = (
        col(name) / float(amount) for name, amount in zip(DIMENSIONS, target_load)
    )
    is_large = greatest(*fractions) > LARGE_ITEM_FRACTION
    residual = np.ones((num_shards, len(DIMENSIONS)))
    large_df = _place_pools(
        items_df.where(is_large), lit(_LARGE_POOL_ID), target_load, residual
    )
    for shard, *load in large_df.groupBy("shard").agg(*_sum_dimensions()).collect():
        residual[shard] -= load / target_load

    pool_id = pmod(
        xxhash64("group", "part"), lit(max(1, items_df.count() // pool_size))
    )
    small_df = _place_pools(
        items_df.where(~is_large), pool_id, target_load, np.maximum(residual, 1e-9)
    )
    return large_df.unionByName(small_df)


def _place_pools(
    items_df: DataFrame, pool_id: Column, target_load: np.ndarray, residual: np.ndarray
) -> DataFrame:
    """Add each item's `pool`, `shard` and `start`, its row offset within that pool and shard."""

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("part", "ascending")])
        demands = (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS])
            / target_load
        )
        # Break ties in a different order per pool so that no shard gets all the remainders.
        shard_order = np.random.default_rng(table["pool"][0].as_py() + 1).permutation(
            len(residual)
        )
        capacity = residual[shard_order] / residual.sum(axis=0) * demands.sum(axis=0)
        shard_ids = shard_order[place_by_dot_product(demands, capacity)].astype(
            np.int32
        )
        rows_per_shard, starts = [0] * len(residual), []
        for shard, num_rows in zip(shard_ids.tolist(), table["rows"].to_pylist()):
            starts.append(rows_per_shard[shard])
            rows_per_shard[shard] += num_rows
        return table.append_column("shard", [shard_ids]).append_column(
            "start", [starts]
        )

    pooled_df = items_df.withColumn("pool", pool_id.cast("long"))
    schema = f"{pooled_df.schema.toNullable().toDDL()}, shard int, start long"
    return materialize(pooled_df.groupBy("pool").applyInArrow(pack_pool, schema))


def _assign_slots(members_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Return each row's `shard` and `slot`, keyed by `serial`. Pools are consecutive in a shard."""
    pool_counts_df = placements_df.groupBy("shard", "pool").agg(
        F.sum("rows").alias("rows")
    )
    pool_offset = F.sum("rows").over(Window.partitionBy("shard").orderBy("pool")) - col(
        "rows"
    )
    pool_starts_df = pool_counts_df.select(
        "shard", "pool", pool_offset.alias("pool_start")
    )
    item_starts_df = lookup_join(
        placements_df, pool_starts_df, ["shard", "pool"], "inner"
    ).select(
        "group", "part", "shard", (col("pool_start") + col("start")).alias("start")
    )
    return lookup_join(members_df, item_starts_df, ["group", "part"], "inner").select(
        "serial", "shard", (col("start") + col("within")).alias("slot")
    )
