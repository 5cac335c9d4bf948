"""Stratified sharding of a corpus into shuffled shards that preserve its overall distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import (
    DOCUMENTS_PER_SLICE,
    random_sort_key,
    unpack_row,
    pack_row,
)
from loadwright.operators.joins import materialize_join_side
from loadwright.operators.running import RunningSum, with_running_aggregates


def assign_shards(
    documents: DataFrame, shard_count: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` (position in the shard) using proportional stratified interleaving.

    The rows of each stratum are shuffled, and row r of n gets the fractional rank (r - 1/2) / n.
    Sorting by this rank spreads every stratum evenly over the corpus, which is then split into
    equal ranges. Shard sizes differ by at most one row, and each shard, like any contiguous range
    of its slots, preserves the overall stratum proportions. Both rankings are computed in slices
    so that a large stratum is distributed across many tasks.

    Every row gets its own zero-based slot, including duplicates and rows with nulls. Rows with a
    null stratum form a single stratum. The result depends on the seed but not on the partitioning.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    rows = documents.select(
        pack_row(),
        F.struct(F.col(stratum).alias("name")).alias("stratum"),
        random_sort_key(documents, seed).alias("place"),
    )
    stratum_sizes = materialize_join_side(
        rows.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    )
    total_rows = stratum_sizes.agg(F.sum("stratum_size")).first()[0] or 1

    stratum_ranks = with_running_aggregates(
        rows, ["stratum"], ["place"], DOCUMENTS_PER_SLICE, rank=RunningSum(F.lit(1))
    )
    fractional_ranks = stratum_ranks.join(stratum_sizes, "stratum").select(
        "row",
        "place",
        ((F.col("rank") - 0.5) / F.col("stratum_size")).alias("fraction"),
    )
    global_ranks = with_running_aggregates(
        fractional_ranks,
        [],
        ["fraction", "place"],
        DOCUMENTS_PER_SLICE,
        nth=RunningSum(F.lit(1)),
    )
    sharded = global_ranks.withColumn(
        "shard", F.expr(f"(nth - 1) * {shard_count} div {total_rows}")
    )
    shard_offset = F.expr(
        f"(shard * {total_rows} + {shard_count - 1}) div {shard_count}"
    )
    return unpack_row(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("nth") - 1 - shard_offset
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet to a new `path`, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
