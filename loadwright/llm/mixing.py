"""Mix sources to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import (
    DOCUMENTS_PER_SLICE,
    index_array,
    random_sort_key,
    unpack_row,
    pack_row,
    word_count,
)
from loadwright.operators.joins import materialize_join_side
from loadwright.operators.running import RunningSum, with_running_aggregates

# Adds a `weight` column to a DataFrame that has one row per `source`.
WeightAssigner = Callable[[DataFrame], DataFrame]

# Expected copy counts are summed as fixed-point integers so that sums are order-independent.
_FIXED_POINT_SCALE = 2**24


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightAssigner:
    """Assign weights by source name, using `default_weight` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        names = F.lit(list(weights)).cast("array<string>")
        weight_map = F.map_from_arrays(
            names, F.lit([float(value) for value in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
        )

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightAssigner:
    """Assign weights by cycling through `pattern`, with sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_running_aggregates(
            sources, [], ["unnamed", "source"], rank=RunningSum(F.lit(1))
        )
        pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn("weight", F.lit(list(pattern))[pattern_index]).drop(
            "unnamed", "rank"
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Compute the `target` size to sample from each `source`, given its `source_size` and `weight`.

    The budget is `fraction` of the total size, allocated in proportion to weight. Each target is
    capped at `max_epochs` times its source size, and the excess is redistributed by weight until no
    source exceeds its cap. Sources without a positive weight get 0. If every source is capped, the
    targets fall short of the budget.

    This is water-filling: each target is min(cap, `water_level` * weight). Sources reach their caps
    in order of cap / weight, so each source gives a candidate level by assuming it is the first
    uncapped one. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    sources = sources.select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("limit"),
    )
    capacity = F.when(F.col("weight") > 0, F.col("limit")).otherwise(0.0)
    sources = with_running_aggregates(
        sources.withColumn("tightness", -F.try_divide("limit", "weight")),
        [],
        ["tightness", "source"],
        open_limits=RunningSum(capacity),
        open_weights=RunningSum(F.col("weight")),
    )
    total_size, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(capacity)
    ).first()
    remaining_budget = F.lit(
        fraction * (total_size or 0) - (total_capacity or 0)
    ) + F.col("open_limits")
    (water_level,) = sources.agg(
        F.max(F.try_divide(remaining_budget, "open_weights"))
    ).first()
    target = F.least("limit", F.col("weight") * (water_level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    documents: DataFrame,
    assign_weights: WeightAssigner,
    size: Column | None = None,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, `source_size`, source `target` and number of `copies` to sample.

    `size` defaults to the word count; see `compute_source_targets` for the targets. A document's
    expected copy count is target / source_size. These are accumulated per source from a random
    offset, and a document gets one copy for each integer the running sum crosses at its row. Its
    copy count is therefore the expected count rounded up or down. Documents are sorted by size,
    which keeps each source's sampled size within its largest document's size of the target.

    Null is treated as a regular source. A null size counts as 0, and sources of size 0 are not
    sampled. Duplicate rows are separate documents. The result depends on the seed, not on the
    partitioning.
    """
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    packed_df = documents.select(
        pack_row(),
        "source",
        size.alias("size"),
        random_sort_key(documents, seed).alias("place"),
    )
    source_sizes = packed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    expected_copies = F.round(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        * _FIXED_POINT_SCALE
    )
    sampling_rates = compute_source_targets(
        assign_weights(source_sizes), fraction, max_epochs
    ).select(
        F.struct("source").alias("rated"),
        "source_size",
        "target",
        expected_copies.cast("long").alias("expected"),
    )
    packed_df = packed_df.join(
        materialize_join_side(sampling_rates), F.struct("source") == F.col("rated")
    ).drop("rated")
    cumulative_df = with_running_aggregates(
        packed_df,
        ["source"],
        ["size", "place"],
        DOCUMENTS_PER_SLICE,
        reach=RunningSum(F.col("expected")),
    )
    interval_end = f"reach + pmod(xxhash64({seed}, source), {_FIXED_POINT_SCALE})"
    return unpack_row(
        cumulative_df,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.expr(
            f"({interval_end}) div {_FIXED_POINT_SCALE} - ({interval_end} - expected) div {_FIXED_POINT_SCALE}"
        ),
    )


def mix_sources(
    documents: DataFrame,
    assign_weights: WeightAssigner,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its copy count from `plan_mix`."""
    packed_df = documents.select(
        pack_row(), "doc_id", "source", word_count().alias("size")
    )
    plan_df = plan_mix(
        packed_df, assign_weights, F.col("size"), fraction, max_epochs, seed
    )
    return unpack_row(plan_df.select("row", F.explode(index_array(F.col("copies")))))
