"""Skew-resistant running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module instead range-partitions the
rows into slices at sampled boundaries and runs the window within each slice. When a group spans
multiple slices, each slice's result is merged with the aggregate of the preceding slices. The
boundaries affect only load balancing, never the result.

Each aggregate defines three operations: the window aggregation (`fold`), the partial aggregate of
a whole slice (`of_slice`), and the merge with the result of the preceding slices (`continued`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loadwright.storage.scratch import materialize_counted

# Target rows per slice. Slices grow beyond this if needed to stay within MAX_SLICE_BOUNDARIES.
SLICE_ROWS = 200_000
MAX_SLICE_BOUNDARIES = 10_000

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of `value` through the current row; null until a non-null value occurs."""

    value: Column
    last_row = Window.currentRow

    def fold(self, value: Column) -> Column:
        return F.sum(value)

    def of_slice(self, order: Column) -> Column:
        return F.sum(self.value)

    def continued(self, prefix: Column, current: Column) -> Column:
        return F.coalesce(prefix + current, current, prefix)


@dataclass(frozen=True)
class LastValue:
    """The last non-null `value` up to and including the current row."""

    value: Column
    last_row = Window.currentRow

    def fold(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def of_slice(self, order: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), order))

    def continued(self, prefix: Column, current: Column) -> Column:
        return F.coalesce(current, prefix)


class PreviousValue(LastValue):
    """The last non-null `value` before the current row."""

    last_row = -1


Aggregate = RunningSum | LastValue


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and sorted by `order` ascending.

    `order` must be unique within each group; nulls sort first. Empty `keys` treats all rows as one
    group. For wide rows, set `slice_rows` below the default, SLICE_ROWS.
    """
    df, row_count = materialize_counted(df)
    boundaries = _sample_slice_boundaries(
        df,
        keys,
        order,
        max(slice_rows or SLICE_ROWS, row_count // MAX_SLICE_BOUNDARIES),
    )
    sliced_df = _with_slices(df, [*keys, *order], boundaries)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    window_exprs = {
        name: agg.fold(agg.value).over(
            slice_window.rowsBetween(_UNBOUNDED_PRECEDING, agg.last_row)
        )
        for name, agg in aggregates.items()
    }
    result_df = sliced_df.withColumns(window_exprs)
    if not boundaries:
        return result_df.drop("_slice")

    # Safe to broadcast: only groups containing a boundary span slices, so there are at most two
    # rows per boundary.
    prefix_df = F.broadcast(
        _compute_prefix_aggregates(sliced_df, keys, order, boundaries, aggregates)
    )
    merge_exprs = {
        name: agg.continued(F.col("_earlier")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        result_df.join(prefix_df, F.struct(*keys, "_slice") == F.col("_piece"), "left")
        .withColumns(merge_exprs)
        .drop("_slice", "_piece", "_earlier")
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_rows: int
) -> list[str]:
    """Sample about one in `slice_rows` rows per large group; return ordered sort keys as JSON."""
    sort_key = F.struct(*keys, *order)
    sort_key_hash = F.xxhash64(sort_key)
    samples = (
        df.filter(F.pmod(sort_key_hash, F.lit(slice_rows)) == 0)
        .orderBy(sort_key_hash)
        .limit(MAX_SLICE_BOUNDARIES)
        .orderBy(sort_key)
        .select(
            F.xxhash64(_group_key(keys)), F.to_json(sort_key, _LOSSLESS_JSON_OPTIONS)
        )
        .collect()
    )
    # A group sampled only once is small enough for a single task.
    samples_per_group = Counter(group_hash for group_hash, _ in samples)
    return [
        boundary
        for group_hash, boundary in samples
        if samples_per_group[group_hash] > 1
    ]


def _with_slices(
    df: DataFrame, sort_cols: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before each row, by unrolled binary search."""
    sort_key_schema = df.select(*sort_cols).schema
    df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        step = 2**power
        pivots = _boundaries_literal(boundaries[step - 1 :: 2 * step], sort_key_schema)
        at_or_after_pivot = F.get(
            pivots, F.shiftright("_slice", power + 1)
        ) <= F.struct(*sort_cols)
        df = df.withColumn(
            "_slice", F.col("_slice") + F.when(at_or_after_pivot, step).otherwise(0)
        )
    return df


def _compute_prefix_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: list[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """For each slice of a split group (`_piece`), aggregate the preceding slices (`_earlier`)."""
    boundary_array = _boundaries_literal(
        boundaries, sliced_df.select(*keys, *order).schema
    )
    split_groups_df = sliced_df.sparkSession.range(1).select(F.inline(boundary_array))
    split_groups_df = F.broadcast(
        split_groups_df.select(_group_key(keys).alias("_cut"))
    )
    partials_df = (
        sliced_df.join(split_groups_df, _group_key(keys) == F.col("_cut"), "semi")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.of_slice(F.struct(*order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    prefix_window = (
        Window.partitionBy(_group_key(keys))
        .orderBy("_slice")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    prefix_exprs = (
        agg.fold(F.col(name)).over(prefix_window).alias(name)
        for name, agg in aggregates.items()
    )
    return partials_df.select(
        F.struct(*keys, "_slice").alias("_piece"),
        F.struct(*prefix_exprs).alias("_earlier"),
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Build a null-safe composite key that is valid even when `keys` is empty."""
    return F.struct(F.lit(0), *keys)


def _boundaries_literal(boundaries: list[str], sort_key_schema: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"),
        ArrayType(sort_key_schema),
        _LOSSLESS_JSON_OPTIONS,
    )
