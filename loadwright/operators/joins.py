"""Join utilities that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.sqltext import literal
from loadwright.storage.scratch import materialize_counted

# Maximum number of rows to broadcast, assuming a few narrow columns.
BROADCAST_ROWS = 2_000_000

# Maximum number of input or output rows per join key that a single task should handle.
HOT_KEY_ROWS = 1_000_000

# Maximum number of values to inline in a filter, where predicate pushdown enables file skipping.
NAMED_VALUES = 20_000
_MAX_IN_LISTS = 32

# Expected number of rows that skew detection samples from a key with HOT_KEY_ROWS rows.
_SKEW_SAMPLE_ROWS = 100

# Grid cells per HOT_KEY_ROWS output rows, so that even a single hot key uses many cores.
_CELLS_PER_TASK = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def is_broadcastable(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast threshold."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is within the threshold."""
    return F.broadcast(df) if is_broadcastable(row_count) else df


def materialize_join_side(df: DataFrame, weight: int = 1) -> DataFrame:
    """Materialize and count one side of a join up front, then apply `broadcast_if_small`.

    Use this for a side that is derived from a large table but is usually small. Adaptive query
    execution (AQE) would also detect that, but only after starting to shuffle the other side. Each
    wide row counts as `weight` narrow rows.
    """
    materialized_df, row_count = materialize_counted(df)
    return broadcast_if_small(materialized_df, row_count * weight)


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregated `lookup_df` that has one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate on
    the join key is already partitioned, so Spark would reuse that partitioning and process a hot
    key in a single task. Joining on a copy of the key forces the shuffle. It also lets Spark
    measure the aggregate and broadcast it if it is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(hide_partitioning(lookup_df, join_keys), join_keys, how)


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in a no-op expression to hide the existing partitioning from the optimizer."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def collect_distinct_if_small(df: DataFrame) -> list | None:
    """Collect one column's distinct non-null values, or return None if more than NAMED_VALUES."""
    values = [value for (value,) in df.dropna().distinct().take(NAMED_VALUES + 1)]
    return values if len(values) <= NAMED_VALUES else None


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[int | str]
) -> DataFrame:
    """Filter to rows whose `column` is in `values`, as returned by `collect_distinct_if_small`.

    Parquet pushdown uses only the min and max of a long IN list, so it is split into shorter lists.
    """
    batches = batched(map(literal, sorted(values)), len(values) // _MAX_IN_LISTS + 1)
    predicates = (f"`{column}` IN ({', '.join(batch)})" for batch in batches)
    return df.filter(" OR ".join(predicates) or "false")


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `table` to rows matching `keys_df`, which has a single integer or string column.

    Small key sets are pushed down to the scan, enabling data skipping on tables sorted by the key.
    """
    (key,), values = keys_df.columns, collect_distinct_if_small(keys_df)
    if values is None:
        return table.join(materialize_join_side(keys_df.distinct()), key, "semi")
    return filter_by_values(table, key, values)


def unbucket_if_skewed(table: DataFrame, key: str) -> DataFrame:
    """Read a table bucketed on `key` in even splits instead of by bucket if it has a hot key."""
    return hide_partitioning(table, [key]) if _has_hot_key(table, key) else table


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into (matched, unmatched) rows by a single column of distinct keys."""
    (key,) = keys_df.columns
    if is_broadcastable(key_count):
        keys_df = F.broadcast(keys_df)
    else:
        table = unbucket_if_skewed(table, key)
    return table.join(keys_df, key, "semi"), table.join(keys_df, key, "anti")


def balanced_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join two DataFrames, salting any key whose m x n output rows exceed HOT_KEY_ROWS.

    AQE detects skew from a task's input bytes rather than its output, and cannot split a bucket.
    Both sides are therefore counted by key, and hot keys are joined on a grid: each side is
    sharded, and each shard is joined to every shard of the other side. For identically bucketed
    tables, neither the counts nor the join on the remaining keys requires a shuffle.
    """
    keys = list(keys)
    key_counts = (
        side.groupBy(keys).count().toDF(*keys, count_col)
        for side, count_col in ((left, "_m"), (right, "_n"))
    )
    hot_keys, hot_key_count = materialize_counted(
        reduce(lambda a, b: a.join(b, keys), key_counts)
        .selectExpr(
            "*", f"double(_m) * _n / {HOT_KEY_ROWS} * {_CELLS_PER_TASK} AS _cells"
        )
        .filter(F.col("_cells") > _CELLS_PER_TASK)
        .selectExpr("*", "ceil(least(sqrt(_cells * _m / _n), _cells)) AS _left_shards")
        .selectExpr(
            *keys, "_left_shards", "ceil(_cells / _left_shards) AS _right_shards"
        )
    )
    if not hot_key_count:
        return left.join(right, keys)
    (cell_count,) = hot_keys.agg(F.expr("sum(_left_shards * _right_shards)")).first()
    num_partitions = max(
        cell_count // _CELLS_PER_TASK, left.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)

    salted_left = _salt_hot_keys(
        left, hot_keys, keys, "_left", "_right"
    ).repartitionById(num_partitions, "_cell")
    salted_right = _salt_hot_keys(
        right, hot_keys, keys, "_right", "_left"
    ).repartitionById(num_partitions, "_cell")
    salted_join = salted_left.join(salted_right, [*keys, "_cell"])
    for copies_col in ("_left_copies", "_right_copies"):
        salted_join = salted_join.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        )
    unsalted_join = left.join(hot_keys, keys, "anti").join(
        right.join(hot_keys, keys, "anti"), keys
    )
    return unsalted_join.unionByName(salted_join.select(*unsalted_join.columns))


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each distinct hot-key row a `side` shard and replicate it to all `other_side` shards.

    Duplicate rows are collapsed into a `<side>_copies` count. That count is split across several
    shards, because hashing alone would send all identical rows to the same shard.
    """
    copy_count = F.col("_copies")
    part_index = F.col("_part")
    shard_count = F.col(f"{side}_shards")
    part_count = F.least(copy_count, shard_count)
    # A key's grid cells have consecutive IDs, so they map to different partitions.
    cell_id = F.hash(*keys) + F.expr("_left_shard * _right_shards + _right_shard")
    return (
        hide_partitioning(df.join(hot_keys, keys, "semi"), keys)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .join(hot_keys, keys)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), part_count - 1)))
        .withColumn(
            f"{side}_shard", F.pmod(F.hash(*df.columns) + part_index, shard_count)
        )
        .withColumn(f"{side}_copies", F.ceil((copy_count - part_index) / part_count))
        .withColumn(
            f"{other_side}_shard",
            F.expr(f"explode(sequence(0, {other_side}_shards - 1))"),
        )
        .select(
            *df.columns,
            f"{side}_copies",
            F.pmod(cell_id, 2**31).cast("int").alias("_cell"),
        )
    )


def _has_hot_key(df: DataFrame, key: str) -> bool:
    """Estimate from a sample whether any key has more than HOT_KEY_ROWS rows."""
    fraction = min(1.0, _SKEW_SAMPLE_ROWS / HOT_KEY_ROWS)
    sample = df.select(key).dropna().sample(fraction, seed=1)
    counts = hide_partitioning(sample, [key]).groupBy(key).count()
    return not counts.filter(F.col("count") > fraction * HOT_KEY_ROWS).isEmpty()
