"""Deduplication by key for tables where append loads have left duplicates and corrected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_id(df: DataFrame, *output_cols: str) -> DataFrame:
    """Return the maximum row per id (the first column), comparing left to right with nulls lowest.

    If `output_cols` is given, return only the id and those columns. Columns after the rightmost
    requested column cannot affect the result, so they are pruned from the scan.
    """
    last_index = max(map(df.columns.index, output_cols), default=len(df.columns))
    key, *sort_cols = df.columns[: last_index + 1]
    return get_last_row_per_key(df.select(key, *sort_cols), [key], []).select(
        key, *(output_cols or sort_cols)
    )


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, breaking ties on the other columns (nulls lowest).

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    return _deduplicate_by_key(df, keys, order, "max")


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, using the same ordering as `get_last_row_per_key`."""
    return _deduplicate_by_key(df, keys, order, "min")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    agg_expr = F.expr(
        f"{agg_func}(struct({', '.join(f'`{name}`' for name in sort_cols)})) AS chosen"
    )
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "chosen.*").select(*df.columns)
