"""Column profiling: null counts, distinct counts, value ranges and string lengths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import case_when, create_literal_df
from loadwright.operators.joins import union_all
from loadwright.sources.tables import read_tables
from loadwright.specs import ColumnSpec, TableSpec
from loadwright.tickets import TABLES

_MIN_MAX_COLUMNS = ("min_value", "max_value")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def profile_columns(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per column, with exact counts and its min and max values as strings.

    Every column is read once. Text columns share one aggregation, and all others share a second,
    with values encoded as order-preserving integers. Columns are identified by an index `n`.
    """
    indexed_columns = list(
        enumerate((table, column) for table in tables for column in table.columns)
    )
    text_dfs, numeric_dfs = [], []
    for table, df in tables.items():
        table_columns = {
            n: column
            for n, (source_table, column) in indexed_columns
            if source_table == table
        }
        if text_exprs := {
            n: f"`{c.name}`" for n, c in table_columns.items() if c.is_text
        }:
            text_dfs.append(_cells(df, text_exprs))
        if numeric_exprs := {
            n: f"bigint({_encode_as_integer(c)})"
            for n, c in table_columns.items()
            if not c.is_text
        }:
            numeric_dfs.append(_cells(df, numeric_exprs))

    def decode_column(encoded_col: str) -> Column:
        branches = (
            (f"n = {n}", _decode_as_text(encoded_col, c))
            for n, (_, c) in indexed_columns
            if not c.is_text
        )
        return F.expr(case_when(branches))

    profiles = []
    if text_dfs:
        profiles.append(
            _summarize_value_counts(
                union_all(text_dfs), max_length="max(length(value))"
            )
        )
    if numeric_dfs:
        summaries = _summarize_value_counts(
            union_all(numeric_dfs), max_length="int(NULL)"
        )
        profiles.append(
            summaries.withColumns(
                {name: decode_column(name) for name in _MIN_MAX_COLUMNS}
            )
        )
    column_metadata = [
        (n, table.name, column.name) for n, (table, column) in indexed_columns
    ]
    return (
        create_literal_df(
            profiles[0].sparkSession, column_metadata, "n", "table_name", "column_name"
        )
        .join(union_all(profiles), "n", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("n")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven tables.

    Returns each column's null count, exact distinct count, min, max and maximum string length.
    """
    return profile_columns(read_tables(spark, data_dir, TABLES))


def _cells(df: DataFrame, exprs_by_index: Mapping[int, str]) -> DataFrame:
    """Unpivot into one (`n`, `value`) row per input row and indexed expression."""
    structs_sql = ", ".join(
        f"struct({n} AS n, {expr} AS value)" for n, expr in exprs_by_index.items()
    )
    return df.selectExpr(f"inline(array({structs_sql}))")


def _summarize_value_counts(unpivoted_df: DataFrame, max_length: str) -> DataFrame:
    """Aggregate value counts into one profile row per column index `n`."""
    return (
        unpivoted_df.groupBy("n", "value")
        .count()
        .groupBy("n")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(f"{max_length} AS max_length"),
        )
    )


def _encode_as_integer(column: ColumnSpec) -> str:
    """Build SQL for an order-preserving integer encoding: days, microseconds or unscaled decimals."""
    name = f"`{column.name}`"
    if column.is_text:
        return "NULL"
    if column.kind == "DATE":
        return f"unix_date({name})"
    if column.kind == "TIMESTAMP_NTZ":
        return f"({name} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND"
    return f"{name} * {10**column.scale}" if column.kind == "DECIMAL" else name


def _decode_as_text(value_expr: str, column: ColumnSpec) -> str:
    """Build SQL to decode an `_encode_as_integer` value as a string, dropping fractional seconds."""
    if column.kind == "DATE":
        return f"string(date_from_unix_date(int({value_expr})))"
    if column.kind == "TIMESTAMP_NTZ":
        return f"substring_index(string({_EPOCH} + INTERVAL 1 MICROSECOND * {value_expr}), '.', 1)"
    if column.kind == "DECIMAL":
        value_expr = f"CAST({value_expr} AS DECIMAL(19, 0)) / {10**column.scale}"
    return f"string(CAST({value_expr} AS {column.sql_type}))"
