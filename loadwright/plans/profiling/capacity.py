"""Profile the headroom left in each declared type before loads start rejecting oversized values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import case_when, literal
from loadwright.operators.joins import union_all
from loadwright.sources.tables import read_tables
from loadwright.specs import INTEGER_LIMITS, ColumnSpec, TableSpec
from loadwright.tickets import TABLES

# A suggested type must fit this multiple of the largest observed magnitude or length.
HEADROOM = 2

_BOUNDED_TYPES = (*INTEGER_LIMITS, "DECIMAL", "VARCHAR")


def profile_type_capacity(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per integer, DECIMAL and VARCHAR column, using one aggregation per table.

    `largest` is the maximum magnitude of a number's integer part, or the maximum string length.
    `used_share` is its ratio to the declared type's capacity, and `suggested_type` is the narrowest
    type of the same kind that leaves HEADROOM. All three are null for an empty or all-null column.
    """
    reports = []
    for table, df in tables.items():
        columns = [column for column in table.columns if column.kind in _BOUNDED_TYPES]
        if columns:
            max_sizes = df.agg(
                *(
                    F.expr(f"bigint(max({_size_expr(c)}))").alias(c.name)
                    for c in columns
                )
            )
            structs_sql = ", ".join(
                _report_row_expr(table, column) for column in columns
            )
            reports.append(max_sizes.selectExpr(f"inline(array({structs_sql}))"))
    return union_all(reports)


def column_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the utilization of each column's declared type, and the narrowest safe type."""
    return profile_type_capacity(read_tables(spark, data_dir, TABLES))


def _size_expr(column: ColumnSpec) -> str:
    name = f"`{column.name}`"
    if column.kind == "VARCHAR":
        return f"length(rtrim({name}))"
    # A negative integer needs as many bits as its bitwise complement: -128 fits wherever 127 does.
    return (
        f"floor(abs({name}))"
        if column.kind == "DECIMAL"
        else f"greatest({name}, ~{name})"
    )


def _report_row_expr(table: TableSpec, column: ColumnSpec) -> str:
    """Build the SQL struct for a column's report row.

    Expects the maximum of the column's `_size_expr` to be aliased to the column's name.
    """
    max_size = f"`{column.name}`"
    if column.kind == "VARCHAR":
        capacity = column.width
        suggested_type = f"'VARCHAR(' || greatest({HEADROOM} * {max_size}, 1) || ')'"
    elif column.kind == "DECIMAL":
        capacity = 10 ** (column.precision - column.scale)
        precision_expr = f"length(string({HEADROOM} * {max_size})) + {column.scale}"
        suggested_type = f"'DECIMAL(' || ({precision_expr}) || ',{column.scale})'"
    else:
        capacity = INTEGER_LIMITS[column.kind]
        branches = (
            (f"{max_size} <= {limit // HEADROOM}", literal(kind))
            for kind, limit in INTEGER_LIMITS.items()
        )
        suggested_type = case_when(branches, "'BIGINT'")
    return f"""struct(
        {literal(table.name)} AS table_name,
        {literal(column.name)} AS column_name,
        {literal(column.sql_type)} AS declared_type,
        {max_size} AS largest,
        double({max_size}) / {capacity} AS used_share,
        IF({max_size} IS NULL, NULL, {suggested_type}) AS suggested_type
    )"""
