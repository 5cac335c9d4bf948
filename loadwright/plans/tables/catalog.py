"""Import of existing data into declared tables, and the registry of table names for the log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import create_literal_df
from loadwright.functions.values import cast_to_column_type
from loadwright.operators.joins import union_all
from loadwright.operators.loader import ERROR_LOG, LOAD_HISTORY
from loadwright.plans import trial
from loadwright.sources.tables import TABLE_REGISTRY, read_tables
from loadwright.specs import TableSpec
from loadwright.storage.registry import commit_and_register
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import EVENTS, TABLES


def open_warehouse(
    spark: SparkSession, database: str, root: str, tables: Iterable[TableSpec] = TABLES
) -> Warehouse:
    """Open a warehouse, creating `tables` and the loader's system tables if they do not exist."""
    warehouse = Warehouse(spark, database, root)
    warehouse.create(*tables, ERROR_LOG, LOAD_HISTORY, TABLE_REGISTRY)
    return warehouse


def enforce_column_constraints(df: DataFrame, table: TableSpec) -> DataFrame:
    """Drop rows violating width or NOT NULL constraints, and truncate or pad strings to width."""
    sized_columns = [column for column in table.columns if column.width is not None]
    checks = [
        f"`{column.name}` IS NOT NULL" for column in table.columns if column.required
    ]
    checks += [
        f"coalesce(length(rtrim(`{c.name}`)), 0) <= {c.width}" for c in sized_columns
    ]
    casts = {
        column.name: F.expr(cast_to_column_type(f"`{column.name}`", column))
        for column in sized_columns
    }
    return df.filter(" AND ".join(checks) or "true").withColumns(casts)


def import_tables(warehouse: Warehouse, sources: Mapping[TableSpec, DataFrame]) -> None:
    """Create, populate and register the tables. Already populated tables are left unchanged."""
    warehouse.create(*sources)
    pending = {
        t: enforce_column_constraints(df, t)
        for t, df in sources.items()
        if not warehouse.has_rows(t)
    }
    if pending:
        commit_and_register(warehouse, sources, pending)


def describe_registered_tables(
    warehouse: Warehouse, tables: Iterable[TableSpec]
) -> DataFrame:
    """Return each registered table's id and row count, plus its catalog columns and keys."""
    definitions, table_name_dfs = [], []
    for table in tables:
        column_names, properties = warehouse.describe(table.name)
        keys = (
            properties.get(f"{kind} Columns", "").strip("[`]")
            for kind in ("Bucket", "Sort")
        )
        definitions.append((table.name, ",".join(column_names), *keys))
        table_name_dfs.append(
            warehouse.read(table).select(F.lit(table.name).alias("table_name"))
        )
    definitions_df = create_literal_df(
        warehouse.spark,
        definitions,
        "table_name",
        "column_names",
        "distribution_key",
        "sort_key",
    )
    row_counts = (
        union_all(table_name_dfs)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        warehouse.read(TABLE_REGISTRY)
        .selectExpr("name AS table_name", "id")
        .join(definitions_df, "table_name")
        .join(row_counts, "table_name", "left")
        .fillna({"row_count": 0})
    )


def create_and_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the seven tables into a new database twice and describe the result.

    The second import is a no-op. Returns each table's id, columns, keys and row count.
    """
    warehouse = Warehouse.temporary(spark)
    sources = read_tables(spark, data_dir, TABLES)
    import_tables(warehouse, sources)
    import_tables(trial.reopen_warehouse(warehouse), sources)
    return describe_registered_tables(warehouse, TABLES)


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the events table, rerun its creation, and return the preserved rows."""
    warehouse = trial.reopen_warehouse(
        trial.create_warehouse_with_copies(spark, data_dir, EVENTS)
    )
    warehouse.create(EVENTS)
    return warehouse.read(EVENTS)
