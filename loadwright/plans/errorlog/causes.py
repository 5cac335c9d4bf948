"""Reports on rejected records by table and error cause.

The error log may contain duplicate rows and space-padded text, and the registry may list a table
many times under several ids. Duplicates and padding do not affect any of these reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.sqltext import map_lookup
from loadwright.operators.joins import materialize_join_side
from loadwright.operators.validation import is_over_error_budget
from loadwright.plans import trial
from loadwright.sources.tables import LOAD_ERRORS, TABLE_REGISTRY, read_table
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import LAYOUTS

ERROR_VIEW = "loadview"

# Deduplicate the registry before the join to avoid fanning out error rows that the final DISTINCT
# would only remove again.
ERROR_VIEW_QUERY = """
    WITH names AS (SELECT DISTINCT id AS tbl, trim(name) AS table_name FROM {registry})
    SELECT DISTINCT
        tbl,
        names.table_name,
        log.query,
        log.starttime,
        trim(log.filename) AS input,
        log.line_number,
        log.colname,
        log.err_code,
        trim(log.err_reason) AS reason
    FROM {log} AS log JOIN names USING (tbl)
"""


def publish_error_view(warehouse: Warehouse) -> DataFrame:
    """Create the view of logged errors with their table names, and return it as a DataFrame."""
    log_table, registry_table = (
        warehouse.qualified(table.name) for table in (LOAD_ERRORS, TABLE_REGISTRY)
    )
    warehouse.spark.catalog.refreshTable(log_table)
    return warehouse.create_view(
        ERROR_VIEW, ERROR_VIEW_QUERY.format(log=log_table, registry=registry_table)
    )


def trimmed(errors_df: DataFrame) -> DataFrame:
    """Trim padded log columns, and rename `filename` to `input` and `err_reason` to `reason`."""
    trimmed_df = errors_df.withColumns(
        {c: F.trim(c) for c in ("filename", "colname", "err_reason")}
    )
    return trimmed_df.withColumnsRenamed({"filename": "input", "err_reason": "reason"})


def with_table_names(errors_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join each error to every distinct name of its table, dropping unregistered tables' errors."""
    table_names_df = registry_df.selectExpr(
        "id AS tbl", "trim(name) AS table_name"
    ).distinct()
    return errors_df.join(table_names_df, "tbl")


def rank_error_causes(errors_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return reject, load and file counts and the error share per table, column and error code."""
    cause_keys = ["table_name", "colname", "err_code"]
    per_file_load_df = (
        with_table_names(trimmed(errors_df), registry_df)
        .groupBy(*cause_keys, "query", "input")
        .agg(
            F.countDistinct("line_number").alias("errors"),
            *_first_and_last_seen("starttime", "starttime"),
        )
    )
    causes_df = per_file_load_df.groupBy(*cause_keys).agg(
        F.sum("errors").alias("errors"),
        F.countDistinct("query").alias("loads"),
        F.countDistinct("input").alias("files"),
        *_first_and_last_seen("first_seen", "last_seen"),
    )
    # Window partitions stay small: one row per column and error code.
    table_total = F.sum("errors").over(Window.partitionBy("table_name"))
    return causes_df.withColumn("share", F.col("errors") / table_total)


def get_latest_load_errors(errors_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the distinct errors from the latest logged load for each table name."""
    named_errors_df = with_table_names(trimmed(errors_df), registry_df)
    load_starts_df = named_errors_df.groupBy("table_name", "starttime").agg(
        F.max("query").alias("query")
    )
    latest_df = load_starts_df.groupBy("table_name").agg(
        F.max(F.struct("starttime", "query")).alias("load")
    )
    latest_df = materialize_join_side(latest_df.select("table_name", "load.*"))
    return (
        named_errors_df.join(latest_df, ["table_name", "query", "starttime"])
        .drop("tbl")
        .distinct()
    )


def summarize_unregistered_errors(
    errors_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Summarize errors for each table id that is missing from the registry."""
    per_file_load_df = (
        trimmed(errors_df)
        .join(registry_df.selectExpr("id AS tbl"), "tbl", "anti")
        .groupBy("tbl", "query", "input")
        .agg(
            F.countDistinct("line_number").alias("errors"),
            *_first_and_last_seen("starttime", "starttime"),
        )
    )
    return per_file_load_df.groupBy("tbl").agg(
        F.sum("errors").alias("errors"),
        F.countDistinct("query").alias("loads"),
        *_first_and_last_seen("first_seen", "last_seen"),
        F.max(F.struct("last_seen", "input"))["input"].alias("last_input"),
    )


def compute_error_budget_usage(
    errors_df: DataFrame, registry_df: DataFrame, budgets: Mapping[str, int]
) -> DataFrame:
    """Compare each logged load's reject count with its table's error budget (0 if unlisted)."""
    is_failed = is_over_error_budget(F.col("rejects"), F.col("budget"))
    return (
        with_table_names(trimmed(errors_df), registry_df)
        .groupBy("table_name", "query")
        .agg(
            F.min("starttime").alias("starttime"),
            F.countDistinct("input", "line_number").alias("rejects"),
        )
        .withColumn("budget", F.coalesce(map_lookup("table_name", budgets), F.lit(0)))
        .withColumn("failed", is_failed)
        .withColumn("headroom", F.when(~is_failed, F.expr("budget - 1 - rejects")))
    )


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of rejected records with their table names, and return it as a DataFrame.

    The view is named `loadview` and also includes errors logged after it was published.
    """
    return publish_error_view(
        trial.create_warehouse_with_external_tables(
            spark, data_dir, LOAD_ERRORS, TABLE_REGISTRY
        )
    )


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of rejected records by table, column and error code.

    Returns each cause's reject, load and file counts, and its share of the table's errors.
    """
    return rank_error_causes(*_read_log_and_registry(spark, data_dir))


def latest_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors from each table's most recent load with rejected records."""
    return get_latest_load_errors(*_read_log_and_registry(spark, data_dir))


def unregistered_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors excluded from the view because their table is no longer registered."""
    return summarize_unregistered_errors(*_read_log_and_registry(spark, data_dir))


def loads_over_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged loads failed and which succeeded with rejected records.

    Returns one row per load with its reject count, error budget and remaining `headroom`.
    """
    budgets = {layout.table.name: layout.max_errors for layout in LAYOUTS}
    return compute_error_budget_usage(*_read_log_and_registry(spark, data_dir), budgets)


def _read_log_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LOAD_ERRORS), read_table(
        spark, data_dir, TABLE_REGISTRY
    )


def _first_and_last_seen(first_col: str, last_col: str) -> tuple[Column, Column]:
    return F.min(first_col).alias("first_seen"), F.max(last_col).alias("last_seen")
