"""Spot checks of the error log, the table registry and the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.plans.errorlog.causes import trimmed, with_table_names
from loadwright.sources.tables import (
    LANDED_FILES,
    LOAD_ERRORS,
    TABLE_REGISTRY,
    read_table,
)


def faulty_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each load that has rejected a record."""
    return (
        read_table(spark, data_dir, LOAD_ERRORS)
        .select("tbl", "query", "starttime")
        .distinct()
    )


def unpadded_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the error log with the padding trimmed from its string columns."""
    return trimmed(read_table(spark, data_dir, LOAD_ERRORS)).selectExpr(
        "query", "input AS filename", "line_number", "colname", "reason AS err_reason"
    )


def named_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error log row to the registered names of its table."""
    errors = read_table(spark, data_dir, LOAD_ERRORS)
    enriched = with_table_names(errors, read_table(spark, data_dir, TABLE_REGISTRY))
    return enriched.selectExpr("table_name AS name", "query", "line_number", "err_code")


def registry_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registered table id and name with the number of error log rows for that id."""
    table_names = read_table(spark, data_dir, TABLE_REGISTRY).selectExpr(
        "id", "trim(name) AS name"
    )
    errors = read_table(spark, data_dir, LOAD_ERRORS)
    error_counts = errors.groupBy(F.col("tbl").alias("id")).agg(
        F.count("*").alias("log_rows")
    )
    return (
        table_names.distinct().join(error_counts, "id", "left").fillna({"log_rows": 0})
    )


def landed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full path of each landed file."""
    path = F.concat_ws("/", "folder", "file_name").alias("path")
    return read_table(spark, data_dir, LANDED_FILES).select("file_id", path)
