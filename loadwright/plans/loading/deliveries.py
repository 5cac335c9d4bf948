"""Atomic delivery loads, so tables never contain a partial delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup
from loadwright.operators.loader import file_status, validate_lines
from loadwright.operators.validation import Layouts
from loadwright.operators.versions import get_last_row_per_key
from loadwright.sources.lines import get_file_metadata, read_landed_lines, filter_files
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES, read_table
from loadwright.specs import TableSpec, required
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import LAYOUTS

DELIVERIES = TableSpec(
    "deliveries",
    required(
        folder="STRING",
        missing_files="BIGINT",
        failed_files="BIGINT",
        status="STRING",
        loaded_rows="BIGINT",
    ),
)

_PATH_KEY = ["folder", "file_name"]


def load_deliveries(
    warehouse: Warehouse,
    expected: DataFrame,
    landed: DataFrame,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Load each delivery whose expected files have all landed and pass validation.

    Only the latest file at each path is used. A delivery loads once; an incomplete or failed one is
    retried on each run, with its valid files recorded as 'held' in the load history until then.
    Returns the status of every delivery.
    """
    loaded_deliveries = warehouse.read(DELIVERIES).filter("status = 'loaded'")
    pending_paths = (
        expected.select(*_PATH_KEY).distinct().join(loaded_deliveries, "folder", "anti")
    )
    latest_files = get_last_row_per_key(
        landed.select(*_PATH_KEY, "landed_at", "file_id"),
        _PATH_KEY,
        ["landed_at", "file_id"],
    )
    pending_files = materialize(pending_paths.join(latest_files, _PATH_KEY, "left"))
    missing_counts = pending_files.groupBy("folder").agg(
        F.count_if(F.isnull("file_id")).alias("missing_files")
    )

    previous_attempts = file_status(warehouse).selectExpr(
        "file_id", "attempt", "status AS earlier_status"
    )
    files = (
        skew_safe_lookup(
            get_file_metadata(pending_files, layouts).filter("file_id IS NOT NULL"),
            missing_counts,
            "folder",
        )
        .join(previous_attempts, "file_id", "left")
        .withColumn("attempt", F.expr("coalesce(attempt, 0) + 1"))
    )
    load = validate_lines(
        files,
        read_landed_lines(filter_files(landed, pending_files), layouts),
        layouts,
        _mark_held_files,
    )

    delivery_totals = load.outcomes.groupBy("folder").agg(
        F.expr("count_if(status = 'failed') AS failed_files"),
        F.sum("loaded_rows").alias("loaded_rows"),
    )
    status = (
        F.when(F.col("missing_files") > 0, "incomplete")
        .when(F.col("failed_files") > 0, "failed")
        .otherwise("loaded")
    )
    attempted_deliveries = (
        missing_counts.join(delivery_totals, "folder", "left")
        .fillna(0)
        .withColumn("status", status)
    )
    history_filter = (
        "earlier_status IS NULL OR earlier_status = 'held' AND status = 'loaded'"
    )
    overwrites = {DELIVERIES: loaded_deliveries.unionByName(attempted_deliveries)}
    load.commit(
        warehouse, append=load.tables(), replace=overwrites, record=history_filter
    )
    return warehouse.read(DELIVERIES)


def load_complete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only deliveries whose files have all landed and pass validation, and report on all.

    Returns one row per expected folder: 'loaded', 'incomplete' or 'failed', with its counts of
    missing files, failed files and loaded rows.
    """
    expected = read_table(spark, data_dir, EXPECTED_FILES)
    landed = read_table(spark, data_dir, LANDED_FILES)
    return load_deliveries(Warehouse.temporary(spark), expected, landed)


def _mark_held_files(outcomes: DataFrame) -> DataFrame:
    """Mark valid files as 'held' if their delivery cannot load or another job already loaded them."""
    # A delivery has at most one data file per layout, which bounds the window partition size.
    any_failed = F.bool_or(F.col("status") == "failed").over(
        Window.partitionBy("folder")
    )
    should_hold = any_failed | F.expr("missing_files > 0 OR earlier_status = 'loaded'")
    status = F.when((F.col("status") == "loaded") & should_hold, "held").otherwise(
        F.col("status")
    )
    return outcomes.withColumn("status", status)
