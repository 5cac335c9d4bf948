"""Upserts and insert-only merges that match incoming records against a table's existing ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import (
    skew_safe_lookup,
    split_by_keys,
    unbucket_if_skewed,
)
from loadwright.operators.loader import ARRIVAL_ORDER, validate_new
from loadwright.operators.versions import get_first_row_per_key, get_last_row_per_key
from loadwright.plans import trial
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import FileLayout, TableSpec, required
from loadwright.storage.scratch import materialize, materialize_counted
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import SALES, SALES_FILE, USERS, USERS_FILE


def merge_log_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the audit log that tracks, by id, each record `upsert` applied to `table`."""
    lineage_columns = required(
        landed_at="TIMESTAMP_NTZ",
        file_id="BIGINT",
        line_number="BIGINT",
        action="STRING",
    )
    return TableSpec(f"{table.name}_merges", table.columns[:1] + lineage_columns)


def upsert(warehouse: Warehouse, landed: DataFrame, layout: FileLayout) -> None:
    """Upsert new files: the latest record per id replaces all rows with that id, or is inserted.

    A record is skipped if a newer one was already merged, so files can be processed in any order.
    """
    load = validate_new(warehouse, landed, [layout])
    if not load.file_count:
        return
    table = layout.table
    merge_log = merge_log_spec(layout.table)
    key = layout.table.id_column
    changes = get_last_row_per_key(
        load.rows(layout, *ARRIVAL_ORDER), [key], ARRIVAL_ORDER
    )
    if warehouse.has_rows(merge_log):
        arrival = F.struct(*ARRIVAL_ORDER)
        latest_merges = (
            warehouse.read(merge_log).groupBy(key).agg(F.max(arrival).alias("merged"))
        )
        changes = changes.join(latest_merges, key, "left")
        changes = changes.filter(F.isnull("merged") | (arrival > F.col("merged"))).drop(
            "merged"
        )
    changes, change_count = materialize_counted(changes)
    if not change_count:
        load.commit(warehouse)
        return

    matched_rows, unchanged_rows = split_by_keys(
        warehouse.read(table), changes.select(key), change_count
    )
    updated_keys = matched_rows.selectExpr(key, "'updated' AS action").distinct()
    actions = changes.join(updated_keys, key, "left").fillna({"action": "inserted"})
    merged_rows = unchanged_rows.unionByName(changes.select(*table.names))
    load.commit(warehouse, append={merge_log: actions}, replace={table: merged_rows})


def with_last_merge(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return a table's rows, each with the file, line and action of its latest merge, if any."""
    latest_merges = get_last_row_per_key(
        warehouse.read(merge_log_spec(table)), [table.id_column], ARRIVAL_ORDER
    )
    rows = unbucket_if_skewed(warehouse.read(table), table.id_column)
    return skew_safe_lookup(rows, latest_merges, table.id_column)


def insert_new(
    warehouse: Warehouse, landed: DataFrame, layout: FileLayout
) -> DataFrame:
    """Insert the earliest record for each id not already in the table, and return those rows.

    Each file's `loaded_rows` in the load history counts only the rows actually inserted.
    """
    table, key = layout.table, layout.table.id_column
    load = validate_new(warehouse, landed, [layout])
    candidates = get_first_row_per_key(
        load.rows(layout, *ARRIVAL_ORDER), [key], ARRIVAL_ORDER
    )
    new_rows = candidates.join(
        warehouse.read(table).select(key).distinct(), key, "anti"
    )
    new_rows = materialize(new_rows.select(*table.names, "file_id"))
    if load.file_count:
        insert_counts = new_rows.groupBy("file_id").agg(
            F.count("*").alias("loaded_rows")
        )
        outcomes = load.outcomes.drop("loaded_rows").join(
            insert_counts, "file_id", "left"
        )
        adjusted_load = replace(load, outcomes=outcomes.fillna({"loaded_rows": 0}))
        adjusted_load.commit(warehouse, append={table: new_rows})
    return new_rows


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user files into the users table, so that corrections replace old rows.

    Returns the final table, with each row's `action`: 'updated', 'inserted' or 'kept'.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, USERS)
    upsert(warehouse, read_table(spark, data_dir, LANDED_FILES), USERS_FILE)
    users = with_last_merge(warehouse, USERS).select(*USERS.names, "action")
    return users.fillna({"action": "kept"})


def insert_new_sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only sales not already in the table, so that overlapping files add no duplicates.

    Returns the inserted sales, each with its source `file_id`.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, SALES)
    return insert_new(warehouse, read_table(spark, data_dir, LANDED_FILES), SALES_FILE)
