"""Row counts per key, maintained incrementally to avoid rescanning the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loader import load_landed
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import TableSpec, required
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import LISTINGS, LISTINGS_FILE


def counts_table_spec(table: TableSpec, key: str) -> TableSpec:
    """Return the spec of the table that stores baseline and added row counts per `key`."""
    key_column = table.columns[table.names.index(key)]
    count_columns = required(rows_before="BIGINT", rows_added="BIGINT")
    return TableSpec(f"{table.name}_{key}_counts", (key_column, *count_columns))


def initialize_counts(
    warehouse: Warehouse, table: TableSpec, key: str, snapshot: DataFrame
) -> None:
    """Store baseline counts from the table's current `snapshot`. Refreshes add later appends."""
    counts = snapshot.groupBy(key).agg(
        F.count("*").alias("rows_before"), F.lit(0).alias("rows_added")
    )
    warehouse.commit(replace={counts_table_spec(table, key): counts})


def refresh_counts(warehouse: Warehouse, table: TableSpec, key: str) -> DataFrame:
    """Add the rows appended since the counts were last written, and return the counts.

    The commit that writes the counts is also the high-water mark, so retries are idempotent.
    If the table has since been overwritten, e.g. by a merge or compaction, counts are reinitialized.
    """
    counts_spec = counts_table_spec(table, key)
    high_water_mark = warehouse.replaced_at(counts_spec)
    if high_water_mark < warehouse.replaced_at(table):
        initialize_counts(warehouse, table, key, warehouse.read(table))
    elif high_water_mark < warehouse.last_commit:
        appended_rows = warehouse.appended(
            table, high_water_mark, warehouse.last_commit
        )
        updated_counts = (
            warehouse.read(counts_spec)
            .unionByName(
                appended_rows.selectExpr(key, "0 AS rows_before", "1 AS rows_added")
            )
            .groupBy(key)
            .agg(
                F.sum("rows_before").alias("rows_before"),
                F.sum("rows_added").alias("rows_added"),
            )
        )
        warehouse.commit(replace={counts_spec: updated_counts})
    return warehouse.read(counts_spec).selectExpr(
        "*",
        "rows_before + rows_added AS rows_count",
        "rows_before <= 1 AND rows_before + rows_added > 1 AS newly_duplicate",
    )


def refresh_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh row counts per seller from the listing files, without rescanning the listings table.

    Returns each seller's baseline and added counts, and whether the files made it a duplicate key.
    """
    warehouse = Warehouse.temporary(spark)
    initialize_counts(
        warehouse, LISTINGS, "sellerid", read_table(spark, data_dir, LISTINGS)
    )
    load_landed(warehouse, read_table(spark, data_dir, LANDED_FILES), [LISTINGS_FILE])
    return refresh_counts(warehouse, LISTINGS, "sellerid")
