"""Temporary warehouses built from the tables in a data directory, used by queries to run jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.tables import read_tables, table_path
from loadwright.specs import TableSpec
from loadwright.storage.warehouse import Warehouse


def create_warehouse_with_copies(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a warehouse with copies of the tables, for jobs that modify them."""
    warehouse = Warehouse.temporary(spark)
    warehouse.commit(append=read_tables(spark, data_dir, tables))
    return warehouse


def create_warehouse_with_external_tables(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a warehouse with the tables registered as external tables, for read-only jobs."""
    warehouse = Warehouse.temporary(spark)
    for table in tables:
        warehouse.attach(table, table_path(data_dir, table))
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its persisted state only, as a restarted job would."""
    return Warehouse(warehouse.spark, warehouse.database, warehouse.root.path)


def get_median_landing_time(landed_df: DataFrame) -> Column:
    """Return the approximate median of `landed_at` as a timestamp literal."""
    (median,) = landed_df.agg(
        F.percentile_approx("landed_at", 0.5).cast("string")
    ).first()
    return F.lit(median).cast("timestamp_ntz")


def split_by_landing_time(
    landed_df: DataFrame, cutoff_time: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split files into those that landed before `cutoff_time` (default: median) and the rest."""
    cutoff = (
        get_median_landing_time(landed_df)
        if cutoff_time is None
        else F.lit(cutoff_time).cast("timestamp_ntz")
    )
    is_before_cutoff = F.col("landed_at") < cutoff
    return landed_df.filter(is_before_cutoff), landed_df.filter(~is_before_cutoff)
